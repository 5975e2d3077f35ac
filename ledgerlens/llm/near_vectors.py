"""Near-duplicate vectors by sorted projection passes.

Each pass gives a vector a few random hashes (the axis of a random rotation that lies
nearest to it) and orders all vectors by the hashes one after another, so that similar
vectors tend to lie close together. Vectors are compared inside windows of ``WINDOW``
neighbours in that order. Vectors that share the first ``SHARED`` hashes are all compared,
however many they are: where they fill more than a window, they are cut into blocks and
each pair of blocks is a task of its own. So a tight cluster keeps its links, for work
that grows with the square of its size. Further passes with other rotations find the pairs
that a window's edge or an unlucky hash has parted. Every link is verified by the cosine
in double precision.

Equal vectors are merged before and counted as links of each other, so a vector that
fills a third of the table is one row in the passes. A pair that meets several times is
counted the first time only, which each task can tell from the windows and first hashes
its vectors had before; no list of pairs is ever written. A task yields one row per linked
vector: how many links it adds and the smallest vector it leads to.

Defined results for odd input: vectors that are NULL, zero or hold a NULL or non-finite
component have no links; vectors of different lengths are never linked; rows that repeat
an id count as separate vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.staging import staged

LEAST_COSINE = 0.95
PASSES = 12
HASHES = 4
SHARED = 2
#: Powers of two, so that windows never span two blocks, and blocks never two partitions.
WINDOW = 1024
BLOCK = 4096
#: Most pairs whose cosines are held at a time.
MOST_PAIRS = 1 << 20
SEED = 29


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sort_keys(vectors: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers per vector and pass: all its hashes, the first in the highest place, and the first ``SHARED`` alone."""
    size = vectors.shape[1]
    rng = np.random.default_rng([SEED, size])
    keys = np.zeros((len(vectors), passes), dtype=np.int64)
    shared = keys.copy()
    for p in range(passes):
        for nth in range(HASHES):
            turned = vectors @ np.linalg.qr(rng.standard_normal((size, size)))[0]
            axis = np.abs(turned).argmax(axis=1)
            sign = turned[np.arange(len(turned)), axis] > 0
            keys[:, p] = keys[:, p] * (2 * size) + 2 * axis + sign
            if nth < SHARED:
                shared[:, p] = keys[:, p]
    return keys, shared


def _keyed(distinct: DataFrame, passes: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                keys, shared = sort_keys(_unit(same["embedding"]), passes)
                yield pd.DataFrame({"rep": same["rep"].to_numpy(), "size": same["embedding"].map(len).to_numpy(), "keys": list(keys), "shared": list(shared)})

    return distinct.select("rep", "embedding").mapInPandas(run, "rep long, size int, keys array<long>, shared array<long>")


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the lowest member of each one's group, after the groups of each a and b are joined."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        ends = root[a], root[b]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (root[root] != root).any():
            root = root[root]
    return root


def _compare(task: pd.DataFrame, least: float) -> pd.DataFrame:
    """New links between two blocks or inside one: per vector, how many it gains and the smallest one it leads to."""
    step, low, high = task[["step", "low", "high"]].iloc[0]
    parts = []
    for _, same in task.sort_values("rep").groupby(task["embedding"].map(len)):
        unit, reps, copies = _unit(same["embedding"]), same["rep"].to_numpy(), same["copies"].to_numpy()
        met = np.stack(same["met"].to_numpy())[:, :step].T.copy()
        left, right = (np.flatnonzero(same["block"] == block) for block in (low, high))
        links, root = np.zeros(len(reps)), np.arange(len(reps))
        rows = max(MOST_PAIRS // max(len(right), 1), 1)
        for some in (left[i : i + rows] for i in range(0, len(left), rows)):
            a, b = np.nonzero(unit[some] @ unit[right].T >= least)
            a, b = some[a], right[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            for before in met:
                new = before[a] != before[b]
                a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(reps)) + np.bincount(b, copies[a], len(reps))
            root = _joined(root, a, b)
        parts.append(pd.DataFrame({"rep": reps, "links": links.astype(np.int64), "root": reps[root]})[links > 0])
    return pd.concat(parts)


def _tasks(placed: DataFrame) -> DataFrame:
    """Which vectors to compare: the windows, then the pairs of blocks of those that share first hashes across windows.

    Step 2p is pass p's windows and step 2p + 1 its shared hashes, as in ``met``.
    """
    none = F.lit(0).cast("long")
    windows = placed.select("rep", (2 * F.col("pass")).alias("step"), F.lit(0).alias("of_size"), F.col("window").alias("group"), none.alias("low"), none.alias("high"), none.alias("block"))
    alike = ["pass", "size", "shared"]
    wide = placed.groupBy(*alike).agg(F.collect_set("block").alias("blocks"), F.min("window").alias("first"), F.max("window").alias("last")).where("first < last")
    paired = placed.join(wide.select(*alike, "blocks"), alike).withColumn("other", F.explode("blocks"))
    ends = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return windows.union(paired.select("rep", 2 * F.col("pass") + 1, "size", "shared", *ends, "block"))


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, passes: int = PASSES) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (smallest id reachable by links), kept."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(_usable(F.col("embedding")))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
    # Different vectors may have one id, so each gets a number of its own.
    distinct = staged(distinct.withColumn("rep", F.monotonically_increasing_id()), "vectors-distinct")

    keys = _keyed(distinct, passes).select("rep", "size", "shared", F.posexplode("keys").alias("pass", "key"))
    keys = keys.withColumns({"shared": F.get("shared", F.col("pass")), "tie": F.xxhash64("pass", "rep")})
    order = ["pass", "size", "key", "tie", "rep"]
    ordered = keys.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    places = [F.floor(F.col("at") / size).alias(name) for name, size in (("window", WINDOW), ("block", BLOCK))]
    placed = staged(ordered.select("rep", "pass", "size", "shared", *places), "vectors-windows")
    met = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("pass", "window", "shared"))), lambda w: F.array(w["window"], w["shared"])))
    spread = distinct.join(placed.groupBy("rep").agg(met.alias("met")), "rep").join(_tasks(placed), "rep")
    found = spread.groupBy("step", "of_size", "group", "low", "high").applyInPandas(lambda task: _compare(task, least_cosine), "rep long, links long, root long")
    found = staged(found, "vectors-links")

    components = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
    classes = classes.withColumn("component", F.coalesce("component", "rep"))
    smallest = classes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = staged(
        classes.join(smallest, "component").select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"),
        "vectors-classes",
    )
    out = rows.join(classes, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
