"""Mining hard negatives: vectors of another label that score high with an anchor, but not too high.

An anchor's positives are the rows of its own label with the highest scores. For each positive,
the hard negatives are the rows of other labels that score highest among those whose score lies
between ``LEAST_PERCENT`` and ``MOST_PERCENT`` of the positive's. A score is the inner product of
the vectors' components, each rounded down to a whole number of 1 / ``SCALE``, so it is exact.

Rows lie in buckets of similar length. A bucket keeps, for each coordinate, its rows in order of
that coordinate's value in the direction of the vector. The scores that an anchor still needs
limit the angle, and the angle limits each coordinate to a range. The ranges of the anchor's
strongest coordinates are cut from the lists, rows that stand in all of them are scored, and
all others are never looked at. A first look at the end of the strongest coordinate's list sets
a high bar from the start. Nothing is estimated, so the result is the same as without pruning.

Buckets hold about ``BUCKET`` rows however many have one length or label, and meet the
anchors in groups.

Defined results for odd input: rows without an id or label take no part, nor do vectors that are
NULL, hold a NULL or non-finite component, are too long for exact scores or have another length
than most; of rows that repeat an id one counts; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import by_id, compare, matrix
from ledgerlens.llm.staging import staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LEAST_PERCENT = 30
MOST_PERCENT = 90
BUCKET = 8192
#: Lengths in one bucket differ by at most this factor.
RATIO = 1.1
#: How many of an anchor's strongest coordinates limit the rows to score.
FOCUS = 3
#: Rows scored first to set the bar.
FIRST = 256


class Bucket:
    """Rows of similar length with the sorted list of each coordinate."""

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values("vec_id")
        self.ids, self.labels, self.vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["whole"])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.directions = self.vectors / np.maximum(self.lengths, 1)[:, None]
        self.lists = self.directions.argsort(axis=0)
        self.sorted = np.take_along_axis(self.directions, self.lists, axis=0)

    def feasible(self, direction: np.ndarray, length: float, least: float) -> np.ndarray:
        """The places of all rows that can score ``least`` with a vector of this direction and length."""
        reach = length * (self.lengths.max() if least > 0 else self.lengths.min())
        if least > reach:
            return np.array([], dtype=np.int64)
        angle = np.arccos(max(least / reach, -1)) if reach else np.pi
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        of_axis = np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(of_axis + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(of_axis - angle, 0)) + 1e-9
        ends = [np.searchsorted(self.sorted[:, f], [a, b + 1e-12]) for f, a, b in zip(focus, low, high)]
        shortest = int(np.argmin([end - start for start, end in ends]))
        places = self.lists[slice(*ends[shortest]), focus[shortest]]
        values = self.directions[places][:, focus]
        return np.sort(places[((values >= low) & (values <= high)).all(axis=1)])

    def best(self, anchor: np.ndarray, fits: np.ndarray, spans: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per span of scores, the ids and scores of the ``k`` best rows inside it among those that fit."""
        length = np.linalg.norm(anchor)
        direction = anchor / max(length, 1)
        strongest = np.abs(direction).argmax()
        first = self.lists[-FIRST:, strongest] if direction[strongest] > 0 else self.lists[:FIRST, strongest]
        known = self.vectors[first[fits[first]]] @ anchor
        least = min(_bar(known[(known >= low) & (known <= high)], k, low) for low, high in spans)
        places = self.feasible(direction, length, least)
        places = places[fits[places]]
        scores = self.vectors[places] @ anchor
        out = []
        for low, high in spans:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[scores[inside] >= _bar(scores[inside], k, low)]
            inside = inside[np.argsort(-scores[inside], kind="stable")[:k]]
            out.append((self.ids[places[inside]], scores[inside]))
        return out


def _bar(scores: np.ndarray, k: int, low: float) -> float:
    """The k-th highest score, or ``low`` if there are fewer."""
    return float(np.partition(scores, -k)[-k]) if len(scores) >= k else low


_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _frame(found: list[tuple]) -> pd.DataFrame:
    parts = [pd.DataFrame({"anchor_id": a, "positive_id": p, "positive_score": s, "vec_id": ids, "score": scores.astype(np.int64)}) for a, p, s, (ids, scores) in found]
    return pd.concat(parts) if parts else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _same_label(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    if anchors.empty or rows.empty:
        return _frame([])
    bucket, found = Bucket(rows), []
    for anchor_id, label, anchor in zip(anchors["vec_id"], anchors["label"], matrix(anchors["whole"])):
        fits = (bucket.labels == label) & (bucket.ids != anchor_id)
        found.append((anchor_id, 0, 0, *bucket.best(anchor, fits, [(-np.inf, np.inf)], k)))
    return _frame(found)


def _other_labels(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, percent: tuple[int, int]) -> pd.DataFrame:
    if anchors.empty or rows.empty:
        return _frame([])
    bucket, found = Bucket(rows), []
    for anchor_id, label, anchor, positives in zip(anchors["vec_id"], anchors["label"], matrix(anchors["whole"]), anchors["positives"]):
        spans = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in positives]
        for p, best in zip(positives, bucket.best(anchor, bucket.labels != label, spans, k)):
            found.append((anchor_id, p["vec_id"], p["score"], best))
    return _frame(found)


def _bucketed(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add ``block``, the bucket of each row, and tell how many there are."""
    kind = F.floor(F.log(F.greatest("length", F.lit(1.0))) / F.log(F.lit(RATIO)))
    # One row per range of lengths: a few hundred at most.
    kinds = rows.groupBy(kind.alias("kind")).agg(F.ceil(F.count("*") / BUCKET).alias("buckets"))
    before = F.sum("buckets").over(Window.orderBy("kind").rowsBetween(Window.unboundedPreceding, -1))
    kinds = staged(kinds.withColumn("before", F.coalesce(before, F.lit(0))), "negatives-buckets")
    block = F.col("before") + F.pmod(F.xxhash64("vec_id"), "buckets")
    placed = rows.withColumn("kind", kind).join(F.broadcast(kinds), "kind").withColumn("block", block.cast("int"))
    return placed.drop("kind", "buckets", "before"), kinds.agg(F.sum("buckets")).first()[0] or 0


def hard_negatives(
    vectors: DataFrame, asked: str, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT)
) -> DataFrame:
    """For each row for which the SQL condition ``asked`` holds and each of its positives, the hard negatives in order.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("whole")
    rows = by_id(vectors, "label").where("label is not null").select("vec_id", "label", whole)
    rows = rows.withColumn("length", F.sqrt(F.aggregate("whole", F.lit(0.0), lambda s, x: s + x * x))).where(F.col("length") < float(1 << 26))
    placed, blocks = _bucketed(staged(rows, "negatives-rows"))
    placed = staged(placed, "negatives-placed")
    sizes = placed.groupBy(F.size("whole").alias("size")).agg(F.count("*").alias("rows"), F.count(F.when(F.expr(asked), 1)).alias("asked"))
    size, _, count = sizes.orderBy(F.desc("rows"), "size").first() or (0, 0, 0)
    placed = placed.where(F.size("whole") == size)
    anchors, rows = placed.where(asked).select("vec_id", "label", "whole"), placed.select("vec_id", "label", "whole", "block")

    def ranked(found: DataFrame, most: int, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = compare(anchors, rows, count, blocks, lambda a, r: _same_label(a, r, positives), _FOUND)
    chosen = ranked(near, positives, "anchor_id").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asking = staged(anchors.join(chosen, "vec_id"), "negatives-anchors")
    found = compare(asking, rows, count, blocks, lambda a, r: _other_labels(a, r, negatives, percent), _FOUND)
    return ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
