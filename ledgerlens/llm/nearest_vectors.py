"""Approximate nearest neighbours by multi-index hashing.

Every vector has a code of ``BITS`` bits: the signs of its projections on directions that were
learnt from a sample, so that the bits split the data evenly (a rotation of the main axes that
brings vectors close to the corners of a cube). Vectors at a small angle have codes that differ
in few bits.

Codes are cut into ``PARTS`` substrings, and each value of each substring is indexed. If two
codes differ in at most r bits, one of their substrings differs in at most r / PARTS of them. So
looking up the values near a query's substrings finds every code within r bits; those found are
ranked by their exact inner product. The radius is each query's own: it grows until a vector
that could still be among the nearest would lie outside of it only by an unlikely turn of bits.

The largest inner product is sought, not the smallest angle. So that both agree, vectors get
one more component that brings them to equal length before they are coded. All rows are
indexed, in blocks of ``BLOCK`` rows that hold an index each. The sample for the directions has
at most ``SAMPLE`` rows and only affects how many vectors have to be looked at.

Defined results for odd input: vectors that are NULL, zero or hold a NULL or non-finite
component take no part, nor do vectors of another length than most of the sample or rows
without an id; of rows that repeat an id one counts; copies of a query's vector are its
neighbours like any other; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import by_id, compare, matrix
from ledgerlens.llm.staging import staged

NEAREST = 20
BITS = 64
PARTS = 8
WIDTH = BITS // PARTS
BLOCK = 8192
SAMPLE = 10_000
ROUNDS = 30
#: How many standard deviations more bits than expected may differ before a near vector is missed.
MARGIN = 1.5
SEED = 23
#: More than each component adds to the error of a single-precision product of two vectors of length 1.
ROUGH = 2.0**-22

_VALUES = np.arange(1 << WIDTH)


def learn_directions(sample: np.ndarray) -> np.ndarray:
    """``BITS`` columns on which to project: main axes, rotated until their signs fit the sample best."""
    size = sample.shape[1]
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :BITS]
    turned, learnt = sample @ axes, []
    for nth in range(-(-BITS // axes.shape[1])):
        rotation = np.linalg.qr(np.random.default_rng([SEED, size, nth]).standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
            rotation = (left @ right).T
        learnt.append(axes @ rotation)
    return np.hstack(learnt)[:, :BITS]


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors at one common length, by one more component."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])


def codes(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """One row of ``PARTS`` substrings per vector."""
    return np.packbits(vectors @ directions > 0, axis=1)


class CodeIndex:
    """For each substring, value and number of bits, which of the rows are that near, as a row of bits."""

    def __init__(self, rows: np.ndarray) -> None:
        self.size = len(rows)
        self.codes = np.ascontiguousarray(rows).view(np.uint64)[:, 0]
        holds = rows.T[:, None, :] == _VALUES[None, :, None].astype(np.uint8)
        self.near = [np.packbits(holds, axis=2)]

    def within_bits(self, bits: int) -> np.ndarray:
        """The rows of bits for one number of bits: those for one less, from each value that differs in one."""
        while len(self.near) <= bits:
            last = self.near[-1]
            more = last.copy()
            for bit in range(WIDTH):
                more |= last[:, _VALUES ^ 1 << bit]
            self.near.append(more)
        return self.near[bits]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of all rows whose codes differ from ``code`` in at most ``radius`` bits.

        With radius = PARTS * bits + rest, either one of the first rest + 1 substrings differs in at
        most ``bits`` of them, or one of the others in fewer.
        """
        bits, rest = divmod(radius, PARTS)
        found = np.bitwise_or.reduce(self.within_bits(bits)[np.arange(rest + 1), code[: rest + 1]])
        if bits and rest + 1 < PARTS:
            found |= np.bitwise_or.reduce(self.within_bits(bits - 1)[np.arange(rest + 1, PARTS), code[rest + 1 :]])
        places = np.flatnonzero(np.unpackbits(found, count=self.size).view(bool))
        return places[np.bitwise_count(self.codes[places] ^ code.view(np.uint64)) <= radius]


def likely_bits(cosine: float) -> int:
    """In how many bits a vector at this angle differs at most, but for ``MARGIN`` deviations."""
    share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return int(np.ceil(BITS * share + MARGIN * np.sqrt(BITS * share * (1 - share))))


def _search(queries: pd.DataFrame, rows: pd.DataFrame, directions: np.ndarray, longest: float, k: int) -> pd.DataFrame:
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if queries.empty or rows.empty:
        return empty
    rows = rows.sort_values("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"])
    index = CodeIndex(codes(levelled(vectors, longest), directions))
    asked = matrix(queries["embedding"])
    lengths = np.linalg.norm(asked, axis=1)
    # Single precision tells which rows may be among the best; only these get their exact product.
    short, short_asked = (vectors / longest).astype(np.float32), (asked / lengths[:, None]).astype(np.float32)
    asked_codes = codes(np.column_stack([asked / lengths[:, None], np.zeros(len(asked))]), directions)
    out = []
    for query_id, query, short_query, length, code in zip(queries["vec_id"], asked, short_asked, lengths, asked_codes):
        radius = BITS // 4
        while True:
            places = index.within(code, radius)
            places = places[ids[places] != query_id]
            if len(places) > k:
                rough = short.take(places, axis=0) @ short_query
                places = places[rough >= np.partition(rough, -k)[-k] - ROUGH * len(query)]
            # Summed row by row, so that equal vectors have equal scores.
            scores = (vectors[places] * query).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:k]
            needed = likely_bits(scores[best[-1]] / (length * longest)) if len(best) == k else min(radius + PARTS, BITS)
            if needed <= radius:
                break
            radius = needed
        out.append((np.full(len(best), query_id), ids[places[best]], scores[best]))
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*out)))))


def nearest_vectors(vectors: DataFrame, asked: str, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest of each row for which the SQL condition ``asked`` holds: query_id, rank, vec_id, score."""
    rows = by_id(vectors).where(F.exists("embedding", lambda x: x != 0))
    rows = staged(rows.withColumn("length", F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))), "nearest-rows")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    schema = "query_id long, vec_id long, score double"
    if sample.empty:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(sample.map(len).mode()[0])
    rows = rows.where(F.size("embedding") == size)
    longest, count, queries = rows.agg(F.max("length"), F.count("*"), F.count(F.when(F.expr(asked), 1))).first()
    directions = learn_directions(levelled(matrix(sample[sample.map(len) == size]), longest))

    blocks = -(-count // BLOCK)
    dealt = rows.select("vec_id", "embedding", F.pmod(F.xxhash64(F.lit(SEED), "vec_id"), F.lit(blocks)).cast("int").alias("block"))
    found = compare(rows.where(asked).select("vec_id", "embedding"), dealt, queries, blocks, lambda q, r: _search(q, r, directions, longest, k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
