"""Packing sequences into batches with the least padding.

A batch pads its sequences to one length. The global histogram of lengths decides
the few lengths to pad to: dynamic programming finds the bucket boundaries with the
smallest total padding. Inside a bucket, batches hold as many sequences as fit the
token budget.

Sequences longer than the context are cut into pieces of at most ``context`` tokens,
so the histogram has at most ``context`` rows; it is all that reaches the driver.
Large buckets are numbered in shards of ``SHARD_ROWS`` pieces, each with at most one
unfilled batch, so no task orders a whole bucket.

Defined results for odd input: a text without tokens has one row of length 0 and no
batch; rows that repeat an id are packed separately; an empty table gives an empty
result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.text import word_count

CONTEXT = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
SHARD_ROWS = 20_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to that minimise the padding over a sorted histogram."""
    n = len(lengths)
    if n == 0:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(float)
    # padding[i, j]: lengths i..j in one bucket, padded to the longest.
    padding = lengths[None, :] * (rows[None, 1:] - rows[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(n, -1)] = np.inf
    best, cuts = padding[0], []
    for _ in range(min(buckets, n) - 1):
        total = np.concatenate([[0.0], best[:-1]])[:, None] + padding
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    boundaries, end = [], n - 1
    for start in reversed(cuts):
        boundaries.append(int(lengths[end]))
        end = int(start[end]) - 1
        if end < 0:
            return boundaries[::-1]
    return [int(lengths[end]), *boundaries[::-1]]


def pack(docs: DataFrame, tokens: Column | None = None, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Per piece: doc_id, piece, length, padded_length, batch (NULL without tokens).

    ``tokens`` gives a document's length; by default its number of words.
    """
    sized = docs.select("doc_id", (word_count() if tokens is None else tokens).cast("long").alias("tokens"))
    last = F.greatest(F.ceil(F.col("tokens") / context) - 1, F.lit(0))
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    length = F.least(F.col("tokens") - F.col("piece") * context, F.lit(context)).cast("int")
    pieces = staged(pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), length.alias("length")), "pack-pieces")

    histogram = pieces.where("length > 0").groupBy("length").count().orderBy("length").collect()
    lengths = np.array([row["length"] for row in histogram], dtype=np.int64)
    counts = np.array([row["count"] for row in histogram], dtype=np.int64)
    boundaries = best_boundaries(lengths, counts, buckets)

    padded, shards = F.lit(None).cast("int"), F.lit(1)
    for shorter, boundary in reversed(list(zip([0, *boundaries], boundaries))):
        held = int(counts[(lengths > shorter) & (lengths <= boundary)].sum())
        padded = F.when(F.col("length") <= boundary, boundary).otherwise(padded)
        shards = F.when(F.col("length") <= boundary, -(-held // SHARD_ROWS)).otherwise(shards)
    rows = pieces.where("length > 0").withColumns({"padded_length": padded, "_shard": F.pmod(F.xxhash64("doc_id", "piece"), shards)})
    order = Window.partitionBy("padded_length", "_shard").orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece")
    fits = F.greatest(F.lit(batch_tokens) / F.col("padded_length"), F.lit(1)).cast("long")
    nth = F.floor((F.row_number().over(order) - 1) / fits)
    batch = F.concat_ws("-", "padded_length", "_shard", nth)
    packed = rows.select("doc_id", "piece", "length", "padded_length", batch.alias("batch"))
    nothing = F.lit(None)
    return packed.union(pieces.where("length = 0").select("*", nothing.cast("int"), nothing.cast("string")))
