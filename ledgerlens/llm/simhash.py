"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit set where over half of its shingle hashes have it.
Documents whose fingerprints differ in at most ``MOST_BITS`` bits are linked, and
linked documents form groups.

Each distinct fingerprint has a row in a pivot table: its Hamming distances to
``PIVOTS`` fixed reference fingerprints. Two fingerprints within k bits have distances
within k to every pivot, so a pair with a larger difference anywhere is discarded
without comparing fingerprints; the rest are verified bit by bit.

Pivot distances alone cannot say which rows should meet on one machine. For that the
64 bits are cut into eight bytes. Two fingerprints within two bits agree in six of
them, so they meet under one of the 28 ways to leave out two bytes. A meeting place
holds at most 65,536 distinct fingerprints whatever the input, so no group of copies
can flood a task, and no pair is missed.

Defined results for odd input: NULL, empty and blank texts have fingerprint 0 and are
linked like any others; a text of fewer words than a shingle is one shingle; of rows
that repeat an id and its text one stays; a NULL id forms no group of its own but joins that of its
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.selection import chosen_documents
from ledgerlens.llm.staging import staged

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
PIVOTS = 16
#: Shingles whose bits are counted at once; bounds the memory for very long texts.
COUNTED = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else iter([b" ".join(words)])
    total = max(len(words) - size + 1, 1)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, COUNTED):
        block = np.fromiter(hashes, dtype=">u8", count=min(COUNTED, total - start))
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, size) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def _pivot_distances(value: Column) -> Column:
    return F.array(*(F.bit_count(value.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("byte") for i in range(PIVOTS)))


def near_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a < b) of the distinct ``fingerprint`` values that differ in 1 to ``most_bits`` bits."""
    if not 1 <= most_bits <= 2:
        raise ValueError("most_bits must be 1 or 2")
    byte_masks = [0xFF << shift for shift in range(0, 64, 8)]
    masks = [~(x | y) & (1 << 64) - 1 for x, y in combinations(byte_masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    table = distinct.select(value, _pivot_distances(value).alias("pivots"))
    places = F.array(*(F.struct(F.lit(i).cast("byte").alias("way"), value.bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(signed)))
    placed = table.select("fingerprint", "pivots", F.inline(places))
    a, b = placed.alias("a"), placed.alias("b")
    apart = F.zip_with("a.pivots", "b.pivots", lambda x, y: F.abs(x - y))
    near = (
        (F.col("a.way") == F.col("b.way")) & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.array_max(apart) <= most_bits)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= most_bits)
    )
    # Each value has 28 rows here, which Spark's estimate leaves out: without the hint it would broadcast them all.
    return a.join(b.hint("merge"), near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_groups(docs: DataFrame, size: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits), component_id (smallest id of its group)."""
    marked = staged(fingerprints(docs, size), "simhash-documents")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    linked = staged(connected_components(near_fingerprints(distinct, most_bits)), "simhash-linked")
    # These tables have up to a row for each document: sort-merge joins keep them off the driver at any size.
    joined = distinct.join(linked.hint("merge"), distinct["fingerprint"] == linked["node"]).select("fingerprint", "component", "first_id")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("group_id"))
    moved = joined.join(smallest, "component").select("fingerprint", "group_id")
    groups = staged(distinct.join(moved.hint("merge"), "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id")), "simhash-groups")
    return marked.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents with one of each group, that of the smallest id; all columns as they were."""
    return chosen_documents(docs, near_groups(docs, size, most_bits), F.col("doc_id").eqNullSafe(F.col("component_id")))
