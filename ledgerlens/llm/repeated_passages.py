"""Removing passages that stand earlier in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in a
document of a smaller id, or earlier in the same one) is removed. Strings are judged on
the documents as they came, and overlaps count.

Comparing every string of the corpus would mean one row per byte. Instead each string is
represented by its anchor: of the ``ANCHOR``-byte pieces in it, the one with the smallest
hash. Equal strings have equal anchors at equal places, so only strings with one anchor
need to meet. Neighbouring strings mostly share theirs and travel as one row, a run:

1. Runs that are equal as a whole are repeats, but for the earliest.
2. Where an anchor has runs that differ, a passage may begin or end inside one. Only the
   strings of those runs are compared one by one.
3. Each document is marked with its repeats and what remains is digested.

Hashes of the anchor and of the strings decide together (128 bits). Copies within a batch
are settled there, so a passage that a third of all documents share sends one row per
batch to its meeting place.

Defined results for odd input: NULL counts as empty; texts shorter than ``LENGTH`` bytes
keep all of them; rows that repeat an id and its text are one document and get equal
results; different texts of one id lose the places that repeat in either of them; a NULL id counts as the smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.text import whole

LENGTH = 100
ANCHOR = 32
_RANDOM = np.random.default_rng(41)
BYTE_VALUES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64)
BASE = int(_RANDOM.integers(0, 1 << 62)) * 2 + 1
SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(BASE, exponent, 1 << 64))


def string_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of every ``ANCHOR``-byte and every ``LENGTH``-byte string of the text."""
    by_size = {1: BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]}
    size = 1
    while 2 * size <= LENGTH:
        half = by_size[size]
        by_size[2 * size] = half[:-size] * _power(size) + half[size:]
        size *= 2
    count, done = len(text) - LENGTH + 1, 0
    full = np.zeros(count, dtype=np.uint64)
    while done < LENGTH:
        size = 1 << ((LENGTH - done).bit_length() - 1)
        full = full * _power(size) + by_size[size][done : done + count]
        done += size
    return by_size[ANCHOR], full


def runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Neighbouring strings with one anchor: (anchor hash, hash of the run, first start, number of strings)."""
    pieces, full = string_hashes(text)
    # The upper half orders the pieces; the position in the lower half makes the first of equals win.
    lowest = ((pieces * SCRAMBLE) >> np.uint64(32) << np.uint64(32)) | np.arange(len(pieces), dtype=np.uint64)
    size, width = 1, LENGTH - ANCHOR + 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    lowest = np.minimum(lowest[: len(full)], lowest[width - size :])
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    number = np.diff(np.append(start, len(full)))
    # The first and the last string of a run cover all its bytes.
    both = (full[start] * SCRAMBLE ^ full[start + number - 1]) * SCRAMBLE + number.astype(np.uint64)
    return pieces[at[start]].view(np.int64), both.view(np.int64), start, number


def _anchored(docs: DataFrame) -> DataFrame:
    """One row per run; ``settled`` ones repeat an earlier run of their batch and meet nobody."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, runs(text)) for i, text in zip(batch["doc_id"], map(str.encode, batch["text"])) if len(text) >= LENGTH]
            if not found:
                continue
            anchor, content, start, number = (np.concatenate(part) for part in zip(*(r for _, r in found)))
            doc_id = np.repeat([i for i, _ in found], [len(r[0]) for _, r in found])
            rows = pd.DataFrame({"anchor": anchor, "content": content, "doc_id": doc_id, "start": start, "number": number})
            rows = rows.sort_values(["anchor", "content", "doc_id", "start"], na_position="first")
            rows["settled"] = rows.duplicated(["anchor", "content"]) & ~rows.duplicated(["anchor", "content", "doc_id", "start"], keep=False)
            rows.loc[rows["settled"], "anchor"] = rows["doc_id"] * 1_000_003 + rows["start"]
            yield rows

    return docs.mapInPandas(run, "anchor long, content long, doc_id long, start int, number int, settled boolean")


def _single_strings(docs: DataFrame) -> DataFrame:
    """The hashes of every string of the runs in ``open``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, open_runs in zip(batch["doc_id"], map(str.encode, batch["text"]), batch["open"]):
                if len(text) < LENGTH:
                    continue
                _, full = string_hashes(text)
                starts = np.concatenate([np.arange(r["start"], min(r["start"] + r["number"], len(full))) for r in open_runs])
                anchors = np.repeat([r["anchor"] for r in open_runs], [max(min(r["number"], len(full) - r["start"]), 0) for r in open_runs])
                yield pd.DataFrame({"anchor": anchors, "content": full[starts].view(np.int64), "doc_id": doc_id, "start": starts})

    return docs.mapInPandas(run, "anchor long, content long, doc_id long, start int")


def _remaining(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, repeats in zip(batch["doc_id"], map(str.encode, batch["text"]), batch["repeats"]):
                removed = spans = 0
                if repeats is not None and len(repeats):
                    edges = np.zeros(len(text) + 1, dtype=np.int64)
                    start = np.array([r["start"] for r in repeats])
                    np.add.at(edges, np.minimum(start, len(text)), 1)
                    np.add.at(edges, np.minimum(start + [r["number"] + LENGTH - 1 for r in repeats], len(text)), -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    removed, spans = int(covered.sum()), int((np.diff(covered, prepend=False) & covered).sum())
                    kept = np.frombuffer(text, dtype=np.uint8)[~covered].tobytes()
                else:
                    kept = text
                out.append((doc_id, len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return docs.mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes), kept_text."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole().alias("text"))
    meeting = Window.partitionBy("anchor")
    order = [F.col("doc_id").asc_nulls_first(), "start"]
    met = _anchored(texts).withColumn("differ", F.min("content").over(meeting) != F.max("content").over(meeting))
    met = met.withColumn("nth", F.rank().over(Window.partitionBy("anchor", "content").orderBy(*order)))
    repeat = F.col("settled") | (F.col("nth") > 1)
    found = staged(met.where(repeat | F.col("differ")).select("doc_id", "start", "number", "anchor", repeat.alias("repeat")), "passage-runs")

    def per_document(rows: DataFrame, name: str, *fields: str) -> DataFrame:
        return rows.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set(F.struct(*fields)).alias(name))

    def same(other: DataFrame):
        return texts["doc_id"].eqNullSafe(other["of"])

    unsettled = per_document(found.where("not repeat"), "open", "start", "number", "anchor")
    strings = _single_strings(texts.join(unsettled, same(unsettled)).select("doc_id", "text", "open"))
    ranked = strings.withColumn("nth", F.rank().over(Window.partitionBy("anchor", "content").orderBy(*order)))
    single = staged(ranked.where("nth > 1").select("doc_id", "start", F.lit(1).alias("number")), "passage-edges")

    repeats = per_document(found.where("repeat").select("doc_id", "start", "number").union(single), "repeats", "start", "number")
    return _remaining(texts.join(repeats, same(repeats), "left").select("doc_id", "text", "repeats"))
