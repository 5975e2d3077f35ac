"""Mining collocations: phrases whose words stand together far more often than by chance.

A phrase of 2 to ``LONGEST`` words that occurs at least ``LEAST`` times is cut in two at
each place between its words. With a, l and r the counts of the phrase, of its left and
of its right part, and n all words of the language, a cut scores ``1000 * a * n / (l * r)``;
the weakest cut is the phrase's score. A phrase that stands in a longer one just as often
as by itself is dropped.

Counts are kept as streams in word order, and every figure comes from reading a stream once:

1. Each batch of documents sends the run of up to ``LONGEST`` words that begins at each
   word, equal runs merged. They meet by their first two words, which settles the counts
   of all phrases that begin there.
2. In prefix order a phrase follows its own beginnings, so one pass knows the count of each
   left part, and sees whether the phrase goes on to the right without loss.
3. In suffix order (words read backwards) it follows its own endings, which gives the right
   parts and the extensions to the left. No table of counts is held in memory, only the at
   most ``LONGEST`` phrases that the current one continues.

Both parts of a frequent phrase are frequent too, so steps 2 and 3 read frequent phrases only.

Defined results for odd input: NULL text is empty; NULL language is ``und``; rows that
repeat an id count each time; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.text import whole

LEAST = 100
LONGEST = 5
BEST = 2000
SHARES = 256
#: Rows sent to Spark at a time.
SENT = 20_000
#: Characters of text whose runs are merged at a time.
MERGED = 1 << 21

#: Inside phrases, words are joined by the lowest character, so that a phrase's continuations follow it
#: directly in order. A word's own NUL stands as a tab, which no word contains.
JOINT = "\0"
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\0\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz\t " + b"\n" * 10)
_WRITTEN = str.maketrans("\0\t", " \0")
_PIECE_END = re.compile(r"[.,;:!?\n\v\f\r]")


def word_runs(lang: str, text: str) -> pa.RecordBatch:
    """The merged runs of a text, each with its language in front, and their counts.

    Single words and, as the language alone, the number of all words come with their whole counts.
    """
    tokens = np.array(text.encode().translate(_READ).replace(b"\n", b" \n ").split(b" ") + [b"\n", b""], dtype=object)
    numbers, words = pd.factorize(tokens)
    del tokens
    order = np.argsort(words)
    # 0 ends a piece, 1 is the empty string between two spaces, words follow in order.
    ranks = np.empty(len(words), dtype=np.int32)
    ranks[order] = np.arange(len(words)) + 1
    ranks[ranks == ranks[words == b"\n"]] = 0
    at = ranks[numbers]
    at = at[at != 1]
    del numbers
    further = pa.array([b"", *(b"\0" + word for word in words[order])], pa.binary()).cast(pa.string())
    counts = np.bincount(at, minlength=len(further))
    single = np.flatnonzero(counts[1:]) + 1

    follow = [at]
    for step in range(1, LONGEST):
        follow.append(np.where(follow[-1] > 0, np.append(at[step:], np.zeros(step, dtype=np.int32))[: len(at)], 0))
    runs = np.stack(follow)[:, follow[1] > 0]
    del follow
    # As many words to a sort key as fit in 63 bits.
    width = len(further).bit_length()
    keys = [runs[0].astype(np.int64)]
    for column in runs[1:]:
        if int(keys[0].max(initial=0)).bit_length() + width < 64:
            keys[0] = keys[0] << width | column
        else:
            keys.insert(0, column.astype(np.int64))
    order = np.lexsort(keys)
    starts = np.append(True, np.any([np.diff(key[order]) != 0 for key in keys], axis=0))[: len(order)]
    first = np.flatnonzero(starts)
    runs, merged = runs[:, order[first]], np.diff(np.append(first, len(order)))
    del keys, order, starts

    def written(columns: list[np.ndarray]) -> pa.Array:
        return pc.binary_join_element_wise(lang, *(further.take(pa.array(column)) for column in columns), "")

    names = pa.concat_arrays([pa.array([lang]), written([single]), written(list(runs))])
    merged = np.concatenate([[counts[1:].sum()], counts[single], merged])
    return pa.record_batch([names, pa.array(merged)], names=["run", "count"])


def _parts(text: str) -> Iterator[str]:
    """A very long text in parts that end where a piece of it does."""
    start = 0
    while len(text) - start > 2 * MERGED and (end := _PIECE_END.search(text, start + MERGED)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def _merged_texts(texts: Iterator[str]) -> Iterator[str]:
    """Texts one below the other, up to about ``MERGED`` characters at a time."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > MERGED:
            yield "\n".join(held)
            held, size = [], 0
        held.append(text)
        size += len(text)
    yield "\n".join(held)


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to ``LONGEST`` words that occur ``least`` times.

    The empty phrase stands for the number of all words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                for merged in _merged_texts(texts):
                    for part in _parts(merged):
                        yield from pa.Table.from_batches([word_runs(lang, part)]).to_batches(SENT)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole().alias("text"))
    head = F.substring_index("run", JOINT, 3)
    runs = texts.mapInArrow(run, "run string, count long").repartition(head).withColumn("head", head)
    # Most heads are rare, and so are all phrases that begin with them.
    met = runs.withColumn("of_head", F.sum("count").over(Window.partitionBy("head"))).where(F.col("of_head") >= least)
    beginnings = F.array_distinct(F.array(*(F.substring_index("run", JOINT, n) for n in range(3, LONGEST + 2))))
    longer = met.select("head", F.explode(beginnings).alias("phrase"), "count")
    counted = longer.groupBy("head", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    lang = F.substring_index("phrase", JOINT, 1)
    return counted.select(lang.alias("lang"), F.substr("phrase", F.length(lang) + 2).alias("phrase"), "count")


def _read_in_order(rows: DataFrame, key: str, parts: str) -> DataFrame:
    """Read phrases in the order of ``key``, where each follows the phrases it continues.

    Adds ``parts``, the counts of those phrases, shortest first, and marks phrases in ``inside``
    that one of their continuations equals in count.
    """
    schema = rows.select("*", F.array().cast("array<long>").alias(parts)).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows: list[dict] = []
        for batch in batches:
            closed = []
            for row in batch.to_dict("records"):
                while open_rows and not (row["lang"] == open_rows[-1]["lang"] and row[key].startswith(open_rows[-1][key] + JOINT)):
                    closed.append(open_rows.pop())
                if open_rows:
                    open_rows[-1]["inside"] |= open_rows[-1]["count"] == row["count"]
                row[parts] = [r["count"] for r in open_rows]
                open_rows.append(row)
            yield pd.DataFrame(closed, columns=schema.names)
        yield pd.DataFrame(open_rows, columns=schema.names)

    first_word = F.substring_index(key, JOINT, 1)
    return rows.repartition("lang", first_word).sortWithinPartitions("lang", key).mapInPandas(run, schema)


def _weakest_cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for lang, phrase, a, n, lefts, rights in zip(*(batch[c] for c in ("lang", "phrase", "count", "n", "lefts", "rights"))):
            cuts = [(1000 * a * n // (int(left) * int(right)), k, left, right) for k, (left, right) in enumerate(zip(lefts, rights[::-1]))]
            score, _, left, right = min(cuts)
            out.append((lang, phrase.translate(_WRITTEN), a, left, right, n, score))
        yield pd.DataFrame(out, columns=["lang", "phrase", "a", "l", "r", "n", "score"])


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    counted = staged(frequent_phrases(docs, least), "phrase-counts")
    words = counted.where("phrase = ''").select(F.col("lang").alias("of"), F.col("count").alias("n"))
    phrases = counted.where("phrase <> ''").withColumn("inside", F.lit(False))
    lefts = _read_in_order(phrases, "phrase", "lefts")
    backwards = F.concat_ws(JOINT, F.reverse(F.split("phrase", JOINT)))
    both = _read_in_order(lefts.withColumn("backwards", backwards), "backwards", "rights")
    candidates = both.where("not inside and size(lefts) > 0").join(words, F.col("lang") == F.col("of"))
    scored = candidates.select("lang", "phrase", "count", "n", "lefts", "rights").mapInPandas(
        _weakest_cut, "lang string, phrase string, a long, l long, r long, n long, score long"
    )

    def best_of(rows: DataFrame, *by: str | Column) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)

    # The best of each share come first, so that no task ranks all phrases of a language.
    ranked = best_of(best_of(scored, "lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
