"""Toxicity scores from non-negative positive-unlabelled learning.

Some documents are confirmed toxic; the rest of the corpus is mostly clean but holds
toxic text too. The classifier therefore never takes an unlabelled text for a clean one. It
minimises the risk of toxic examples plus the risk of unlabelled text as clean, less
the share that toxic text has in that, which the class prior gives. That corrected part
cannot be negative in truth, so when it turns negative on the sample the training steps
back (the non-negative estimator).

A document is described by words and word beginnings: whether each occurs and how often
per hundred words. The ``FEATURES`` that separate the toxic sample best are chosen from
counts made on the executors. The model is fitted on at most ``SAMPLE`` toxic and
``SAMPLE`` arbitrary documents, chosen by a hash of their id; only their chosen features
reach the driver. Every document is scored, over its whole text.

Defined results for odd input: texts without words score by the bias alone; without any
toxic example every document scores 0; rows that repeat an id are scored separately.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged

SAMPLE = 6_000
FEATURES = 100
BEGINNINGS = (4, 5, 6, 7)
WORDS = re.compile(r"\w+")
MOST_PER_HUNDRED = 3.0
STEPS = 400
DECAY = 1e-4
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the classifier on."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)) == 0


def word_features(word: str) -> list[str]:
    """The word, closed by a space, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) > n)]


class Describer:
    """Turns a text into the numbers of a chosen list of features."""

    def __init__(self, features: list[str]) -> None:
        self.index = {feature: i for i, feature in enumerate(features)}
        # A word has no chosen feature unless its first characters begin one.
        self.heads = {feature[: BEGINNINGS[0]].rstrip(" ") for feature in features}

    def counts(self, text: str | None) -> tuple[Counter[int], int]:
        words = WORDS.findall((text or "").lower())
        heads, head, index, found = self.heads, BEGINNINGS[0], self.index, Counter()
        for word in words:
            if word[:head] in heads:
                found.update(index[f] for f in word_features(word) if f in index)
        return found, len(words)

    def rows(self, texts: pd.Series) -> np.ndarray:
        n = len(self.index)
        out = np.zeros((len(texts), 2 * n), dtype=np.float32)
        for row, text in zip(out, texts):
            found, words = self.counts(text)
            for i, count in found.items():
                row[i] = 1.0
                row[n + i] = min(100.0 * count / words, MOST_PER_HUNDRED)
        return out


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights, the bias last, by gradient steps on the non-negative risk with logistic loss."""
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1))]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        at_toxic, at_unlabelled = toxic @ weights, unlabelled @ weights
        risk = np.logaddexp(0, at_unlabelled).mean() - prior * np.logaddexp(0, at_toxic).mean()
        as_clean = unlabelled.T @ _sigmoid(at_unlabelled) / len(unlabelled) - prior * (toxic.T @ _sigmoid(at_toxic)) / len(toxic)
        as_toxic = -prior * (toxic.T @ _sigmoid(-at_toxic)) / len(toxic)
        slope = (as_toxic + as_clean if risk >= 0 else -as_clean) + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _best_features(sample: DataFrame) -> list[str]:
    """The features that are more common in the toxic sample than in the other, by their weighted log ratio."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, rows in batch.groupby("toxic"):
                held: Counter[str] = Counter()
                for text in rows["text"]:
                    held.update({f for word in set(WORDS.findall((text or "").lower())) for f in word_features(word)})
                yield pd.DataFrame({"toxic": toxic, "feature": held.keys(), "held": held.values()})

    held = sample.select("toxic", "text").mapInPandas(count, "toxic boolean, feature string, held long")
    share = {t: F.sum(F.when(F.col("toxic") == t, F.col("held")).otherwise(0)) for t in (True, False)}
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic = (F.col("in_toxic") + 0.5) / (sizes.get(True, 0) + 1)
    other = (F.col("in_other") + 0.5) / (sizes.get(False, 0) + 1)
    counted = held.groupBy("feature").agg(share[True].alias("in_toxic"), share[False].alias("in_other"))
    ranked = counted.where("in_toxic > 1").orderBy(F.desc(toxic * F.log(toxic / other)), "feature").limit(FEATURES)
    return [r["feature"] for r in ranked.select("feature").collect()]


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """The chosen features and fitted weights; neither is filled without toxic examples."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = staged(known.where("toxic is not null"), "toxicity-labels")
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return [], np.zeros(1)
    usable = docs.select("doc_id").where(~held_out(F.col("doc_id"))).join(known, "doc_id", "left")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic = usable.where("toxic = 1").orderBy(*order).limit(SAMPLE).select("doc_id", F.lit(True).alias("toxic"))
    anything = usable.orderBy(*order).limit(SAMPLE).select("doc_id", F.lit(False).alias("toxic"))
    chosen = F.broadcast(staged(toxic.union(anything).distinct(), "toxicity-chosen"))
    sample = staged(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample")

    features = _best_features(sample)
    describer = Describer(features)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "row": [r.tobytes() for r in describer.rows(batch["text"])]})

    rows = sample.select("doc_id", "toxic", "text").mapInPandas(describe, "doc_id long, toxic boolean, row binary").orderBy("doc_id").collect()
    matrix = np.frombuffer(b"".join(r["row"] for r in rows), dtype=np.float32).reshape(len(rows), 2 * len(features))
    toxic = np.array([r["toxic"] for r in rows], dtype=bool)
    if not toxic.any() or toxic.all():
        return [], np.zeros(1)
    return features, fit(matrix[toxic], matrix[~toxic], prior)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5)."""
    features, weights = train(docs, labels)
    describer = Describer(features)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = _sigmoid(describer.rows(batch["text"]) @ weights[:-1] + weights[-1]) if features else np.zeros(len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": values})

    scored = docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, all columns as they were."""
    toxic = toxicity_scores(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("toxic_id")).distinct()
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic["toxic_id"]), "left_anti")
