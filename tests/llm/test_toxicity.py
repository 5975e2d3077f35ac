from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import fit, toxicity_scores, without_toxic
from llm.helpers import by_id, documents


def corpus():
    """Made-up documents; 'grobble' and words that begin with 'snark' stand for insults."""
    rng = random.Random(9)
    words = ["river", "stone", "cloud", "paper", "green", "music", "table", "light", "snow", "grob"]
    docs, labels = [], []
    for i in range(1500):
        text, toxic = rng.choices(words, k=rng.randint(5, 80)), rng.random() < 0.15
        if toxic:
            for _ in range(rng.randint(1, 4)):
                text.insert(rng.randrange(len(text)), rng.choice(["grobble", "Snarkling", "snarkish", "snarked"]))
        docs.append((i, " ".join(text)))
        labels.append((i, 1, int(toxic)))
    return docs, labels


def test_held_out_accuracy_and_rejection(spark):
    docs, labels = corpus()
    docs += [(9000, None), (9001, ""), (9002, "grobble " * 50_000)]
    known = spark.createDataFrame([*labels[:900], (5, 1, None)], "doc_id long, quality int, toxic int")
    table = documents(spark, docs).withColumns({"toxic": F.lit(7), "score": F.lit(1)})
    found = by_id(toxicity_scores(table, known))
    assert len(found) == len(docs)
    held = [(found[i].predicted, t) for i, _, t in labels if found[i].held_out]
    assert np.mean([p == t for p, t in held]) > 0.97
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert found[9002].predicted == 1 and found[9000].predicted == 0 and found[9001].predicted == 0
    kept = without_toxic(table, known)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.predicted}


def test_corrected_risk_learns_from_mixed_text():
    rng = np.random.default_rng(1)
    toxic = rng.normal(1.5, 1, (4000, 3))
    mixed = np.vstack([rng.normal(1.5, 1, (3000, 3)), rng.normal(-1.5, 1, (7000, 3))])
    weights = fit(toxic, mixed, 0.3)
    right = (mixed @ weights[:-1] + weights[-1] > 0) == (np.arange(10_000) < 3000)
    assert right.mean() > 0.97


def test_without_labels_or_rows(spark):
    docs = documents(spark, [(1, "a"), (2, "b")])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in toxicity_scores(docs, none).collect()] == [0.0, 0.0]
    some = spark.createDataFrame([(1, 1, 1), (2, 1, 0)], none.schema)
    assert toxicity_scores(docs.limit(0), some).count() == 0
