from __future__ import annotations

import math

import numpy as np

from ledgerlens.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int"
ASKED = "vec_id % 10 = 0"


def brute(rows):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = []
    for anchor, (a, label) in whole.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for ps, positive, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [(i, -s) for s, i, other in scores if other != label and 30 * -ps <= 100 * -s <= 90 * -ps][:10]
            out += [(anchor, positive, rank, i, -ps, s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(out)


def sample():
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 10))
    vectors = centres[rng.integers(12, size=900)] + rng.choice([0.05, 0.4, 1.5], (900, 1)) * rng.standard_normal((900, 10))
    vectors *= rng.choice([0.01, 0.3, 0.35, 1, 4], (900, 1))
    vectors[100:200] = vectors[0]
    vectors[200:210] = 0
    return [(i, v.tolist(), int(rng.integers(3)) if i % 50 else 7) for i, v in enumerate(vectors)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "BUCKET", 100)
    rows = sample()
    found = sorted(map(tuple, mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), ASKED).collect()))
    assert found == brute(rows)
    assert len(found) > 500


def test_odd_rows(spark):
    rows = sample()[:60]
    odd = [(1000, None, 1), (1010, [1.0] * 10, None), (1020, [None] * 10, 1), (1030, [float("nan")] * 10, 1), (1040, [float("inf")] * 10, 2), (None, [1.0] * 10, 1), (1050, [1e300] * 10, 2), (1060, [1.0], 0)]
    frame = spark.createDataFrame([*rows, *rows[:5], *odd], SCHEMA).selectExpr("*", "1 as block", "2 as length", "3 as score", "4 as positives")
    assert sorted(map(tuple, mining.hard_negatives(frame, ASKED).collect())) == brute(rows)
    assert mining.hard_negatives(frame.limit(0), ASKED).count() == 0


def test_pruning_loses_no_row():
    import pandas as pd

    rng = np.random.default_rng(9)
    vectors = np.floor(rng.standard_normal((400, 6)) * 100)
    bucket = mining.Bucket(pd.DataFrame({"vec_id": range(400), "label": 0, "whole": list(vectors)}))
    looked_at = 0
    for query in vectors[:50]:
        length, scores = np.linalg.norm(query), vectors @ query
        for least in (np.sort(scores)[-5], 0.0, -10.0):
            places = bucket.feasible(query / length, length, least)
            assert set(np.flatnonzero(scores >= least)) <= set(places)
            looked_at += len(places)
    assert looked_at < 0.9 * 50 * 3 * 400
