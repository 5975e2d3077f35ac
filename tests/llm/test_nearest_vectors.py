from __future__ import annotations

import numpy as np

from ledgerlens.llm import nearest_vectors as nearest

SCHEMA = "vec_id long, embedding array<float>, label int"
ASKED = "vec_id % 20 = 0"


def brute(vectors, k):
    """For each tenth id: its nearest others by inner product, ties to smaller ids."""
    out = {}
    for i in sorted(vectors):
        if i % 20 == 0:
            scores = sorted((-float((np.float64(vectors[i]) * np.float64(v)).sum()), j) for j, v in vectors.items() if j != i)
            out[i] = [(j, -s) for s, j in scores[:k]]
    return out


def found(frame):
    out = {}
    for row in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(out[row.query_id])
    return out


def recall(some, expected):
    hits = sum(len({j for j, _ in some[i]} & {j for j, _ in near}) for i, near in expected.items())
    return hits / sum(map(len, expected.values()))


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 1000)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 24))
    for lengths in (np.ones(3000), rng.uniform(0.1, 3, 3000)):
        noise = rng.standard_normal((3000, 24)) * rng.choice([0.1, 1, 5], (3000, 1))
        data = (centres[rng.integers(40, size=3000)] + noise)
        data = (data / np.linalg.norm(data, axis=1, keepdims=True) * lengths[:, None]).astype(np.float32)
        vectors = dict(enumerate(data))
        got = found(nearest.nearest_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], SCHEMA), ASKED))
        expected = brute(vectors, 20)
        assert got.keys() == expected.keys() and all(len(near) == 20 for near in got.values())
        assert recall(got, expected) >= 0.93
        assert all(abs(s - float(np.float64(vectors[i]) @ np.float64(vectors[j]))) < 1e-9 for i, near in got.items() for j, s in near)


def test_ties_odd_vectors_and_few_candidates(spark):
    odd = [None, [0.0] * 4, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf")] * 4, [1.0, 2.0], []]
    same = [(i, [0.5, 0.5, 0.1, 0.0], 1) for i in range(40)]
    rows = [*same, *same[:3], (40, [0.0, 0.0, 0.0, -1.0], None), *((100 + 20 * i, v, 0) for i, v in enumerate(odd)), (None, [1.0] * 4, 0)]
    got = found(nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), ASKED))
    assert got.keys() == {0, 20, 40}
    assert [j for j, _ in got[0]] == list(range(1, 21))
    assert [j for j, _ in got[20]] == list(range(20))
    few = spark.createDataFrame(rows[:4], SCHEMA).selectExpr("*", "1 as block", "2 as `group`", "3 as length", "'x' as score")
    assert [j for j, _ in found(nearest.nearest_vectors(few, ASKED))[0]] == [1, 2, 3]
    assert nearest.nearest_vectors(few.limit(0), ASKED).count() == 0


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 256, (500, 8), dtype=np.uint8)
    rows[:200] = rows[0] ^ (rng.random((200, 8)) < 0.3) * (1 << rng.integers(0, 8, (200, 8))).astype(np.uint8)
    index = nearest.CodeIndex(rows)
    apart = np.bitwise_count(rows ^ rows[0]).sum(axis=1)
    for radius in (0, 1, 5, 8, 20, 33, 64):
        assert index.within(rows[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_index_holds_the_rows_near_every_value():
    rows = np.random.default_rng(4).integers(0, 256, (300, 8), dtype=np.uint8)
    index = nearest.CodeIndex(rows)
    for bits in (3, 0, 8):
        held = np.unpackbits(index.within_bits(bits), axis=2, count=len(rows))
        for part, value in ((0, 0), (3, 77), (7, 255)):
            assert held[part, value].tolist() == (np.bitwise_count(rows[:, part] ^ np.uint8(value)) <= bits).tolist()


def test_scores_closer_than_single_precision_keep_their_order(spark):
    rows = [(i, [1e30, i * 1e24, 0.0]) for i in range(200)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [j for j, _ in found(nearest.nearest_vectors(frame, "vec_id = 100"))[100]] == list(range(199, 179, -1))
