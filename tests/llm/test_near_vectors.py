from __future__ import annotations

import numpy as np

from ledgerlens.llm.near_vectors import near_vectors
from llm.helpers import by_id
from llm.test_components import brute

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((300, 16))
    vectors = [centres[rng.integers(300)] + 0.12 * rng.standard_normal(16) for _ in range(1500)] + [centres[0]] * 400 + [centres[1] * 2, centres[1]]
    vectors = np.array(vectors, dtype=np.float32)
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [], [3e38] * 16]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(10_000 + i, v, None) for i, v in enumerate(odd)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.95, 1)
    expected = linked.sum(0) + linked.sum(1)
    found = by_id(near_vectors(spark.createDataFrame(rows, SCHEMA)), "vec_id")
    assert len(found) == len(rows)
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counts <= expected).all()
    assert counts.sum() >= 0.99 * expected.sum()
    groups = brute(list(zip(*map(np.ndarray.tolist, np.nonzero(linked)))))
    same = [found[i].component_id == groups.get(i, i) for i in range(len(vectors))]
    assert np.mean(same) > 0.98
    assert [found[10_000 + i].n_links for i in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1, 0, 0]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_a_tight_cluster_has_all_its_links(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal(16) + 0.12 * rng.standard_normal((6000, 16))).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(0) - 1
    found = by_id(near_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)), "vec_id")
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert expected.mean() > 5000
    assert (counts <= expected).all()
    assert counts.sum() >= 0.999 * expected.sum()
    assert {r.component_id for r in found.values()} == {0}


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_id_for_different_vectors_and_clashing_columns(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, [0.01, 1.0], 0), (4, [-1.0, 0.0], 0), (None, [-1.0, 0.01], 0)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as rep", "2 as links", "3 as component_id")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_vectors(frame).collect())
    assert found == [(0, 1, 4), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 4)]
