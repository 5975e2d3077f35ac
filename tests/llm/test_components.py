from __future__ import annotations

import random

from ledgerlens.llm.components import connected_components


def brute(edges):
    root = {n: n for e in edges for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in root}


def test_random_graph_chain_star_and_loop(spark):
    rng = random.Random(1)
    edges = [(rng.randint(-50, 3000), rng.randint(-50, 3000)) for _ in range(1200)]
    edges += [(i, i + 1) for i in range(10_000, 10_200)] + [(20_000, 20_001 + i) for i in range(500)] + edges[:50]
    edges = [(a, b) for a, b in edges if a != b]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame([*edges, (9, 9)], "a long, b long")).collect()}
    found.pop(9, None)
    expected = brute(edges)
    expected.pop(9, None)
    assert found == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
