from __future__ import annotations

import random
from collections import Counter

from ledgerlens.llm.source_mixing import mixed_documents, sainte_lague, source_mix
from llm.helpers import by_id, documents


def brute_targets(sizes):
    """Weights 5, 2, 1 by name; what passes twice a source's size is shared again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[o] for o in names if o not in full) for s in names if s not in full}
        over = {s for s, t in share.items() if t > 2 * sizes[s]}
        if not over:
            return share | {s: 2 * sizes[s] for s in full}
        full |= over


def rows():
    rng = random.Random(3)
    out = [(i, "w " * rng.randint(0, 400), rng.choice(["hot"] * 6 + ["a", "b", "é", "z", None])) for i in range(900)]
    return [*out, (1000, None, "nothing"), (1001, "v " * 30_000, "one long")]


def test_targets_and_taken_words(spark):
    data = rows()
    sizes, of = Counter(), {i: s for i, _, s in data}
    for _, text, source in data:
        sizes[source] += len((text or "").split())
    targets = brute_targets(sizes)
    found = by_id(source_mix(documents(spark, data)))
    taken = Counter()
    assert len(found) == len(data)
    for i, r in found.items():
        assert r.source_size == sizes[of[i]]
        assert abs(r.target - targets[of[i]]) < 1e-6
        assert 0 <= r.taken <= 2 * r.size
        taken[of[i]] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 200, source
    assert by_id(source_mix(documents(spark, data).repartition(5))) == found


def test_highest_quotients_win(spark):
    rng = random.Random(8)
    for seats in (0, 1, 7, 100, 3001):
        votes = {f"s{i}": rng.randint(0, 10_000) ** 2 for i in range(12)}
        frame = spark.createDataFrame([(s, v, seats) for s, v in votes.items()], "source string, votes long, seats long")
        quotients = sorted(((-v / (2 * k + 1), s, k) for s, v in votes.items() for k in range(seats) if v), key=lambda q: q)
        expected = Counter(s for _, s, _ in quotients[:seats])
        assert {r.source: r.quota for r in sainte_lague(frame, [], ["source"]).collect()} == {s: expected[s] for s in votes}


def test_mixed_documents_are_whole_and_nearest_to_the_taken_words(spark):
    docs = documents(spark, rows())
    texts, words = {i: text for i, text, _ in rows()}, Counter()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.text == texts[r.doc_id]
        assert r.n_chars == len(r.text)
    mix = by_id(source_mix(docs))
    cut = [i for i, r in mix.items() if r.size and r.taken % r.size]
    assert 0 < len(cut) <= len({source for _, _, source in rows()})
    assert all(abs(words[i] - mix[i].taken) <= mix[i].size / 2 for i in cut)
    assert all(words[i] == r.taken for i, r in mix.items() if i not in cut)


def test_empty_table(spark):
    docs = documents(spark, [(1, "a")])
    assert source_mix(docs.limit(0)).count() == 0
    assert mixed_documents(docs.limit(0)).count() == 0
    assert source_mix(documents(spark, [(1, None), (2, "")])).count() == 2


def test_documents_may_have_columns_of_any_name(spark):
    docs = documents(spark, [(i, "one two three " * (i + 1), "ab"[i % 2]) for i in range(20)])
    plain = sorted(r.doc_id for r in mixed_documents(docs).collect())
    clashing = docs.selectExpr("*", "1 as of", "2 as copies", "3 as document", "4 as _pass", "5 as col", "6 as size")
    mixed = mixed_documents(clashing)
    assert mixed.columns == clashing.columns
    assert sorted(r.doc_id for r in mixed.where("of = 1 and copies = 2 and _pass = 4").collect()) == plain
