from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm.simhash import near_fingerprints, near_groups, without_near_copies
from llm.helpers import by_id, documents
from llm.test_components import brute


def slow_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def rows():
    rng = random.Random(6)
    words = ["alpha", "Beta", "gÄmma", "ÄB", "delta", "e", " x", "zeta"]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 300))] for _ in range(60)]
    out = []
    for i in range(300):
        text = list(rng.choice(base))
        if rng.random() < 0.6:
            text[rng.randrange(len(text))] = rng.choice(words)
        out.append((i * 3 - 40, " ".join(text)))
    return [*out, (5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "ONE"), (5005, "a b"), (5006, "word " * 70_000)]


def test_groups_match_brute_force(spark):
    data = rows()
    prints = {i: slow_fingerprint(t) for i, t in data}
    edges = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = brute(edges)
    found = by_id(near_groups(documents(spark, data)))
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == {i: groups.get(i, i) for i in prints}
    kept = {r.doc_id for r in without_near_copies(documents(spark, data)).collect()}
    assert kept == {groups.get(i, i) for i in prints}


def test_no_pair_within_two_bits_is_missed(spark):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for n in (1, 2, 2, 3):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    found = [(r.a, r.b) for r in near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).distinct().collect()]
    assert set(found) == expected


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "a b c d")]).withColumns({"fingerprint": F.lit(1), "component_id": F.lit(2)})
    assert near_groups(docs.limit(0)).count() == 0
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 1


def test_fingerprints_meet_without_being_broadcast(spark):
    # Few distinct values look small to Spark, but each has a row for every way to meet.
    plan = near_fingerprints(spark.range(100).withColumnRenamed("id", "fingerprint"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_reach_documents_without_being_broadcast(spark):
    plan = near_groups(documents(spark, rows()))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
