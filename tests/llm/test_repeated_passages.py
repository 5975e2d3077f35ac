from __future__ import annotations

import hashlib
import random

from ledgerlens.llm.repeated_passages import without_repeated_passages
from llm.helpers import by_id, documents


def brute(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - 99):
            string = data[p : p + 100]
            if string in seen:
                covered[p : p + 100] = b"\1" * 100
            seen.add(string)
        spans = sum(1 for a, b in zip(b"\0" + covered, covered) if b and not a)
        kept = bytes(b for b, c in zip(data, covered) if not c)
        out[i] = (len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    return out


def rows():
    rng = random.Random(12)
    letters = "abcdefgh éü\n"
    passages = ["".join(rng.choices(letters, k=rng.choice([60, 99, 100, 101, 140, 400]))) for _ in range(25)]
    out = []
    for i in range(160):
        parts = []
        for _ in range(rng.randint(0, 6)):
            p = rng.choice(passages)
            cut = rng.randint(0, 30)
            parts += [p[cut : len(p) - rng.randint(0, 30)], "".join(rng.choices(letters, k=rng.randint(0, 40)))]
        out.append((i * 7 - 300, "".join(parts)))
    out += [(5000 + i, out[40][1]) for i in range(30)]
    return [*out, (9000, None), (9001, ""), (9002, "a" * 3000), (9003, "ab" * 400), (9004, "a" * 99), (9005, "é" * 50), (9006, "é" * 50)]


def test_matches_brute_force(spark):
    data = rows()
    found = by_id(without_repeated_passages(documents(spark, data).repartition(7)))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in found.items()} == brute(data)


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=500))
    out = without_repeated_passages(documents(spark, [(1, text), (1, text), (None, text[:300])])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in out) == [(0, 0), (1, 300), (1, 300)]
    assert without_repeated_passages(documents(spark, [(1, text)]).limit(0)).count() == 0


def test_one_id_for_different_texts(spark):
    rng = random.Random(2)
    text, other = ("".join(rng.choices("abcdef ", k=600)) for _ in range(2))
    docs = documents(spark, [(1, text), (2, text[:250] + other[:50]), (2, "short"), (3, other)]).selectExpr("*", "1 as of", "2 as start", "3 as repeat")
    found = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in without_repeated_passages(docs).collect())
    assert found == [(1, 600, 0), (2, 5, 5), (2, 300, 250), (3, 600, 0)]
