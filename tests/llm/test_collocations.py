from __future__ import annotations

import random
import re
from collections import Counter

from ledgerlens.llm import collocations as phrases
from llm.helpers import DOCUMENTS


def brute(rows, least, best):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, n = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {
            longer[i : i + size]
            for longer, b in candidates.items() for size in range(2, len(longer)) for i in range(len(longer) - size + 1)
            if b >= found[longer[i : i + size]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * n[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def sample():
    rng = random.Random(4)
    words = ["the", "The", "of", "data", "New", "York", "city", "é", "ÉÜ", "a\0b", "a", "a\x01", "a\x1c", "𝕏", "x-y", "in", "point", "fact"]
    fixed = ["in point of fact", "new york city", "the the the the the the", "a\0b a a\x01"]
    rows = []
    for i in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else " ".join(rng.choices(words, k=rng.randint(0, 7))) for _ in range(rng.randint(0, 12))]
        text = "".join(p + rng.choice([" ", "  ", "\t", ". ", ",", "\n", "\r\n", "\v", " ; "]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "de", None]), "web", len(text)))
    return [*rows, (3, None, "en", None, None), (4, "", "fr", None, 0), (5, " \t\n.", None, None, 4), (6, "new york " * 300, "xx", "web", 2700)]


def test_matches_brute_force(spark):
    rows = sample()
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    found = sorted(map(tuple, phrases.collocations(docs, least=8, best=60).collect()))
    assert found == brute(rows, 8, 60)
    assert {r[0] for r in found} == {"en", "de", "und", "xx"}


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "MERGED", 50)
    text = "ab cd, ef gh. " * 40 + "no end here " * 30
    parts = list(phrases._parts(text))
    assert "".join(parts) == text and len(parts) > 3
    assert sum(phrases.word_runs("en", p)["count"][0].as_py() for p in parts) == len(text.replace(",", " ").replace(".", " ").split())


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one two " * 200, "en")], "doc_id long, text string, lang string")
    assert phrases.collocations(docs.limit(0)).count() == 0
    clashing = docs.selectExpr("*", "1 as head", "2 as rest", "3 as count", "'x' as phrase", "0 as n", "0 as of")
    assert phrases.collocations(clashing).select("lang", "a").distinct().count() > 0
