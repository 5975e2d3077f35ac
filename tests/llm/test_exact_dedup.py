from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import exact_groups, without_copies
from llm.helpers import by_id, documents

ROWS = [
    (5, "one two"), (3, "one  two"), (9, "onetwo"), (4, "one\ttwo "), (1, "other"), (2, None), (7, ""), (8, " \n "),
    (10, "non break"), (11, "nonbreak"), (12, "x" * 200_000), (13, "x" * 200_000), (-4, "one\r\ntwo"),
]


def brute(rows):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    groups = {}
    for i, t in rows:
        groups.setdefault(bare[i], []).append((-len(t or ""), i))
    return {i: (min(groups[b])[1], len(groups[b]), hashlib.sha256(b.encode()).hexdigest()) for i, b in bare.items()}


def check(frame):
    found = {i: (r.keep_id, r.group_size, r.text_sha256) for i, r in by_id(frame).items()}
    assert found == brute(ROWS)


def test_matches_brute_force(spark):
    check(exact_groups(documents(spark, ROWS)))


def test_colliding_hashes_do_not_join_texts(spark):
    check(exact_groups(documents(spark, ROWS), content_hash=lambda text: F.lit("same")))


def test_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ROWS).withColumns({c: F.lit(1) for c in ("hash", "bare", "keep_id", "group_size", "first")})
    check(exact_groups(docs))
    assert without_copies(docs).columns == docs.columns
    assert exact_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    kept = {r.doc_id for r in without_copies(documents(spark, ROWS)).collect()}
    assert kept == {keep for keep, _, _ in brute(ROWS).values()}
    assert without_copies(documents(spark, [(None, "a"), (1, "b")])).count() == 2


def test_identical_rows_stay_once(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (3, "c"), (None, "d"), (None, "d"), (4, None), (4, None)]
    kept = [(r.doc_id, r.text) for r in without_copies(documents(spark, rows)).collect()]
    assert sorted(kept, key=str) == [(1, "a b"), (3, "c"), (4, None), (None, "d")]
