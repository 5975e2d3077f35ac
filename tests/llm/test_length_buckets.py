from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import queries
from ledgerlens.llm.length_buckets import best_boundaries, pack
from llm.helpers import documents


def padding(lengths, counts, boundaries):
    return sum(c * (min(b for b in boundaries if b >= n) - n) for n, c in zip(lengths, counts))


def test_boundaries_are_optimal():
    rng = random.Random(2)
    for _ in range(40):
        lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 8)))
        counts = [rng.randint(1, 9) for _ in lengths]
        for buckets in (1, 2, 3, 9):
            found = best_boundaries(np.array(lengths), np.array(counts), buckets)
            assert len(found) <= buckets
            options = (c for k in range(min(buckets, len(lengths))) for c in itertools.combinations(lengths[:-1], k))
            assert padding(lengths, counts, found) == min(padding(lengths, counts, [*c, lengths[-1]]) for c in options)


def test_every_token_is_packed_once(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 90)) for i in range(500)] + [(7, "w " * 50), (900, None), (901, "w " * 1001)]
    out = pack(documents(spark, rows), context=100, buckets=4, batch_tokens=400).collect()
    packed, batches = Counter(), defaultdict(list)
    for r in out:
        packed[r.doc_id] += r.length
        assert (r.batch is None) == (r.length == 0)
        if r.batch:
            assert r.length <= r.padded_length <= 100
            batches[r.batch].append(r.padded_length)
    expected = Counter()
    for i, text in rows:
        expected[i] += len((text or "").split())
    assert packed == expected
    assert all(len(set(b)) == 1 and sum(b) <= 400 for b in batches.values())
    assert len({r.padded_length for r in out if r.batch}) <= 4


def test_documents_are_packed_by_tokens(spark, scratch_dir):
    texts = ["Well, \"no\" - it's (almost) over; isn't it? " * 200, "x7-" * 4000, "short", ""]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}
    docs = documents(spark, list(enumerate(texts)))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for packed in (queries.packed_batches(spark, scratch_dir), corpus_pipeline.packing(spark, docs, scratch_dir)):
        found = Counter()
        for r in packed.collect():
            found[r.doc_id] += r.length
            assert r.length <= 2048
        assert found == expected


def test_texts_without_tokens_stay_spread(spark):
    docs = documents(spark, [(i, "") for i in range(4000)] + [(5000, "one")]).repartition(4)
    out = pack(docs).where("length = 0").groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.count("batch").alias("batches")).collect()
    assert len(out) > 1 and sum(r["rows"] for r in out) == 4000 and not any(r["batches"] for r in out)


def test_empty_table(spark):
    assert pack(documents(spark, [(1, "a")]).limit(0)).count() == 0
