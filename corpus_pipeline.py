"""From raw documents to packed training batches.

The stages run in order, each over everything its predecessor kept, and each writes its
result to the cluster's shared folder before the next one reads it:

1. toxicity: documents predicted toxic go;
2. exact_copies: one document of each group of equal texts stays;
3. near_copies: one document of each group of near-duplicates stays;
4. mixing: documents are taken, repeated or left out so that sources reach their weights;
5. packing: the mixed documents are assigned to padded batches by their exact token counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, length_buckets, simhash, source_mixing, token_counts
from ledgerlens.llm import toxicity as toxicity_model
from ledgerlens.llm.staging import staged


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity_model.without_toxic(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.without_near_copies(docs, size=3, most_bits=2)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mixing.mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    counted = token_counts.token_counts(docs, token_counts.vocabulary_file())
    return length_buckets.pack(counted, F.col("n_tokens"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
