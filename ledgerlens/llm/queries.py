"""The training-data operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)``, applies one operator to its whole table
with production parameters and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import collocations as phrases
from ledgerlens.llm import exact_dedup, length_buckets, near_vectors, personal_data, simhash, source_mixing, token_counts
from ledgerlens.llm import nearest_vectors as nearest
from ledgerlens.llm import repeated_passages as passages
from ledgerlens.llm import toxicity as toxicity_model


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_dedup.exact_groups(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The padded batch of every piece of every document, by exact token counts."""
    counted = token_counts.token_counts(_table(spark, tables_dir, "documents"), token_counts.vocabulary_file())
    return length_buckets.pack(counted, F.col("n_tokens"))


def source_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return source_mixing.source_mix(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_groups(_table(spark, tables_dir, "documents"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and group of every embedding."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity_model.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte-level BPE tokens of every document."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), token_counts.vocabulary_file())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages that stand earlier."""
    return passages.without_repeated_passages(_table(spark, tables_dir, "documents")).drop("kept_text")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest.nearest_vectors(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
