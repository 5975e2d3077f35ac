"""Hand-made lookup tables: wallet labels and opening balances.

Both are read with declared schemas, from Parquet or (for seeds kept in a
repository) headed CSV. Neither is deduplicated or trimmed: repeated rows are
data-quality findings that the checks report, not something to hide here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import OPENING_BALANCES, WALLET_LABELS


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    if path.lower().endswith(".csv"):
        return reader.option("header", True).csv(path)
    return reader.parquet(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Address-to-label lookup ``(address, label)``, addresses kept as typed."""
    return _read(spark, path, WALLET_LABELS).select("address", "label")


def read_opening_balances(spark: SparkSession, path: str) -> DataFrame:
    """Opening balances ``(address, balance)`` at the start of the window."""
    return _read(spark, path, OPENING_BALANCES).select("address", "balance")


def opening_rows(opening: DataFrame) -> DataFrame:
    """One row per opening line: lower-cased ``wallet_address`` and ``starting_balance``."""
    return opening.select(
        F.lower("address").alias("wallet_address"),
        F.col("balance").cast("decimal(38,6)").alias("starting_balance"),
    )


def initial_supply(opening: DataFrame) -> DataFrame:
    """One row: the sum of all opening balances, NULLs skipped, 0 when there are none."""
    return opening.agg(
        F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(38,6)").alias("initial_supply")
    )
