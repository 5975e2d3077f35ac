"""Incremental maintenance of the stored transfer ledger: merge batches by ``transfer_id``.

The ledger is a folder of Parquet batches. A merge appends its batch as it comes, without
a shuffle and without looking at what is stored, so it costs one write of the batch
whatever the size of the ledger. Readers take the copy of the greatest ``block_number`` of
each id: newer copies replace older ones, new ids are inserted, and a batch merged
again changes nothing. An append that is cut short leaves no visible rows.

Repeated deliveries, in one batch or several, leave surplus copies behind. ``compact_ledger`` writes the ledger
anew without them, into a fresh folder, so readers of the old one are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import TRANSFER_COLUMNS, TRANSFERS


def latest_per_id(rows: DataFrame, key: str = "transfer_id", order: str = "block_number") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    Partitioned by key, so work spreads across tasks; each key holds only its
    few re-delivered copies.
    """
    tie_break = [F.col(order).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rows.columns if c not in (key, order)]
    pick = Window.partitionBy(key).orderBy(*tie_break)
    return rows.withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") == 1).drop("_pick")


def _with_id(transfers: DataFrame) -> DataFrame:
    return transfers.select(*TRANSFER_COLUMNS).where(F.col("transfer_id").isNotNull())


def one_per_transfer(transfers: DataFrame) -> DataFrame:
    """The ledger that these transfers make: one row per transfer id, rows without an id left out."""
    return latest_per_id(_with_id(transfers))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger in its twelve staged columns; fails when there is none."""
    return one_per_transfer(spark.read.schema(TRANSFERS).parquet(path))


def merge_transfers(path: str, batch: DataFrame) -> None:
    """Merge ``batch`` (staged transfers) into the ledger stored at ``path``."""
    # Hashes and addresses are hex text, which zstd halves and the default codec does not.
    _with_id(batch).write.mode("append").option("compression", "zstd").parquet(path)


def compact_ledger(spark: SparkSession, path: str, into: str) -> None:
    """Write the ledger of ``path`` with one copy per id to the new folder ``into``; later merges go there."""
    read_ledger(spark, path).write.parquet(into)
