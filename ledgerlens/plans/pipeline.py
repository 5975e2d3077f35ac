"""Batch jobs: ingest, quarantine, load, and the full model build.

Each job takes its input and output locations as arguments and replaces its
outputs in full, so a run stopped part-way and started again ends with the
same tables as one clean run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import DEFAULT, TokenConfig
from ledgerlens.operators import decode, quality
from ledgerlens.plans.models import MARTS, PUBLISHED_MODELS, LedgerModels
from ledgerlens.schemas import RAW_LOGS
from ledgerlens.sources.logs import read_raw_logs
from ledgerlens.sources.seeds import read_labels, read_opening_balances
from ledgerlens.sources.tables import load_table, read_decoded, save_table, verify_load, write_decoded

QUARANTINE = T.StructType([*RAW_LOGS.fields, T.StructField("reason", T.StringType())])


def ingest_transfer_logs(
    spark: SparkSession, raw_path: str, decoded_path: str, config: TokenConfig = DEFAULT
) -> DataFrame:
    """Read raw logs, keep the token's Transfer events in the window, decode, write, read back.

    Filter and decode are one projection over the scan; one shuffle then brings each day's
    rows together for the write partitioned by ``transfer_date``.
    """
    raw = read_raw_logs(spark, raw_path)
    decoded = decode.decode_logs(decode.filter_logs(raw, config), config)
    write_decoded(decoded, decoded_path)
    return read_decoded(spark, decoded_path)


def quarantine_transfer_logs(
    spark: SparkSession,
    raw_path: str,
    decoded_path: str,
    quarantine_path: str,
    config: TokenConfig = DEFAULT,
) -> DataFrame:
    """Split the kept Transfer rows: malformed ones to a quarantine, the rest decoded.

    The kept rows feed two writes, so they are read from storage once and held
    (memory, spilling to disk) until both writes finish. Returns the
    quarantine as read back: the raw columns plus ``reason``.
    """
    kept = decode.filter_logs(read_raw_logs(spark, raw_path), config).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        decode.malformed_logs(kept).write.mode("overwrite").parquet(quarantine_path)
        write_decoded(decode.decode_logs(decode.well_formed_logs(kept), config), decoded_path)
    finally:
        kept.unpersist()
    return spark.read.schema(QUARANTINE).parquet(quarantine_path)


def load_transfers_table(spark: SparkSession, decoded_path: str, table: str, location: str) -> DataFrame:
    """Reload the decoded files into ``table`` in full and describe the load."""
    load_table(spark, decoded_path, table, location)
    return verify_load(spark, table)


def build_ledger_models(
    spark: SparkSession,
    raw_path: str,
    labels_path: str,
    opening_path: str,
    out_dir: str,
    config: TokenConfig = DEFAULT,
    database: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The full batch run: decode, stage, build and publish every model, then run the checks.

    The decoded table is written partitioned by date and re-read, so every
    model builds from stored files rather than re-decoding raw logs. Each further
    model is stored as a table once and read by those after it. Returns ``(model row counts, quality report)``.
    """
    out = out_dir.rstrip("/")
    ingest_transfer_logs(spark, raw_path, f"{out}/decoded", config)
    stored_decoded = read_decoded(spark, f"{out}/decoded")
    labels = read_labels(spark, labels_path)
    opening = read_opening_balances(spark, opening_path)

    def table_name(model: str) -> str:
        return f"{database}.{model}" if database else model

    staged = LedgerModels(read_raw_logs(spark, raw_path), labels, opening, config)
    staged.__dict__["decoded"] = stored_decoded
    stored_decoded.createOrReplaceTempView("decoded")
    published: dict[str, DataFrame] = {"decoded": stored_decoded}
    for model in PUBLISHED_MODELS[1:]:
        save_table(getattr(staged, model), table_name(model), f"{out}/{model}")
        stored = spark.table(table_name(model))
        staged.__dict__[model] = stored
        published[model] = stored

    counts = None
    for model in PUBLISHED_MODELS:
        row = published[model].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(model).alias("model"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    report = quality.quality_report(published)
    save_table(report, table_name("quality_report"), f"{out}/quality_report")
    return counts, spark.table(table_name("quality_report"))


__all__ = [
    "MARTS",
    "build_ledger_models",
    "ingest_transfer_logs",
    "load_transfers_table",
    "quarantine_transfer_logs",
]
