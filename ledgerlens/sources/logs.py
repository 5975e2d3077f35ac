"""Raw event-log source and sink.

Raw logs are read with a declared schema (never inferred) and written as plain
Parquet. Landing per-range fetch batches is a multi-path read: the batches are
concatenated by the scan itself, repeats kept, with no driver-side union loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import RAW_LOG_COLUMNS, RAW_LOGS


def read_raw_logs(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw logs with the declared eleven-column schema; fails when a path is missing."""
    paths = [path] if isinstance(path, str) else list(path)
    if not paths:
        raise ValueError("no raw log path given")
    return spark.read.schema(RAW_LOGS).parquet(*paths).select(*RAW_LOG_COLUMNS)


def write_raw_logs(logs: DataFrame, path: str) -> None:
    """Replace the raw log table at ``path`` (overwrite, never append)."""
    logs.select(*RAW_LOG_COLUMNS).write.mode("overwrite").parquet(path)


def land_raw_log_batches(spark: SparkSession, batch_paths: Sequence[str], out_path: str) -> DataFrame:
    """Land fetched batches as one raw table at ``out_path`` and return it as read back.

    All batch folders are read by one scan, so thousands of batches cost one
    job rather than a union of thousands of plans. Writing replaces any earlier
    output; repeated rows are kept.
    """
    write_raw_logs(read_raw_logs(spark, batch_paths), out_path)
    return read_raw_logs(spark, out_path)
