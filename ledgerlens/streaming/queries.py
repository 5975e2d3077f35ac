"""Streaming queries over a folder of input tables, run to completion.

Each function streams ``raw_logs.parquet``, one file or a folder of part files, drives the stream until everything available has been
processed (``availableNow``), and returns what the sink holds. Sinks and
checkpoints live in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import run_dir
from ledgerlens.sources.seeds import initial_supply, opening_rows, read_labels, read_opening_balances
from ledgerlens.streaming import ledger


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Given as a pattern, the table may be one file; a plain path has to be a folder.
    return ledger.raw_log_stream(spark, f"{tables_dir.rstrip('/')}/raw_logs.parque[t]")


def stream_stage_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream-stage")
    ledger.start_stage_transfers(_raw(spark, tables_dir), f"{out}/ledger", f"{out}/checkpoint").awaitTermination()
    return ledger.read_staged_sink(spark, f"{out}/ledger")


def stream_large_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream-large")
    labels = read_labels(spark, f"{tables_dir.rstrip('/')}/wallet_labels.parquet")
    ledger.start_large_transactions(
        _raw(spark, tables_dir), labels, f"{out}/alerts", f"{out}/checkpoint"
    ).awaitTermination()
    return ledger.read_large_sink(spark, f"{out}/alerts")


def stream_daily_transfer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream-summary")
    ledger.start_daily_transfer_summary(
        _raw(spark, tables_dir), f"{out}/parties", f"{out}/summary", f"{out}/checkpoint"
    ).awaitTermination()
    return ledger.read_summary_sink(spark, f"{out}/summary")


def stream_supply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream-supply")
    opening = read_opening_balances(spark, f"{tables_dir.rstrip('/')}/opening_balances.parquet")
    ledger.start_supply_changes(_raw(spark, tables_dir), f"{out}/daily", f"{out}/checkpoint").awaitTermination()
    return ledger.read_supply_changes(spark, f"{out}/daily", initial_supply(opening))


def stream_wallet_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream-wallets")
    opening = read_opening_balances(spark, f"{tables_dir.rstrip('/')}/opening_balances.parquet")
    ledger.start_wallet_balances(_raw(spark, tables_dir), f"{out}/changes", f"{out}/checkpoint").awaitTermination()
    return ledger.read_wallet_balances(spark, f"{out}/changes", opening_rows(opening))
