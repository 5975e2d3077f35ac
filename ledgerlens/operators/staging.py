"""The clean, keyed, typed transfer ledger that every model reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import transfer_id, transfer_type
from ledgerlens.schemas import TRANSFER_COLUMNS


def stage_transfers(decoded: DataFrame) -> DataFrame:
    """Decoded rows keyed by ``transfer_id``, addresses lower-cased, typed by kind.

    One output row per input row (repeats kept), in a single projection.
    """
    return decoded.select(
        transfer_id("tx_hash", "log_index").alias("transfer_id"),
        F.col("block_number").cast("long").alias("block_number"),
        F.col("timestamp").alias("block_timestamp"),
        F.col("transfer_date"),
        F.col("tx_hash"),
        F.col("log_index").try_cast("int").alias("log_index"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        F.col("amount").cast("decimal(38,6)").alias("amount"),
        F.col("is_mint"),
        F.col("is_burn"),
        transfer_type("is_mint", "is_burn").alias("transfer_type"),
    )


def stack_addresses(transfers: DataFrame) -> DataFrame:
    """Two rows per transfer, sender then receiver, tagged with the column they came from.

    One scan: each row is exploded in place instead of unioning two scans.
    """
    sides = F.array(
        F.struct(F.lit("from_address").alias("column_name"), F.col("from_address").alias("address")),
        F.struct(F.lit("to_address").alias("column_name"), F.col("to_address").alias("address")),
    )
    return transfers.select("transfer_id", "tx_hash", F.inline(sides))


def supply_events(transfers: DataFrame) -> DataFrame:
    """Mints and burns only."""
    return transfers.where(F.col("is_mint") | F.col("is_burn"))


__all__ = ["TRANSFER_COLUMNS", "stack_addresses", "stage_transfers", "supply_events"]
