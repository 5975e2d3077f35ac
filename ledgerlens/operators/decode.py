"""From raw event logs to the typed, decoded ledger.

``filter_logs`` keeps one contract's Transfer events in a block window,
``decode_logs`` turns every kept row into ten typed columns, and
``malformed_logs`` routes rows that cannot be fully decoded to a quarantine.
All three are single projections/filters: no shuffle and no Python worker, so
they stream through whole-stage codegen at scan speed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, TokenConfig
from ledgerlens.functions.hexcodec import (
    amount_from_parts,
    amount_is_malformed,
    hex_digits,
    hex_to_long,
    long_from_parts,
    topic_address,
    utc_date_of_seconds,
)
from ledgerlens.schemas import DECODED_COLUMNS, RAW_LOG_COLUMNS


def is_token_transfer(config: TokenConfig = DEFAULT) -> Column:
    """Predicate: the row is a Transfer event of the tracked contract inside the block window."""
    block = hex_to_long("blockNumber")
    return (
        (F.lower("address") == F.lit(config.contract.lower()))
        & (F.lower(F.get(F.col("topics"), 0)) == F.lit(config.transfer_topic.lower()))
        & block.between(config.from_block, config.to_block)
    )


def filter_logs(logs: DataFrame, config: TokenConfig = DEFAULT) -> DataFrame:
    """Rows that are the token's Transfer events in the window, all columns unchanged.

    Repeated and re-delivered rows are all kept; rows without topics are dropped.
    """
    return logs.where(is_token_transfer(config))


_HEX_FIELDS = ("blockNumber", "timeStamp", "logIndex", "data")


def _with_hex_parts(logs: DataFrame) -> DataFrame:
    """The raw row plus each hex field's digits and significant digits, computed once.

    Kept as its own projection so the decoding expressions below reuse them
    instead of re-deriving them inside every branch of their conditionals.
    """
    digits = [hex_digits(c).alias(f"_{c}_d") for c in _HEX_FIELDS]
    with_digits = logs.select("transactionHash", "topics", *_HEX_FIELDS, *digits)
    return with_digits.select(
        "*", *[F.ltrim(F.col(f"_{c}_d"), F.lit("0")).alias(f"_{c}_s") for c in _HEX_FIELDS]
    )


#: The last second of the year 9999; later block times decode to NULL.
LAST_SECOND = 253_402_300_799


def _long(c: str) -> Column:
    return long_from_parts(F.col(c), F.col(f"_{c}_d"), F.col(f"_{c}_s"))


def decoded_columns(config: TokenConfig = DEFAULT) -> list[Column]:
    """The ten decoded columns, over a row that carries the hex parts of ``_with_hex_parts``."""
    seconds = F.when(_long("timeStamp").between(0, LAST_SECOND), _long("timeStamp"))
    from_address = topic_address("topics", 1)
    to_address = topic_address("topics", 2)
    zero = F.lit(config.zero_address)
    return [
        _long("blockNumber").alias("block_number"),
        F.timestamp_seconds(seconds).alias("timestamp"),
        utc_date_of_seconds(seconds).alias("transfer_date"),
        F.col("transactionHash").alias("tx_hash"),
        _long("logIndex").alias("log_index"),
        from_address.alias("from_address"),
        to_address.alias("to_address"),
        amount_from_parts(F.col("data"), F.col("_data_d"), F.col("_data_s"), config.decimals).alias("amount"),
        F.coalesce(from_address == zero, F.lit(False)).alias("is_mint"),
        F.coalesce(to_address == zero, F.lit(False)).alias("is_burn"),
    ]


def decode_logs(logs: DataFrame, config: TokenConfig = DEFAULT) -> DataFrame:
    """Every raw row as one decoded row; undecodable fields become NULL instead of failing."""
    return _with_hex_parts(logs).select(*decoded_columns(config))


def quarantine_reason() -> Column:
    """Why a kept Transfer row cannot be fully decoded, or NULL when it can."""
    return F.when(F.coalesce(F.size("topics"), F.lit(0)) < 3, F.lit("missing_topics")).when(
        amount_is_malformed("data"), F.lit("bad_amount")
    )


def malformed_logs(kept: DataFrame) -> DataFrame:
    """Kept rows that cannot be fully decoded: the eleven raw columns plus ``reason``."""
    return kept.select(*RAW_LOG_COLUMNS, quarantine_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def well_formed_logs(kept: DataFrame) -> DataFrame:
    """Kept rows that decode fully: exactly the rows ``malformed_logs`` does not return."""
    return kept.where(quarantine_reason().isNull())


def ledger_summary(decoded: DataFrame) -> DataFrame:
    """One row over the decoded ledger: counts by kind, volume, distinct parties, date span."""
    return decoded.agg(
        F.count(F.lit(1)).alias("total_transfers"),
        F.count_if("is_mint").alias("mint_count"),
        F.count_if("is_burn").alias("burn_count"),
        F.sum("amount").cast("decimal(38,6)").alias("total_volume"),
        F.count_distinct("from_address").alias("unique_senders"),
        F.count_distinct("to_address").alias("unique_receivers"),
        F.min("transfer_date").alias("first_date"),
        F.max("transfer_date").alias("last_date"),
    ).select(
        F.col("total_transfers").cast("long"),
        F.col("mint_count").cast("long"),
        F.col("burn_count").cast("long"),
        (F.col("total_transfers") - F.col("mint_count") - F.col("burn_count")).cast("long").alias("regular_count"),
        "total_volume",
        F.col("unique_senders").cast("long"),
        F.col("unique_receivers").cast("long"),
        "first_date",
        "last_date",
    )


def approx_ledger_summary(decoded: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact counts and volume with HyperLogLog estimates of distinct senders and receivers.

    ``lg_config_k=14`` gives a relative standard error near 0.8%, so the
    estimates stay well inside 5% while each task keeps one fixed-size sketch.
    """
    return decoded.agg(
        F.count(F.lit(1)).cast("long").alias("total_transfers"),
        F.count_if("is_mint").cast("long").alias("mint_count"),
        F.count_if("is_burn").cast("long").alias("burn_count"),
        F.sum("amount").cast("decimal(38,6)").alias("total_volume"),
        F.hll_sketch_estimate(F.hll_sketch_agg("from_address", lg_config_k)).cast("double").alias("est_senders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("to_address", lg_config_k)).cast("double").alias("est_receivers"),
    )


__all__ = [
    "DECODED_COLUMNS",
    "approx_ledger_summary",
    "decode_logs",
    "decoded_columns",
    "filter_logs",
    "is_token_transfer",
    "ledger_summary",
    "malformed_logs",
    "quarantine_reason",
    "well_formed_logs",
]
