"""Exact numbers of active wallets over any span of days, from stored daily sets.

Each wallet has a number, and a day's wallets are a set of bits, stored in pieces that cover
32,768 numbers each. The wallets of several days together are the union of their bits, so
any span can be counted exactly without the transfers. Numbers follow the wallets' first
active day: wallets that come and go together lie in the same few pieces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_rank

SPANS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def daily_wallet_sets(transfers: DataFrame) -> DataFrame:
    """(transfer_date, bucket, wallets): the wallets that send or receive on each date, as bits.

    A date on which no transfer names a wallet has one row without a bucket.
    """
    dated = transfers.where("transfer_date is not null")
    sides = dated.select("transfer_date", F.explode(F.array("from_address", "to_address")).alias("wallet_address"))
    active = sides.where("wallet_address is not null").distinct()
    first = active.groupBy("wallet_address").agg(F.min("transfer_date").alias("first_date"))
    numbered = global_rank(first, [F.col("first_date"), F.col("wallet_address")], "number").select("wallet_address", "number")
    sets = (
        active.join(numbered, "wallet_address")
        .groupBy("transfer_date", F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("wallets"))
    )
    return dated.select("transfer_date").distinct().join(sets, "transfer_date", "left")


def active_wallets(daily: DataFrame, spans: Mapping[str, int] = SPANS) -> DataFrame:
    """Per date of ``daily_wallet_sets``: distinct wallets of the days that end with it, one column per span."""
    # One row per ledger day.
    days = F.broadcast(daily.select(F.col("transfer_date").alias("day")).distinct())
    age = F.date_diff("day", "transfer_date")
    near = daily.join(days, age.between(0, max(spans.values()) - 1))
    union = near.groupBy("day", "bucket").agg(*(F.bitmap_or_agg(F.when(age < span, F.col("wallets"))).alias(name) for name, span in spans.items()))
    counts = (F.coalesce(F.sum(F.bitmap_count(name)), F.lit(0)).cast("long").alias(name) for name in spans)
    return union.groupBy(F.col("day").alias("transfer_date")).agg(*counts)
