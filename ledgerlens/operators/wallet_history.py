"""Wallets over time: bursts of activity, and the size tiers they pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import wallet_tier
from ledgerlens.operators.wallets import opening_by_wallet

_MONEY = "decimal(38,6)"
GAP_SECONDS = 1800


def wallet_sessions(transfers: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per wallet, runs of transfers with at most ``gap_seconds`` between one and the next.

    Sessions are first formed within each day, so that the busiest wallet is spread over as many
    tasks as the ledger has days. A day's session then counts as one event that lasts as long
    as it did, and sessions that touch across midnight join.
    """
    amount, nothing = F.coalesce("amount", F.lit(0)).cast(_MONEY), F.lit(0).cast(_MONEY)
    itself = F.coalesce(F.col("from_address") == F.col("to_address"), F.lit(False))
    sender = F.struct(F.col("from_address").alias("wallet_address"), amount.alias("sent"), F.when(itself, amount).otherwise(nothing).alias("received"))
    receiver = F.struct(F.when(~itself, F.col("to_address")).alias("wallet_address"), nothing.alias("sent"), amount.alias("received"))
    moves = transfers.select("block_timestamp", F.inline(F.array(sender, receiver))).where("wallet_address is not null and block_timestamp is not null")

    def length(seconds):
        # Times are whole seconds: half a second more makes a gap of exactly the limit count.
        return F.concat(seconds.cast("string"), F.lit(" seconds 500 milliseconds"))

    day = F.floor(F.unix_seconds("block_timestamp") / 86_400)
    in_day = moves.groupBy("wallet_address", day.alias("day"), F.session_window("block_timestamp", length(F.lit(gap_seconds)))).agg(
        F.min("block_timestamp").alias("start"), F.max("block_timestamp").alias("end"),
        F.count(F.lit(1)).alias("transfers"), F.sum("sent").alias("sent"), F.sum("received").alias("received"),
    )
    lasting = length(F.unix_seconds("end") - F.unix_seconds("start") + gap_seconds)
    whole = in_day.drop("session_window").groupBy("wallet_address", F.session_window("start", lasting)).agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("transfers").alias("transfer_count"),
        F.sum("sent").cast(_MONEY).alias("sent_amount"), F.sum("received").cast(_MONEY).alias("received_amount"),
    )
    return whole.drop("session_window")


def wallet_tier_history(daily_balances: DataFrame, opening: DataFrame) -> DataFrame:
    """Each wallet's unbroken stretches in one size tier: wallet_address, wallet_tier, valid_from, valid_to.

    The first stretch has no beginning and the last no end. A wallet's window holds one row
    per active day at most.
    """
    closing = daily_balances.select("wallet_address", F.col("transfer_date").alias("valid_from"), F.col("end_of_day_balance").alias("balance"))
    known = closing.select("wallet_address").distinct().join(opening_by_wallet(opening), "wallet_address", "full")
    at_start = known.select("wallet_address", F.lit(None).cast("date").alias("valid_from"), F.coalesce("opening", F.lit(0)).cast(_MONEY).alias("balance"))
    in_time = Window.partitionBy("wallet_address").orderBy(F.col("valid_from").asc_nulls_first())
    tiers = closing.unionByName(at_start).withColumn("wallet_tier", wallet_tier("balance"))
    changes = tiers.withColumn("before", F.lag("wallet_tier").over(in_time)).where("not (wallet_tier <=> before)")
    return changes.select("wallet_address", "wallet_tier", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
