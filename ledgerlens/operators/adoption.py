"""Who uses the token, and how long they hold it: cohorts, flows between size tiers, age of supply.

All three reduce the ledger to one row per wallet and day (or month) with partial
aggregation first. The windows that follow see at most one row per wallet and day, so
the busiest wallet's window is bounded by the calendar and never by its transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import wallet_tier
from ledgerlens.operators.wallets import daily_wallet_flows, opening_by_wallet, wallet_daily_balances

_MONEY = "decimal(38,6)"


def wallet_retention(transfers: DataFrame, opening: DataFrame) -> DataFrame:
    """Per cohort and later month: how many of the cohort's wallets are active.

    A wallet's cohort is its first active month. Wallets that held tokens before the
    ledger starts are not new: they form the cohort NULL.
    """
    month = F.trunc("transfer_date", "month").alias("active_month")
    active = (
        transfers.where(F.col("transfer_date").isNotNull())
        .select(month, F.explode(F.array("from_address", "to_address")).alias("wallet_address"))
        .where(F.col("wallet_address").isNotNull())
        .distinct()
    )
    held_before = opening_by_wallet(opening).where(F.col("opening") > 0)
    first = F.min("active_month").over(Window.partitionBy("wallet_address"))
    members = active.withColumn("first_month", first).join(held_before, "wallet_address", "left")
    counts = members.groupBy(
        F.when(F.col("opening").isNull(), F.col("first_month")).alias("cohort_month"), "active_month"
    ).agg(
        F.count(F.lit(1)).alias("active_wallets"),
        F.count_if(F.col("active_month") == F.col("first_month")).alias("_joined"),
    )
    size = F.sum("_joined").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "active_month",
        "active_wallets",
        "cohort_size",
        (F.col("active_wallets") / F.col("cohort_size") * 100).alias("retention_pct"),
    )


def tier_flows(transfers: DataFrame, opening: DataFrame) -> DataFrame:
    """Daily regular transfers between the size tiers their parties had when the day began.

    Transfers are folded per day and pair of wallets before they meet the two tiers.
    """
    dated = transfers.where(F.col("transfer_date").isNotNull())
    at_start = F.col("end_of_day_balance") - F.col("daily_received") + F.col("daily_sent")
    tiers = wallet_daily_balances(dated, opening).select("transfer_date", "wallet_address", wallet_tier(at_start).alias("tier"))
    senders = tiers.withColumnsRenamed({"wallet_address": "from_address", "tier": "sender_tier"})
    receivers = tiers.withColumnsRenamed({"wallet_address": "to_address", "tier": "receiver_tier"})
    pairs = (
        dated.where(F.col("transfer_type") == "transfer")
        .groupBy("transfer_date", "from_address", "to_address")
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount"))
    )
    tiered = pairs.join(senders, ["transfer_date", "from_address"], "left").join(
        receivers, ["transfer_date", "to_address"], "left"
    )
    return tiered.groupBy("transfer_date", "sender_tier", "receiver_tier").agg(
        F.sum("transfers").alias("transfer_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(_MONEY).alias("volume"),
        F.count_distinct("from_address").alias("sender_count"),
        F.count_distinct("to_address").alias("receiver_count"),
    )


def supply_age(transfers: DataFrame, opening: DataFrame) -> DataFrame:
    """Current positive balances by the date on which the tokens were received.

    A balance consists of the wallet's latest receipts, going back until they add up to
    it. An opening balance is a receipt without a date; the date is NULL for whatever
    dated receipts do not cover.
    """
    none = F.lit(None)
    opened = opening.select(
        none.cast("date").alias("transfer_date"),
        none.cast("string").alias("from_address"),
        F.col("wallet_address").alias("to_address"),
        F.col("starting_balance").alias("amount"),
    )
    flows = daily_wallet_flows(transfers.select(*opened.columns).unionByName(opened))
    wallet = Window.partitionBy("wallet_address")
    later = wallet.orderBy(F.col("transfer_date").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("balance") - F.coalesce(F.sum("daily_received").over(later), F.lit(0))
    held = F.when(F.col("transfer_date").isNull(), F.col("left")).otherwise(F.least("left", "daily_received"))
    by_date = (
        flows.withColumn("balance", F.sum(F.col("daily_received") - F.col("daily_sent")).over(wallet))
        .withColumn("left", left)
        .select(F.col("transfer_date").alias("acquired_date"), held.cast(_MONEY).alias("held"))
        .where(F.col("held") > 0)
        .groupBy("acquired_date")
        .agg(F.sum("held").cast(_MONEY).alias("held_amount"), F.count(F.lit(1)).alias("wallet_count"))
    )
    total = F.sum("held_amount").over(Window.partitionBy())
    share = F.col("held_amount").cast("double") / total.cast("double") * 100
    return by_date.withColumn("share_pct", share)
