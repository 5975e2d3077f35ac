"""Wallet state: lifetime flows, balances, labels, and end-of-day balance history.

``wallet_activity`` scans the ledger once: each transfer becomes a sender row
and a receiver row (``inline``), and one partially aggregated ``groupBy``
folds them per address. A hot exchange wallet that sends a tenth of all
transfers is therefore reduced to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import activity_span_days, label_or_unknown, wallet_balance, wallet_tier

_MONEY = "decimal(38,6)"


def _zero():
    return F.lit(0).cast(_MONEY)


def wallet_flows(transfers: DataFrame) -> DataFrame:
    """Per address, both directions in one pass: counts, sums, first and last activity.

    A NULL sender and a NULL receiver stay two separate rows, because the side
    is part of the grouping key for NULL addresses only.
    """
    amount, ts = F.col("amount"), F.col("block_timestamp")
    sides = F.array(
        F.struct(
            F.col("from_address").alias("wallet_address"),
            F.lit(1).alias("sent"),
            amount.alias("sent_amount"),
            F.lit(0).alias("received"),
            F.lit(None).cast(_MONEY).alias("received_amount"),
            ts.alias("ts"),
            F.lit("from").alias("side"),
        ),
        F.struct(
            F.col("to_address").alias("wallet_address"),
            F.lit(0).alias("sent"),
            F.lit(None).cast(_MONEY).alias("sent_amount"),
            F.lit(1).alias("received"),
            amount.alias("received_amount"),
            ts.alias("ts"),
            F.lit("to").alias("side"),
        ),
    )
    rows = transfers.select(F.inline(sides)).withColumn(
        "null_side", F.when(F.col("wallet_address").isNull(), F.col("side"))
    )
    return rows.groupBy("wallet_address", "null_side").agg(
        F.sum("sent").cast("long").alias("tx_sent_count"),
        F.coalesce(F.sum("sent_amount"), _zero()).cast(_MONEY).alias("total_sent_amount"),
        F.sum("received").cast("long").alias("tx_received_count"),
        F.coalesce(F.sum("received_amount"), _zero()).cast(_MONEY).alias("total_received_amount"),
        F.min("ts").alias("first_active_at"),
        F.max("ts").alias("last_active_at"),
    ).drop("null_side")


def merged_flows(flows: DataFrame) -> DataFrame:
    """``wallet_flows`` of several batches together, from the flows of each."""
    sending = F.when(F.col("wallet_address").isNull(), F.col("tx_sent_count") > 0).alias("sending")
    sums = ("tx_sent_count", "total_sent_amount", "tx_received_count", "total_received_amount")
    return flows.groupBy("wallet_address", sending).agg(
        *[F.sum(c).cast(flows.schema[c].dataType).alias(c) for c in sums],
        F.min("first_active_at").alias("first_active_at"),
        F.max("last_active_at").alias("last_active_at"),
    ).drop("sending")


def with_opening_balances(flows: DataFrame, opening: DataFrame) -> DataFrame:
    """Full outer join of flows to opening rows on address, so dormant holders appear.

    ``opening`` holds ``(wallet_address, starting_balance)`` rows, not
    deduplicated: an address listed twice yields two rows. Counts, sums and the
    starting balance default to 0; balance = opening + received - sent.
    """
    f, o = flows.alias("f"), opening.alias("o")
    joined = f.join(o, F.col("f.wallet_address") == F.col("o.wallet_address"), "full")
    starting = F.coalesce(F.col("o.starting_balance"), _zero()).cast(_MONEY)
    sent_count = F.coalesce(F.col("tx_sent_count"), F.lit(0)).cast("long")
    received_count = F.coalesce(F.col("tx_received_count"), F.lit(0)).cast("long")
    sent = F.coalesce(F.col("total_sent_amount"), _zero()).cast(_MONEY)
    received = F.coalesce(F.col("total_received_amount"), _zero()).cast(_MONEY)
    return joined.select(
        F.coalesce("f.wallet_address", "o.wallet_address").alias("wallet_address"),
        starting.alias("starting_balance"),
        sent_count.alias("tx_sent_count"),
        sent.alias("total_sent_amount"),
        received_count.alias("tx_received_count"),
        received.alias("total_received_amount"),
        (sent_count + received_count).alias("total_tx_count"),
        wallet_balance(starting, received, sent).alias("current_balance"),
        F.col("first_active_at"),
        F.col("last_active_at"),
        activity_span_days("first_active_at", "last_active_at").alias("account_age_days"),
    )


def wallet_activity(transfers: DataFrame, opening: DataFrame) -> DataFrame:
    """Lifetime flows, balance and activity span per address, from transfers plus opening rows."""
    return with_opening_balances(wallet_flows(transfers), opening)


def label_wallets(wallets: DataFrame, labels: DataFrame, address_col: str = "wallet_address") -> DataFrame:
    """Case-insensitive left lookup of labels; k matches give k rows, a miss gives ``Unknown``.

    The join is a plain equi-join on the lower-cased address; adaptive
    execution turns it into a broadcast only when the label side measures small.
    """
    keyed = labels.select(F.lower("address").alias("_label_address"), F.col("label").alias("_label"))
    joined = wallets.join(keyed, F.lower(F.col(address_col)) == F.col("_label_address"), "left")
    return joined.withColumn("wallet_label", label_or_unknown("_label")).drop("_label_address", "_label")


def dim_wallets(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Every wallet_activity row with its label and balance tier."""
    labelled = label_wallets(activity, labels)
    return labelled.select(
        "wallet_address",
        "wallet_label",
        wallet_tier("current_balance").alias("wallet_tier"),
        "starting_balance",
        "tx_sent_count",
        "total_sent_amount",
        "tx_received_count",
        "total_received_amount",
        "total_tx_count",
        "current_balance",
        "first_active_at",
        "last_active_at",
        "account_age_days",
    )


def opening_by_wallet(opening: DataFrame) -> DataFrame:
    """Opening balance per lower-cased wallet: the sum of its rows, NULLs skipped."""
    return (
        opening.where(F.col("wallet_address").isNotNull())
        .groupBy("wallet_address")
        .agg(F.coalesce(F.sum("starting_balance"), _zero()).cast(_MONEY).alias("opening"))
    )


def daily_wallet_flows(transfers: DataFrame) -> DataFrame:
    """Per (wallet, date) with activity: received and sent sums (a self-transfer counts in both)."""
    amount = F.col("amount")
    sides = F.array(
        F.struct(F.col("from_address").alias("wallet_address"), F.lit(None).cast(_MONEY).alias("rcv"), amount.alias("snt")),
        F.struct(F.col("to_address").alias("wallet_address"), amount.alias("rcv"), F.lit(None).cast(_MONEY).alias("snt")),
    )
    rows = transfers.select("transfer_date", F.inline(sides)).where(F.col("wallet_address").isNotNull())
    return rows.groupBy("wallet_address", "transfer_date").agg(
        F.coalesce(F.sum("rcv"), _zero()).cast(_MONEY).alias("daily_received"),
        F.coalesce(F.sum("snt"), _zero()).cast(_MONEY).alias("daily_sent"),
    )


def wallet_daily_balances(transfers: DataFrame, opening: DataFrame) -> DataFrame:
    """Each wallet's end-of-day balance on every day it sends or receives.

    The running sum is a window partitioned by wallet, so it spreads over all
    tasks; a wallet's partition holds one row per active day (bounded by the
    days in the ledger), never one row per transfer.
    """
    daily = daily_wallet_flows(transfers)
    start = opening_by_wallet(opening)
    by_day = Window.partitionBy("wallet_address").orderBy("transfer_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = daily.join(start, "wallet_address", "left")
    net = F.col("daily_received") - F.col("daily_sent")
    return joined.select(
        "wallet_address",
        "transfer_date",
        "daily_received",
        "daily_sent",
        (F.coalesce(F.col("opening"), _zero()) + F.sum(net).over(by_day)).cast(_MONEY).alias("end_of_day_balance"),
    )


def holder_filter(wallets: DataFrame, balance_col: str = "current_balance") -> DataFrame:
    """Wallet rows holding a positive balance."""
    return wallets.where(F.col(balance_col) > 0)


def active_holder_count() -> Column:
    """Aggregate expression: number of wallet rows with a positive current balance."""
    return F.count_if(F.col("current_balance") > 0).cast("long")


def holder_churn(daily_balances: DataFrame, opening: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per ledger day: wallets that became holders and wallets that stopped holding.

    A wallet's balance before an active day is its previous active day's
    end-of-day balance, or its opening balance before its first one. Only
    active days can change a balance, so the lag is per wallet (a window
    partitioned by wallet over its active days).
    """
    start = opening_by_wallet(opening)
    previous = Window.partitionBy("wallet_address").orderBy("transfer_date")
    with_before = daily_balances.join(start, "wallet_address", "left").select(
        "transfer_date",
        F.coalesce(
            F.lag("end_of_day_balance").over(previous), F.col("opening"), _zero()
        ).alias("before"),
        F.col("end_of_day_balance").alias("after"),
    )
    changes = with_before.groupBy("transfer_date").agg(
        F.count_if((F.col("before") <= 0) & (F.col("after") > 0)).cast("long").alias("new_holders"),
        F.count_if((F.col("before") > 0) & (F.col("after") <= 0)).cast("long").alias("exited_holders"),
    )
    days = transfers.where(F.col("transfer_date").isNotNull()).select("transfer_date").distinct()
    zero = F.lit(0).cast("long")
    return days.join(changes, "transfer_date", "left").select(
        "transfer_date",
        F.coalesce("new_holders", zero).alias("new_holders"),
        F.coalesce("exited_holders", zero).alias("exited_holders"),
        (F.coalesce("new_holders", zero) - F.coalesce("exited_holders", zero)).alias("net_holder_change"),
    )
