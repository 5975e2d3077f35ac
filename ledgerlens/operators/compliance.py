"""Large-transfer monitoring: the labelled, tiered compliance list and its roll-ups.

Transfers are filtered to the threshold before any join, so only the large
ones meet the label table. Both label lookups are equi-joins on the
lower-cased address; adaptive execution broadcasts the label side when it
measures small and otherwise splits a hot counterparty with its skew-join
handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, TokenConfig
from ledgerlens.functions.ledger import label_or_unknown, size_tier
from ledgerlens.operators.supply import daily_mints_burns
from ledgerlens.operators.wallets import opening_by_wallet, wallet_daily_balances

LARGE_COLUMNS = (
    "transfer_id",
    "block_number",
    "block_timestamp",
    "transfer_date",
    "tx_hash",
    "log_index",
    "from_address",
    "to_address",
    "amount",
    "transfer_type",
)


def large_transfers(transfers: DataFrame, threshold: int = 100_000) -> DataFrame:
    """Transfers of at least ``threshold`` tokens, mints and burns included."""
    return transfers.where(F.col("amount") >= F.lit(threshold)).select(*LARGE_COLUMNS)


def label_counterparties(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach ``from_label`` and ``to_label``; m and k label matches give m * k rows."""
    keyed = labels.select(F.lower("address").alias("_address"), F.col("label"))
    senders = keyed.select(F.col("_address").alias("_from_key"), F.col("label").alias("_from_label"))
    receivers = keyed.select(F.col("_address").alias("_to_key"), F.col("label").alias("_to_label"))
    with_from = transfers.join(senders, F.lower("from_address") == F.col("_from_key"), "left")
    with_both = with_from.join(receivers, F.lower("to_address") == F.col("_to_key"), "left")
    return with_both.withColumn("from_label", label_or_unknown("_from_label")).withColumn(
        "to_label", label_or_unknown("_to_label")
    ).drop("_from_key", "_from_label", "_to_key", "_to_label")


def large_transactions(transfers: DataFrame, labels: DataFrame, config: TokenConfig = DEFAULT) -> DataFrame:
    """The compliance list: every large transfer with both labels and a size tier."""
    labelled = label_counterparties(large_transfers(transfers, config.large_threshold), labels)
    return labelled.select(*LARGE_COLUMNS, "from_label", "to_label", size_tier("amount").alias("size_tier"))


def threshold_counts(large: DataFrame, levels: tuple[int, int, int] = (100_000, 1_000_000, 10_000_000)) -> DataFrame:
    """One row: cumulative counts of rows at or above each threshold."""
    names = ("gt_100k", "gt_1m", "gt_10m")
    return large.agg(
        *[F.count_if(F.col("amount") >= F.lit(level)).cast("long").alias(name) for name, level in zip(names, levels)]
    )


def daily_large_activity(large: DataFrame) -> DataFrame:
    """Per date with large transfers: count and volume."""
    return large.groupBy("transfer_date").agg(
        F.count(F.lit(1)).cast("long").alias("tx_count"),
        F.sum("amount").cast("decimal(38,6)").alias("total_volume"),
    )


def daily_large_by_tier(large: DataFrame) -> DataFrame:
    """Count per (date, size tier); absent pairs have no row."""
    return large.groupBy("transfer_date", "size_tier").agg(F.count(F.lit(1)).cast("long").alias("tx_count"))


def top_transfers(large: DataFrame, k: int = 20) -> DataFrame:
    """The k largest rows with their position; a distributed top-k, never a full sort."""
    order = [F.col("amount").desc(), F.col("transfer_id").asc(), F.col("from_label").asc(), F.col("to_label").asc()]
    leaders = large.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order))
    return leaders.select(
        position.cast("int").alias("position"),
        "transfer_date",
        "tx_hash",
        "transfer_id",
        "from_label",
        "to_label",
        "amount",
        "size_tier",
    )


def large_transfer_counterparties(large: DataFrame) -> DataFrame:
    """Per label: large transfers sent and received, by count and volume (label fan-out as it stands).

    Each large row is one sent row for its sender label and one received row
    for its receiver label, folded by one partially aggregated ``groupBy``.
    """
    zero = F.lit(0).cast("decimal(38,6)")
    none = F.lit(None).cast("decimal(38,6)")
    amount = F.col("amount")
    sides = F.array(
        F.struct(
            F.col("from_label").alias("label"),
            F.lit(1).alias("sent"),
            amount.alias("sent_volume"),
            F.lit(0).alias("received"),
            none.alias("received_volume"),
        ),
        F.struct(
            F.col("to_label").alias("label"),
            F.lit(0).alias("sent"),
            none.alias("sent_volume"),
            F.lit(1).alias("received"),
            amount.alias("received_volume"),
        ),
    )
    return large.select(F.inline(sides)).groupBy("label").agg(
        F.sum("sent").cast("long").alias("sent_count"),
        F.coalesce(F.sum("sent_volume"), zero).cast("decimal(38,6)").alias("sent_volume"),
        F.sum("received").cast("long").alias("received_count"),
        F.coalesce(F.sum("received_volume"), zero).cast("decimal(38,6)").alias("received_volume"),
    )


def exchange_wallets(labels: DataFrame, pattern: str = "exchange") -> DataFrame:
    """Distinct (wallet_address, exchange_label) of label rows that contain ``pattern``, ignoring case."""
    return (
        labels.where(F.lower("label").contains(pattern.lower()))
        .select(F.lower("address").alias("wallet_address"), F.col("label").alias("exchange_label"))
        .distinct()
    )


def exchange_net_flows(transfers: DataFrame, labels: DataFrame, pattern: str = "exchange") -> DataFrame:
    """Per date and exchange label: tokens flowing in and out of the labelled wallets.

    Each transfer is one outflow row for its sender and one inflow row for its receiver.
    They are folded per date and wallet before they meet the labels, so a hot exchange
    wallet reaches the join as one row a day.
    """
    money = "decimal(38,6)"
    zero = F.lit(0).cast(money)
    amount = F.coalesce(F.col("amount"), zero)
    sides = F.array(
        F.struct(
            F.col("from_address").alias("wallet_address"),
            zero.alias("inflow"),
            amount.alias("outflow"),
            F.lit(0).alias("n_in"),
            F.lit(1).alias("n_out"),
        ),
        F.struct(
            F.col("to_address").alias("wallet_address"),
            amount.alias("inflow"),
            zero.alias("outflow"),
            F.lit(1).alias("n_in"),
            F.lit(0).alias("n_out"),
        ),
    )
    folded = (
        transfers.select("transfer_date", F.inline(sides))
        .groupBy("transfer_date", "wallet_address")
        .agg(*[F.sum(c).alias(c) for c in ("n_in", "inflow", "n_out", "outflow")])
    )
    return folded.join(exchange_wallets(labels, pattern), "wallet_address").groupBy("transfer_date", "exchange_label").agg(
        F.sum("n_in").cast("long").alias("inflow_count"),
        F.sum("inflow").cast(money).alias("inflow"),
        F.sum("n_out").cast("long").alias("outflow_count"),
        F.sum("outflow").cast(money).alias("outflow"),
        (F.sum("inflow") - F.sum("outflow")).cast(money).alias("net_flow"),
    )


def exchange_concentration(
    transfers: DataFrame, labels: DataFrame, opening: DataFrame, initial_supply: DataFrame, pattern: str = "exchange"
) -> DataFrame:
    """Per ledger day: what labelled exchanges hold at its end, and their share of circulating supply.

    Only days on which an exchange wallet moves tokens change its balance. Those changes
    are summed per day and then over the calendar, so no wallet is repeated for each day.
    """
    money = "decimal(38,6)"
    zero = F.lit(0).cast(money)
    wallets_of = exchange_wallets(labels, pattern).select("wallet_address").distinct()
    start = opening_by_wallet(opening).join(wallets_of, "wallet_address", "left_semi")
    moved = wallet_daily_balances(transfers.where(F.col("transfer_date").isNotNull()), opening).join(
        wallets_of, "wallet_address", "left_semi"
    )
    previous = F.lag("end_of_day_balance").over(Window.partitionBy("wallet_address").orderBy("transfer_date"))
    steps = moved.join(start, "wallet_address", "left").select(
        "transfer_date",
        F.greatest("end_of_day_balance", zero).alias("after"),
        F.greatest(F.coalesce(previous, "opening", zero), zero).alias("before"),
    )
    changes = steps.groupBy("transfer_date").agg(
        (F.count_if(F.col("after") > 0) - F.count_if(F.col("before") > 0)).alias("wallets"),
        (F.sum("after") - F.sum("before")).alias("balance"),
    )
    held = start.where(F.col("opening") > 0).agg(F.count(F.lit(1)).alias("wallets_0"), F.sum("opening").alias("balance_0"))
    days = transfers.where(F.col("transfer_date").isNotNull()).select("transfer_date").distinct()
    supply = daily_mints_burns(transfers).select("transfer_date", "daily_net_change")
    so_far = Window.orderBy("transfer_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(first: str, change: str):
        return F.coalesce(F.col(first), F.lit(0)) + F.coalesce(F.sum(change).over(so_far), F.lit(0))

    daily = days.join(changes, "transfer_date", "left").join(supply, "transfer_date", "left")
    totals = daily.crossJoin(F.broadcast(held)).crossJoin(F.broadcast(initial_supply)).select(
        "transfer_date",
        running("wallets_0", "wallets").cast("long").alias("exchange_wallet_count"),
        running("balance_0", "balance").cast(money).alias("exchange_balance"),
        running("initial_supply", "daily_net_change").cast(money).alias("circulating_supply"),
    )
    share = F.col("exchange_balance").cast("double") / F.col("circulating_supply").cast("double") * 100
    return totals.withColumn("share_pct", F.when(F.col("circulating_supply") > 0, share))


def structured_transfers(ledger: DataFrame, labels: DataFrame, threshold: int = 100_000) -> DataFrame:
    """Wallets that send ``threshold`` tokens or more in a day in transfers that each stay below it.

    ``ledger`` holds one row per transfer id, so re-delivered logs raise no alert. Labels
    are gathered into one sorted list per address and attached to the alerts alone.
    """
    small = ledger.where(
        (F.col("transfer_type") == "transfer")
        & (F.col("amount") < threshold)
        & F.col("from_address").isNotNull()
        & F.col("transfer_date").isNotNull()
    )
    alerts = (
        small.groupBy("transfer_date", "from_address")
        .agg(
            F.count(F.lit(1)).alias("transfer_count"),
            F.count_distinct("to_address").alias("receiver_count"),
            F.sum("amount").cast("decimal(38,6)").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
        .where(F.col("total_amount") >= threshold)
    )
    names = labels.groupBy(F.lower("address").alias("from_address")).agg(
        F.sort_array(F.collect_set("label")).alias("from_labels")
    )
    none = F.array().cast("array<string>")
    return alerts.join(names, "from_address", "left").select(
        *alerts.columns, F.coalesce("from_labels", none).alias("from_labels")
    )
