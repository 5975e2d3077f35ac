"""Circulating supply: daily mints and burns, running supply, rolling and weekly growth.

The ledger is reduced to one row per day *before* any window runs: the
partial/final aggregate absorbs any volume of transfers, and the ordered
windows then see at most one row per calendar day of the window, a size set
by the date range rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import growth_pct, net_direction
from ledgerlens.operators.staging import supply_events

_MONEY = "decimal(38,6)"


def daily_mints_burns(transfers: DataFrame) -> DataFrame:
    """Per date with a mint or burn: minted, burned and net amounts (zero-to-zero counts in both)."""
    zero = F.lit(0).cast(_MONEY)
    return (
        supply_events(transfers)
        .groupBy("transfer_date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("is_mint"), F.col("amount"))), zero).alias("daily_minted_amount"),
            F.coalesce(F.sum(F.when(F.col("is_burn"), F.col("amount"))), zero).alias("daily_burned_amount"),
        )
        .select(
            "transfer_date",
            F.col("daily_minted_amount").cast(_MONEY),
            F.col("daily_burned_amount").cast(_MONEY),
            (F.col("daily_minted_amount") - F.col("daily_burned_amount")).cast(_MONEY).alias("daily_net_change"),
        )
    )


def merged_mints_burns(days: DataFrame) -> DataFrame:
    """``daily_mints_burns`` of several batches together, from the days of each."""
    amounts = ("daily_minted_amount", "daily_burned_amount", "daily_net_change")
    return days.groupBy("transfer_date").agg(*[F.sum(c).cast(_MONEY).alias(c) for c in amounts])


def running_supply(daily: DataFrame, initial: DataFrame) -> DataFrame:
    """Initial supply plus the cumulative net change up to and including each date.

    ``initial`` is a one-row DataFrame with column ``initial_supply``; it is
    broadcast (one row, a fixed size) rather than joined by shuffle.
    """
    by_date = Window.orderBy("transfer_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.crossJoin(F.broadcast(initial)).select(
        "transfer_date",
        "daily_minted_amount",
        "daily_burned_amount",
        "daily_net_change",
        (F.col("initial_supply") + F.sum("daily_net_change").over(by_date)).cast(_MONEY).alias("running_total_supply"),
    )


def supply_changes(transfers: DataFrame, initial: DataFrame) -> DataFrame:
    """Daily mints, burns and circulating supply for days that have a mint or burn."""
    return running_supply(daily_mints_burns(transfers), initial)


def daily_supply_metrics(supply: DataFrame, n: int = 7) -> DataFrame:
    """Supply with a mean of the last ``n`` rows' net change and growth against ``n`` rows earlier.

    Both frames count rows, not calendar days: days without a supply event have no row.
    """
    ordered = Window.orderBy("transfer_date")
    frame = ordered.rowsBetween(-(n - 1), Window.currentRow)
    lagged = F.lag("running_total_supply", n).over(ordered)
    return supply.select(
        "transfer_date",
        "daily_minted_amount",
        "daily_burned_amount",
        "daily_net_change",
        "running_total_supply",
        (F.sum("daily_net_change").over(frame).cast("double") / F.count("daily_net_change").over(frame)).alias(
            "rolling_7d_avg_net_change"
        ),
        growth_pct("running_total_supply", lagged).alias("supply_growth_wow_pct"),
    )


def supply_growth_series(supply_metrics: DataFrame) -> DataFrame:
    """Days whose week-over-week growth is defined."""
    return supply_metrics.where(F.col("supply_growth_wow_pct").isNotNull()).select(
        "transfer_date", "supply_growth_wow_pct"
    )


def net_change_direction(supply_metrics: DataFrame) -> DataFrame:
    """Each supply day tagged ``Positive`` (net >= 0) or ``Negative``."""
    return supply_metrics.select(
        "transfer_date",
        "daily_minted_amount",
        "daily_burned_amount",
        "daily_net_change",
        net_direction("daily_net_change").alias("direction"),
    )


def last_rows(daily: DataFrame, n: int = 7, order_col: str = "transfer_date") -> DataFrame:
    """The ``n`` most recent rows (a distributed top-k, never a full sort)."""
    return daily.orderBy(F.col(order_col).desc()).limit(n)


def latest_row(daily: DataFrame, order_col: str = "transfer_date") -> DataFrame:
    """The row with the greatest date (zero rows when the input is empty)."""
    return last_rows(daily, 1, order_col)


def trailing_supply(supply_metrics: DataFrame, n: int = 7) -> DataFrame:
    """Mint and burn totals over the last ``n`` supply rows; averages divide by ``n`` always.

    ``net_change_mean`` is the true mean over the rows taken. No rows gives zeros.
    """
    zero = F.lit(0).cast(_MONEY)
    recent = last_rows(supply_metrics, n)
    return recent.agg(
        F.coalesce(F.sum("daily_minted_amount"), zero).cast(_MONEY).alias("minted_7d"),
        F.coalesce(F.sum("daily_burned_amount"), zero).cast(_MONEY).alias("burned_7d"),
        F.sum("daily_net_change").alias("_net"),
        F.count("daily_net_change").alias("_rows"),
    ).select(
        "minted_7d",
        "burned_7d",
        (F.col("minted_7d").cast("double") / F.lit(float(n))).alias("avg_daily_minted"),
        (F.col("burned_7d").cast("double") / F.lit(float(n))).alias("avg_daily_burned"),
        F.coalesce(F.col("_net").cast("double") / F.when(F.col("_rows") > 0, F.col("_rows")), F.lit(0.0)).alias(
            "net_change_mean"
        ),
    )
