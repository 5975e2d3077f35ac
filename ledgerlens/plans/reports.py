"""One-row headlines and leader boards over the marts.

Each function returns a small DataFrame (one row, or a top-k) computed in the
cluster: latest-row lookups are distributed top-1s, and the pieces of a
headline are one-row frames joined on a constant, a broadcast of one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.config import DEFAULT, TokenConfig
from ledgerlens.operators import activity, compliance, concentration, supply, wallets
from ledgerlens.plans.models import LedgerModels

_MONEY = "decimal(38,6)"


def _zero():
    return F.lit(0).cast(_MONEY)


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a one-row (or empty) frame to a one-row frame, keeping the left row."""
    return left.join(F.broadcast(right), F.lit(True), "left")


def _anchor(spark) -> DataFrame:
    return spark.range(1).select(F.lit(1).alias("_anchor"))


def supply_kpis(supply_metrics: DataFrame, dims: DataFrame, n: int = 7) -> DataFrame:
    """Current supply, growth, rolling net change, active holders and the last n rows' mints and burns."""
    latest = supply.latest_row(supply_metrics).select(
        F.col("running_total_supply").alias("_supply"),
        F.col("supply_growth_wow_pct").alias("_growth"),
        F.col("rolling_7d_avg_net_change").alias("_rolling"),
    )
    weekly = supply.last_rows(supply_metrics, n).agg(
        F.coalesce(F.sum("daily_minted_amount"), _zero()).cast(_MONEY).alias("weekly_minted"),
        F.coalesce(F.sum("daily_burned_amount"), _zero()).cast(_MONEY).alias("weekly_burned"),
    )
    holders = dims.agg(wallets.active_holder_count().alias("active_holders"))
    row = _one_row_join(_one_row_join(weekly, latest), holders)
    return row.select(
        F.coalesce("_supply", _zero()).cast(_MONEY).alias("current_supply"),
        F.coalesce("_growth", F.lit(0.0)).alias("growth_wow_pct"),
        F.coalesce("_rolling", F.lit(0.0)).alias("rolling_7d_avg_net_change"),
        "active_holders",
        "weekly_minted",
        "weekly_burned",
        (F.col("weekly_minted").cast("double") / F.lit(float(n))).alias("avg_7d_minted"),
        (F.col("weekly_burned").cast("double") / F.lit(float(n))).alias("avg_7d_burned"),
    )


def health_kpis(counts: DataFrame, transfer_metrics: DataFrame) -> DataFrame:
    """Threshold counts with the latest day's mean size, velocity and distinct parties."""
    latest = supply.latest_row(transfer_metrics).select(
        F.col("transfer_date").alias("latest_date"),
        "avg_transfer_size",
        "velocity",
        "unique_senders",
        "unique_receivers",
    )
    return _one_row_join(counts, latest).select(
        "gt_100k",
        "gt_1m",
        "gt_10m",
        "latest_date",
        "avg_transfer_size",
        "velocity",
        "unique_senders",
        "unique_receivers",
    )


def top_wallets(dims: DataFrame, k: int = 20) -> DataFrame:
    """The k largest wallet rows by current balance, Unknown wallets included."""
    order = [F.col("current_balance").desc(), F.col("wallet_address").asc_nulls_last(), F.col("wallet_label").asc()]
    leaders = dims.orderBy(*order).limit(k)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "wallet_address",
        "wallet_label",
        "wallet_tier",
        "current_balance",
        "total_tx_count",
        "account_age_days",
    )


def supply_reconciliation(supply_changes: DataFrame, activity_rows: DataFrame, initial: DataFrame, zero_address: str) -> DataFrame:
    """Running supply from mints and burns against the sum of wallet balances."""
    latest = supply.latest_row(supply_changes).select(F.col("running_total_supply").alias("_latest"))
    balances = activity_rows.agg(
        F.coalesce(F.sum("current_balance"), _zero()).cast(_MONEY).alias("total_balance_all"),
        F.coalesce(
            F.sum(F.when(F.coalesce(F.col("wallet_address") != F.lit(zero_address), F.lit(True)), F.col("current_balance"))),
            _zero(),
        )
        .cast(_MONEY)
        .alias("total_balance_nonzero"),
        F.coalesce(F.sum(F.when(F.col("wallet_address") == F.lit(zero_address), F.col("current_balance"))), _zero())
        .cast(_MONEY)
        .alias("zero_address_balance"),
    )
    row = _one_row_join(initial.crossJoin(F.broadcast(balances)), latest)
    return row.select(
        F.col("initial_supply").cast(_MONEY),
        F.coalesce("_latest", "initial_supply").cast(_MONEY).alias("latest_running_supply"),
        "total_balance_all",
        "total_balance_nonzero",
        "zero_address_balance",
    )


def report_snapshot(models: LedgerModels, top_n: int = 50, k: int = 5) -> DataFrame:
    """One row combining latest supply and activity, trailing figures, concentration and the top k wallets."""
    cfg: TokenConfig = models.config or DEFAULT
    spark = models.raw_logs.sparkSession
    supply_metrics = models.daily_supply_metrics
    transfer_metrics = models.daily_transfer_metrics
    conc = models.wallet_concentration

    latest_supply = supply.latest_row(supply_metrics).select(
        F.col("transfer_date").alias("latest_supply_date"),
        F.col("running_total_supply").alias("latest_supply"),
        F.col("supply_growth_wow_pct").alias("latest_growth_wow_pct"),
    )
    trailing = supply.trailing_supply(supply_metrics, cfg.trailing_rows).select(
        F.col("minted_7d").alias("supply_7d_mint_total"),
        F.col("burned_7d").alias("supply_7d_burn_total"),
        F.col("net_change_mean").alias("supply_7d_net_avg"),
    )
    holders = models.dim_wallets.agg(wallets.active_holder_count().alias("active_holders"))
    leaders = conc.where(F.col("balance_rank") <= top_n)
    weighted = F.col("balance_rank").cast("decimal(20,0)") * F.col("balance")
    top_stats = leaders.agg(
        F.coalesce(F.sum(F.when(F.col("balance_rank") <= 10, F.col("share_pct").cast("decimal(12,4)"))), F.lit(0))
        .cast("double")
        .alias("top10_share"),
        F.coalesce(F.sum(F.col("share_pct").cast("decimal(12,4)")), F.lit(0)).cast("double").alias("top50_share"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("balance").alias("_t"),
        F.sum(weighted).alias("_w"),
        F.coalesce(F.max("total_supply"), _zero()).cast(_MONEY).alias("held_supply"),
    ).select(
        "top10_share",
        "top50_share",
        concentration.gini_expr(F.col("_n"), F.col("_t"), F.col("_w")).alias("gini"),
        "held_supply",
    )
    hhi = conc.agg(concentration.hhi_expr().alias("hhi"))
    latest_activity = supply.latest_row(transfer_metrics).select(
        F.col("transfer_date").alias("latest_activity_date"), F.col("velocity").alias("latest_velocity")
    )
    trailing_act = activity.trailing_activity(transfer_metrics, cfg.trailing_rows).select(
        F.col("avg_daily_volume").alias("avg_daily_volume_7d"), F.col("avg_velocity").alias("avg_velocity_7d")
    )
    counts = compliance.threshold_counts(models.large_transactions, cfg.threshold_levels)
    leaders_k = concentration.top_holders(conc, models.dim_wallets, k)
    top5 = leaders_k.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("balance_rank").cast("int").alias("balance_rank"),
                    "wallet_address",
                    F.col("balance").cast(_MONEY).alias("balance"),
                    "share_pct",
                    "wallet_label",
                )
            )
        ).alias("top5")
    )
    row = _anchor(spark)
    for part in (latest_supply, trailing, holders, top_stats, hhi, latest_activity, trailing_act, counts, top5):
        row = _one_row_join(row, part)
    return row.select(
        "latest_supply_date",
        F.col("latest_supply").cast(_MONEY),
        "latest_growth_wow_pct",
        "supply_7d_mint_total",
        "supply_7d_burn_total",
        "supply_7d_net_avg",
        "active_holders",
        "top10_share",
        "top50_share",
        "gini",
        "held_supply",
        "hhi",
        "latest_activity_date",
        "latest_velocity",
        "avg_daily_volume_7d",
        "avg_velocity_7d",
        "gt_100k",
        "gt_1m",
        "gt_10m",
        "top5",
    )


def _chart(name: str, points: DataFrame, value: str, series: Column | None = None) -> DataFrame:
    """The dated points of one chart, numbered by date within each series."""
    rows = points.select(
        F.lit(name).alias("chart"),
        (F.lit("") if series is None else series).alias("series"),
        "transfer_date",
        F.col(value).cast("double").alias("value"),
    ).where(F.col("transfer_date").isNotNull() & F.col("value").isNotNull())
    position = F.row_number().over(Window.partitionBy("series").orderBy("transfer_date"))
    return rows.select("chart", "series", position.alias("position"), "transfer_date", "value")


def _headline(name: str, row: DataFrame) -> DataFrame:
    """One row per numeric column of a one-row headline."""
    numbers = [f.name for f in row.schema.fields if isinstance(f.dataType, NumericType)]
    figures = F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in numbers])
    return row.select(F.inline(figures)).select(
        F.lit(name).alias("chart"),
        "series",
        F.lit(1).alias("position"),
        F.lit(None).cast("date").alias("transfer_date"),
        "value",
    )


def dashboard_data(marts: LedgerModels) -> DataFrame:
    """Every headline figure and daily chart point of the dashboard, as one long table.

    ``marts`` are the published ones (``LedgerModels.from_marts``); no raw log is read.
    """
    supply_metrics, activity_metrics = marts.daily_supply_metrics, marts.daily_transfer_metrics
    large = marts.large_transactions
    parts = [
        _chart("running_total_supply", supply_metrics, "running_total_supply"),
        _chart("supply_growth_wow_pct", supply_metrics, "supply_growth_wow_pct"),
        _chart("daily_net_change", supply.net_change_direction(supply_metrics), "daily_net_change", F.col("direction")),
        _chart("regular_volume", activity_metrics, "regular_volume"),
        _chart("total_tx_count", activity_metrics, "total_tx_count"),
        _chart("large_tx_count", compliance.daily_large_activity(large), "tx_count"),
        _chart("large_tx_by_tier", compliance.daily_large_by_tier(large), "tx_count", F.col("size_tier")),
        _headline("supply_kpis", supply_kpis(supply_metrics, marts.dim_wallets)),
        _headline("concentration_kpis", concentration.concentration_kpis(marts.wallet_concentration)),
        _headline("health_kpis", health_kpis(compliance.threshold_counts(large), activity_metrics)),
    ]
    return reduce(DataFrame.unionByName, parts)
