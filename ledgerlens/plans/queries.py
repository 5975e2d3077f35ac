"""Ready-made queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds
``raw_logs.parquet``, ``wallet_labels.parquet`` and ``opening_balances.parquet``
and returns a lazy DataFrame. Jobs that write (ingest, load, build) put their
outputs in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT
from ledgerlens.operators import (
    active_wallets as active,
    activity,
    adoption,
    compliance,
    concentration,
    decode,
    merge,
    ownership,
    percentiles,
    provenance,
    quality,
    ranges,
    staging,
    supply,
    unusual,
    wallet_history,
    wallets,
)
from ledgerlens.plans import pipeline, reports
from ledgerlens.plans.models import MARTS, LedgerModels
from ledgerlens.session import run_dir
from ledgerlens.sources.tables import publish


def _models(spark: SparkSession, tables_dir: str) -> LedgerModels:
    return LedgerModels.from_tables(spark, tables_dir)


def _shared_models(spark: SparkSession, tables_dir: str) -> LedgerModels:
    """Models for queries that read the ledger from several branches: decode it once."""
    return _models(spark, tables_dir).store_transfers(f"{run_dir(spark, 'shared')}/transfers")


def _published(spark: SparkSession, tables_dir: str, mart: str) -> DataFrame:
    """Rebuild one mart, publish it as a table of its name and return that table."""
    return publish(getattr(_models(spark, tables_dir), mart), mart, "table", f"{run_dir(spark, 'mart')}/{mart}")


def _raw_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/raw_logs.parquet"


# ingest and staging
def decode_transfer_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log row decoded into the ten ledger columns, without filtering."""
    return decode.decode_logs(_models(spark, tables_dir).raw_logs)


def filter_transfer_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that are the token's Transfer events inside the block window."""
    return _models(spark, tables_dir).kept_logs


def ingest_transfer_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded table written partitioned by date and read back."""
    out = run_dir(spark, "ingest")
    return pipeline.ingest_transfer_logs(spark, _raw_path(tables_dir), f"{out}/decoded")


def quarantine_malformed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept Transfer rows that cannot be decoded, with the reason, written apart from the ledger."""
    out = run_dir(spark, "quarantine")
    return pipeline.quarantine_transfer_logs(spark, _raw_path(tables_dir), f"{out}/decoded", f"{out}/quarantine")


def load_transfers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then reload the decoded files into the ``raw_transfers`` table and describe it."""
    out = run_dir(spark, "load")
    pipeline.ingest_transfer_logs(spark, _raw_path(tables_dir), f"{out}/decoded")
    return pipeline.load_transfers_table(spark, f"{out}/decoded", "raw_transfers", f"{out}/raw_transfers")


def stage_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).transfers


def ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.ledger_summary(_models(spark, tables_dir).decoded)


def approx_ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.approx_ledger_summary(_models(spark, tables_dir).decoded)


def stack_transfer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stack_addresses(_models(spark, tables_dir).transfers)


def build_ledger_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full batch run; returns one row per published model with its row count."""
    base = tables_dir.rstrip("/")
    counts, _ = pipeline.build_ledger_models(
        spark,
        f"{base}/raw_logs.parquet",
        f"{base}/wallet_labels.parquet",
        f"{base}/opening_balances.parquet",
        run_dir(spark, "build"),
    )
    return counts


# block ranges
def chunk_block_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranges.chunk_block_ranges(_models(spark, tables_dir).kept_logs)


def split_dense_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranges.split_dense_ranges(_models(spark, tables_dir).kept_logs)


def resolve_date_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = ranges.block_times(_models(spark, tables_dir).raw_logs)
    dates = ranges.window_dates(spark, DEFAULT.window_start, DEFAULT.window_end)
    return ranges.resolve_date_blocks(blocks, dates)


# supply
def supply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).supply_changes


def daily_supply_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "daily_supply_metrics")


def supply_growth_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.supply_growth_series(_models(spark, tables_dir).daily_supply_metrics)


def net_change_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.net_change_direction(_models(spark, tables_dir).daily_supply_metrics)


def trailing_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.trailing_supply(_models(spark, tables_dir).daily_supply_metrics)


def supply_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _shared_models(spark, tables_dir)
    return reports.supply_kpis(m.daily_supply_metrics, m.dim_wallets)


def supply_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _shared_models(spark, tables_dir)
    return reports.supply_reconciliation(m.supply_changes, m.wallet_activity, m.initial_supply, m.config.zero_address)


# activity
def daily_transfer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).daily_transfer_summary


def daily_transfer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "daily_transfer_metrics")


def trailing_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.trailing_activity(_models(spark, tables_dir).daily_transfer_metrics)


def approx_daily_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_daily_active_addresses(_models(spark, tables_dir).transfers)


# wallets and concentration
def wallet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).wallet_activity


def dim_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_wallets")


def wallet_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "wallet_concentration")


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.tier_distribution(_models(spark, tables_dir).wallet_concentration)


def top_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_wallets(_models(spark, tables_dir).dim_wallets)


def top_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _shared_models(spark, tables_dir)
    return concentration.top_holders(m.wallet_concentration, m.dim_wallets, k=20)


def concentration_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.concentration_kpis(_models(spark, tables_dir).wallet_concentration)


def wallet_daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _models(spark, tables_dir)
    return wallets.wallet_daily_balances(m.transfers, m.opening_rows)


def daily_holder_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _shared_models(spark, tables_dir)
    daily = wallets.wallet_daily_balances(m.transfers, m.opening_rows)
    return concentration.daily_holder_concentration(daily, wallets.opening_by_wallet(m.opening_rows), m.transfers)


# compliance and reports
def large_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "large_transactions")


def threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compliance.threshold_counts(_models(spark, tables_dir).large_transactions)


def daily_large_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compliance.daily_large_activity(_models(spark, tables_dir).large_transactions)


def daily_large_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compliance.daily_large_by_tier(_models(spark, tables_dir).large_transactions)


def top_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compliance.top_transfers(_models(spark, tables_dir).large_transactions)


def health_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _shared_models(spark, tables_dir)
    return reports.health_kpis(compliance.threshold_counts(m.large_transactions), m.daily_transfer_metrics)


def report_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_snapshot(_shared_models(spark, tables_dir))


# data-quality checks
def check_unique_transfer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_models(spark, tables_dir).transfers, "transfer_id")


def check_not_null_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null_columns(_models(spark, tables_dir).transfers)


def check_transfer_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_models(spark, tables_dir).transfers, "transfer_type")


def check_non_negative_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_non_negative(_models(spark, tables_dir).transfers)


def check_mint_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_mint_source(_models(spark, tables_dir).transfers)


def check_burn_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_burn_target(_models(spark, tables_dir).transfers)


def check_not_mint_and_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_mint_and_burn(_models(spark, tables_dir).transfers)


def check_address_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_address_format(_models(spark, tables_dir).transfers)


def check_tx_hash_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_tx_hash_format(_models(spark, tables_dir).transfers)


def check_unique_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_models(spark, tables_dir).dim_wallets, "wallet_address")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _shared_models(spark, tables_dir)
    return quality.quality_report({name: getattr(m, name) for name in quality.DECLARED_CHECKS})


# further views of the same ledger
def hourly_transfer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers per UTC weekday and hour: the activity heatmap."""
    return activity.hourly_transfer_activity(_models(spark, tables_dir).transfers)


def holder_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets becoming and ceasing to be holders, per ledger day."""
    m = _models(spark, tables_dir)
    daily = wallets.wallet_daily_balances(m.transfers, m.opening_rows)
    return wallets.holder_churn(daily, m.opening_rows, m.transfers)


def large_transfer_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large-transfer counts and volumes sent and received per counterparty label."""
    return compliance.large_transfer_counterparties(_models(spark, tables_dir).large_transactions)


def exchange_net_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily inflow and outflow of wallets labelled as exchanges."""
    m = _models(spark, tables_dir)
    return compliance.exchange_net_flows(m.transfers, m.labels)


def exchange_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of circulating supply that labelled exchanges hold at the end of every ledger day."""
    m = _shared_models(spark, tables_dir)
    return compliance.exchange_concentration(m.transfers, m.labels, m.opening_rows, m.initial_supply)


def structured_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets that split a large amount into a day's transfers below the reporting threshold."""
    m = _models(spark, tables_dir)
    return compliance.structured_transfers(merge.one_per_transfer(m.transfers), m.labels)


def adjusted_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transfer volume without tokens that only pass through a wallet in a transaction."""
    return activity.adjusted_volume(merge.one_per_transfer(_models(spark, tables_dir).transfers))


def wallet_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts of new wallets and how many are active in each later month."""
    m = _models(spark, tables_dir)
    return adoption.wallet_retention(m.transfers, m.opening_rows)


def tier_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily regular transfers and volume between wallet size tiers."""
    m = _shared_models(spark, tables_dir)
    return adoption.tier_flows(m.transfers, m.opening_rows)


def supply_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current balances by the date on which the tokens were received."""
    m = _models(spark, tables_dir)
    return adoption.supply_age(m.transfers, m.opening_rows)


def trace_minted_funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Through how few transfers, and how early, minted tokens can have reached each wallet."""
    return provenance.trace_minted_funds(_models(spark, tables_dir).transfers)


def owner_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances and shares by owner, where wallets that pass their funds on count with the wallet they feed."""
    m = _shared_models(spark, tables_dir)
    return ownership.owner_concentration(m.transfers, m.opening_rows)


def active_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily, weekly and monthly active wallets, counted from a stored table of daily wallet sets."""
    daily = active.daily_wallet_sets(_models(spark, tables_dir).transfers)
    stored = publish(daily, "daily_wallet_sets", "table", f"{run_dir(spark, 'active')}/daily_wallet_sets")
    return active.active_wallets(stored)


def approx_balance_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of holder balances at the end of every ledger day."""
    m = _shared_models(spark, tables_dir)
    daily = wallets.wallet_daily_balances(m.transfers, m.opening_rows)
    return percentiles.approx_balance_percentiles(daily, wallets.opening_by_wallet(m.opening_rows), m.transfers)


def wallet_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's bursts of activity with at most 30 minutes between transfers."""
    return wallet_history.wallet_sessions(merge.one_per_transfer(_models(spark, tables_dir).transfers))


def wallet_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's size tier over time."""
    m = _models(spark, tables_dir)
    return wallet_history.wallet_tier_history(wallets.wallet_daily_balances(m.transfers, m.opening_rows), m.opening_rows)


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which minting, burning or large transfers depart from their recent level."""
    m = _shared_models(spark, tables_dir)
    return unusual.unusual_days(m.supply_changes, compliance.daily_large_activity(m.large_transactions))


def dashboard_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the five marts, then read every dashboard figure from them."""
    m, out = _shared_models(spark, tables_dir), run_dir(spark, "dashboard")
    for mart in MARTS:
        publish(getattr(m, mart), mart, "table", f"{out}/{mart}")
    return reports.dashboard_data(LedgerModels.from_marts(spark))
