"""The model graph: from raw logs and seeds to every model and mart.

``LedgerModels`` wires the operators together lazily. Asking for a mart
builds only the plan it needs; Catalyst then prunes columns, pushes filters
and plans the shuffles. Nothing is computed until a caller writes or collects.

    raw logs -> decoded -> transfers
    transfers                       -> daily_transfer_summary
    transfers + opening             -> supply_changes -> daily_supply_metrics
    daily_transfer_summary + supply -> daily_transfer_metrics
    transfers + opening             -> wallet_activity -> wallet_concentration
    wallet_activity + labels        -> dim_wallets
    transfers + labels              -> large_transactions
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, TokenConfig
from ledgerlens.operators import activity, compliance, concentration, decode, staging, supply, wallets
from ledgerlens.schemas import TRANSFERS
from ledgerlens.sources.logs import read_raw_logs
from ledgerlens.sources.seeds import initial_supply, opening_rows, read_labels, read_opening_balances
from ledgerlens.sources.tables import read_mart


class LedgerModels:
    """Every model of one token's ledger, built lazily from three inputs."""

    def __init__(
        self,
        raw_logs: DataFrame | None = None,
        labels: DataFrame | None = None,
        opening: DataFrame | None = None,
        config: TokenConfig = DEFAULT,
    ) -> None:
        self._raw_logs = raw_logs
        self._labels = labels
        self._opening = opening
        self.config = config

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        raw_path: str,
        labels_path: str | None = None,
        opening_path: str | None = None,
        config: TokenConfig = DEFAULT,
    ) -> LedgerModels:
        labels = read_labels(spark, labels_path) if labels_path else None
        opening = read_opening_balances(spark, opening_path) if opening_path else None
        return cls(read_raw_logs(spark, raw_path), labels, opening, config)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, config: TokenConfig = DEFAULT) -> LedgerModels:
        """Inputs laid out as ``raw_logs``, ``wallet_labels`` and ``opening_balances`` Parquet in one folder."""
        base = tables_dir.rstrip("/")
        return cls.from_paths(
            spark,
            f"{base}/raw_logs.parquet",
            f"{base}/wallet_labels.parquet",
            f"{base}/opening_balances.parquet",
            config,
        )

    @classmethod
    def from_marts(cls, spark: SparkSession, config: TokenConfig = DEFAULT) -> LedgerModels:
        """The published marts, for headlines and charts that need no raw logs."""
        models = cls(config=config)
        for mart in MARTS:
            models.__dict__[mart] = read_mart(spark, mart)
        return models

    @property
    def raw_logs(self) -> DataFrame:
        if self._raw_logs is None:
            raise ValueError("this model needs raw logs")
        return self._raw_logs

    @property
    def labels(self) -> DataFrame:
        if self._labels is None:
            raise ValueError("this model needs wallet labels")
        return self._labels

    @property
    def opening(self) -> DataFrame:
        if self._opening is None:
            raise ValueError("this model needs opening balances")
        return self._opening

    # ingest and staging
    @cached_property
    def kept_logs(self) -> DataFrame:
        return decode.filter_logs(self.raw_logs, self.config)

    @cached_property
    def decoded(self) -> DataFrame:
        return decode.decode_logs(self.kept_logs, self.config)

    @cached_property
    def transfers(self) -> DataFrame:
        return staging.stage_transfers(self.decoded)

    @cached_property
    def opening_rows(self) -> DataFrame:
        return opening_rows(self.opening)

    @cached_property
    def initial_supply(self) -> DataFrame:
        return initial_supply(self.opening)

    # supply
    @cached_property
    def supply_changes(self) -> DataFrame:
        return supply.supply_changes(self.transfers, self.initial_supply)

    @cached_property
    def daily_supply_metrics(self) -> DataFrame:
        return supply.daily_supply_metrics(self.supply_changes, self.config.trailing_rows)

    # activity
    @cached_property
    def daily_transfer_summary(self) -> DataFrame:
        return activity.daily_transfer_summary(self.transfers)

    @cached_property
    def daily_transfer_metrics(self) -> DataFrame:
        return activity.daily_transfer_metrics(self.daily_transfer_summary, self.supply_changes)

    # wallets
    @cached_property
    def wallet_activity(self) -> DataFrame:
        return wallets.wallet_activity(self.transfers, self.opening_rows)

    @cached_property
    def dim_wallets(self) -> DataFrame:
        return wallets.dim_wallets(self.wallet_activity, self.labels)

    @cached_property
    def wallet_concentration(self) -> DataFrame:
        return concentration.wallet_concentration(self.wallet_activity)

    # compliance
    @cached_property
    def large_transactions(self) -> DataFrame:
        return compliance.large_transactions(self.transfers, self.labels, self.config)

    def store_transfers(self, folder: str) -> LedgerModels:
        """Write the staged ledger once to ``folder`` for all models built from now on.

        Reports and check suites read the ledger from many branches, and each would
        decode the raw logs again.
        """
        self.transfers.write.parquet(folder)
        self.__dict__["transfers"] = self.transfers.sparkSession.read.schema(TRANSFERS).parquet(folder)
        return self

# The ten published models, in build order; the last five are the marts.
PUBLISHED_MODELS = (
    "decoded",
    "transfers",
    "daily_transfer_summary",
    "supply_changes",
    "wallet_activity",
    "dim_wallets",
    "daily_supply_metrics",
    "daily_transfer_metrics",
    "large_transactions",
    "wallet_concentration",
)
MARTS = PUBLISHED_MODELS[5:]


def _read_order(model: str) -> list:
    orders = {
        "daily_transfer_summary": [F.col("transfer_date").desc(), F.col("transfer_type").asc()],
        "supply_changes": [F.col("transfer_date").desc()],
        "daily_supply_metrics": [F.col("transfer_date").asc()],
        "daily_transfer_metrics": [F.col("transfer_date").asc()],
        "large_transactions": [F.col("block_timestamp").desc(), F.col("transfer_id").asc()],
        "wallet_concentration": [F.col("balance_rank").asc()],
        "dim_wallets": [F.col("current_balance").desc(), F.col("wallet_address").asc()],
        "tier_distribution": [F.col("wallet_count").desc()],
    }
    return orders[model]


def ordered(df: DataFrame, model: str) -> DataFrame:
    """A model in its reading order (dates, time, rank or balance). Sort only where rows are read."""
    return df.orderBy(*_read_order(model))
