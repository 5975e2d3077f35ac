"""Nightly refresh of the published marts from newly arrived logs.

Each arrival is decoded once. What it adds to the marts is stored beside what earlier
arrivals added: parties and sums per day, mints and burns, wallet flows, large transfers.
The marts are then built from these parts, so late logs correct days already published and
no earlier log is decoded or read again.

An arrival takes effect when its name is written to the ``arrivals`` table, after all marts
are published. One that is delivered again changes nothing; one that stopped part-way is
done anew in a fresh folder. After that, parts of about the same age are added up into one
when there are ``FOLD`` of them, and sums of sums likewise, so a refresh reads few parts
however many arrivals there were. The sums replace their parts when they are listed, so a
run that stops before that loses nothing, and the next one adds them up. Log rows repeated within or across arrivals all count. Run one
refresh at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, TokenConfig
from ledgerlens.operators import activity, compliance, supply, wallets
from ledgerlens.plans.models import MARTS, LedgerModels
from ledgerlens.sources.tables import publish, read_stored

#: What is stored: an arrival's folder, or a folder that holds the sums of those it replaces.
ARRIVALS = "arrival string, folder string, level int, replaces array<string>"
#: Folders of one level that are added up into one of the next.
FOLD = 8


def _added_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def add_up(rows: DataFrame) -> DataFrame:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in keys]
        return rows.groupBy(*keys).agg(*sums).sortWithinPartitions(keys[0])

    return add_up


#: How the stored parts of several arrivals become one.
PARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "parties": _added_up("transfer_date", "transfer_type", "side", "address"),
    "summary": _added_up("transfer_date", "transfer_type"),
    "supply": supply.merged_mints_burns,
    "flows": wallets.merged_flows,
    "large": lambda rows: rows,
}


def stored_folders(listed: list[Row]) -> dict[str, int]:
    """The folders that together hold every arrival once, with their levels."""
    replaced = {folder for row in listed for folder in row.replaces or ()}
    return {row.folder: row.level or 0 for row in listed if row.folder not in replaced}


def fold_parts(spark: SparkSession, store: str, fold: int = FOLD) -> None:
    """Add up stored parts until fewer than ``fold`` folders of any level are left."""
    while True:
        by_level: dict[int, list[str]] = {}
        for folder, level in stored_folders(read_stored(spark, ARRIVALS, f"{store}/arrivals").collect()).items():
            by_level.setdefault(level, []).append(folder)
        full = [level for level, folders in by_level.items() if len(folders) >= fold]
        if not full:
            return
        level, target = min(full), f"{store}/{uuid.uuid4().hex}"
        for part, add_up in PARTS.items():
            add_up(spark.read.parquet(*(f"{folder}/{part}" for folder in by_level[level]))).write.parquet(f"{target}/{part}")
        _list(spark, store, None, target, level + 1, by_level[level])


def _list(spark: SparkSession, store: str, arrival: str | None, folder: str, level: int, replaces: list[str]) -> None:
    spark.createDataFrame([(arrival, folder, level, replaces)], ARRIVALS).coalesce(1).write.mode("append").parquet(f"{store}/arrivals")


def refresh_marts(
    arrival: str, raw_logs: DataFrame, labels: DataFrame, opening: DataFrame, store: str, config: TokenConfig = DEFAULT, fold: int = FOLD
) -> None:
    """Bring the five marts up to date with the logs of ``arrival``; ``store`` keeps the parts of all arrivals."""
    spark: SparkSession = raw_logs.sparkSession
    # A row or two per arrival.
    listed = read_stored(spark, ARRIVALS, f"{store}/arrivals").collect()
    if any(row.arrival == arrival for row in listed):
        return
    earlier = stored_folders(listed)
    folder = f"{store}/{uuid.uuid4().hex}"

    def stored(part: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store a part of this arrival; return that of this one and that of earlier ones."""
        rows.write.parquet(f"{folder}/{part}")
        before = [f"{other}/{part}" for other in earlier]
        return read_stored(spark, rows.schema, f"{folder}/{part}"), read_stored(spark, rows.schema, *before)

    def together(part: str, rows: DataFrame) -> DataFrame:
        new, before = stored(part, rows)
        return before.unionByName(new)

    models = LedgerModels(raw_logs, labels, opening, config).store_transfers(f"{folder}/transfers")
    transfers = models.transfers
    summary = together("summary", activity.summary_parts(*stored("parties", activity.daily_parties(transfers))))
    days = together("supply", supply.daily_mints_burns(transfers))
    flows = together("flows", wallets.wallet_flows(transfers))
    large = together("large", compliance.large_transfers(transfers, config.large_threshold))
    models.__dict__.update(
        daily_transfer_summary=activity.summary_of_parts(summary),
        supply_changes=supply.running_supply(supply.merged_mints_burns(days), models.initial_supply),
        wallet_activity=wallets.with_opening_balances(wallets.merged_flows(flows), models.opening_rows),
        large_transactions=compliance.large_transactions(large, labels, config),
    )
    for mart in MARTS:
        publish(getattr(models, mart), mart, "table", f"{folder}/{mart}")
    _list(spark, store, arrival, folder, 0, [])
    fold_parts(spark, store, fold)
