"""Marts are published only if their checks pass; each transfer is streamed in once."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from ledgerlens.config import TokenConfig
from ledgerlens.operators.quality import DECLARED_CHECKS, quality_report
from ledgerlens.plans.checked import publish_checked_marts
from ledgerlens.plans.models import MARTS, LedgerModels, ordered
from ledgerlens.streaming import ledger


def test_a_mart_that_fails_a_check_keeps_its_earlier_table(spark, scratch_dir):
    whole = LedgerModels.from_tables(spark, data_dir("odd")).store_transfers(f"{scratch_dir}/transfers")
    early = LedgerModels(labels=whole.labels, opening=whole.opening)
    early.__dict__["transfers"] = whole.transfers.where("block_number < 24074000")
    first = publish_checked_marts(spark, early, f"{scratch_dir}/first", always=True)
    assert all(r.published for r in first.collect())
    second = {r.model: r for r in publish_checked_marts(spark, whole, f"{scratch_dir}/second").collect()}
    failures = quality_report({name: getattr(whole, name) for name in DECLARED_CHECKS}).where("failures > 0").groupBy("model").count()
    expected = {r.model: r["count"] for r in failures.collect() if r.model in MARTS}
    assert 0 < len(expected) < len(MARTS)
    for mart in MARTS:
        row, table = second[mart], spark.table(mart)
        assert (row.failed_checks, row.published, row.row_count) == (expected.get(mart, 0), mart not in expected, table.count())
        source = whole if row.published else early
        assert Counter(map(str, table.collect())) == Counter(map(str, getattr(source, mart).collect()))


def test_transfers_are_streamed_in_once_across_a_restart(spark, scratch_dir):
    models = LedgerModels.from_tables(spark, data_dir("odd"))
    source, half = f"{scratch_dir}/source", F.crc32("transactionHash") % 3
    for arrival in (models.raw_logs.where(half <= 1), models.raw_logs.where(half >= 1)):
        arrival.write.mode("append").parquet(source)
        ledger.start_unique_transfers(ledger.raw_log_stream(spark, source), f"{scratch_dir}/ledger", f"{scratch_dir}/checkpoint").awaitTermination()
    copies = {}
    for row in models.transfers.where("transfer_id is not null").collect():
        copies.setdefault(row.transfer_id, set()).add(tuple(row))
    found = ledger.read_staged_sink(spark, f"{scratch_dir}/ledger").collect()
    assert len(found) == len(copies)
    assert all(tuple(row) in copies[row.transfer_id] for row in found)


def test_tokens_of_more_than_six_decimals_are_refused():
    with pytest.raises(ValueError, match="18"):
        TokenConfig(decimals=18)


def test_models_are_read_in_order(spark):
    models = LedgerModels.from_tables(spark, data_dir("sf0.001"))
    dates = [r.transfer_date for r in ordered(models.daily_supply_metrics, "daily_supply_metrics").collect()]
    times = [r.block_timestamp for r in ordered(models.large_transactions, "large_transactions").collect()]
    assert len(dates) > 1 and dates == sorted(dates)
    assert times == sorted(times, reverse=True)
