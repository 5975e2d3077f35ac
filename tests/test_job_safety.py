"""Odd rows, changed inputs and folder tables must not upset the jobs."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal, localcontext

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from ledgerlens.operators import concentration, decode, merge, staging
from ledgerlens.plans import queries, reports
from ledgerlens.plans.models import LedgerModels
from ledgerlens.schemas import TRANSFERS
from ledgerlens.streaming import queries as streams


def _bag(df):
    return Counter(map(str, df.collect()))


@pytest.fixture()
def folder_tables(spark, scratch_dir):
    """The input tables as folders of part files."""
    for name in ("raw_logs", "wallet_labels", "opening_balances"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_queries_read_a_replaced_input_anew(spark, folder_tables):
    queries.health_kpis(spark, folder_tables).collect()
    before = queries.stage_transfers(spark, folder_tables).count()
    half = spark.read.parquet(f"{data_dir('sf0.001')}/raw_logs.parquet").limit(400)
    half.write.mode("overwrite").parquet(f"{folder_tables}/raw_logs.parquet")
    assert 0 < queries.stage_transfers(spark, folder_tables).count() <= 400 < before


@pytest.mark.parametrize("name", ["stage_transfers", "large_transactions", "daily_transfer_summary", "supply_changes"])
def test_streams_read_files_and_folders(spark, folder_tables, name):
    expected = _bag(getattr(LedgerModels.from_tables(spark, folder_tables), name.replace("stage_", "")))
    for tables in (folder_tables, data_dir("sf0.001")):
        assert _bag(getattr(streams, f"stream_{name}")(spark, tables)) == expected


def test_merge_keeps_stored_rows_without_a_date(spark, scratch_dir):
    def batch(*ids):
        blank = dict.fromkeys(TRANSFERS.fieldNames())
        return spark.createDataFrame([blank | {"transfer_id": i, "block_number": 1} for i in ids], TRANSFERS)

    merge.merge_transfers(f"{scratch_dir}/ledger", batch("a", "b"))
    merge.merge_transfers(f"{scratch_dir}/ledger", batch("c"))
    assert {r.transfer_id for r in merge.read_ledger(spark, f"{scratch_dir}/ledger").collect()} == {"a", "b", "c"}

    # A merge only writes: it has no stage before the one that stores the rows.
    spark.sparkContext.setJobGroup("merge", "one merge")
    merge.merge_transfers(f"{scratch_dir}/ledger", batch("c", "d", "d"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("merge")] == [1]
    assert merge.read_ledger(spark, f"{scratch_dir}/ledger").count() == 4


def test_numbers_out_of_range_decode_to_null(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_logs.parquet").limit(1)
    odd = raw.withColumns({"timeStamp": F.lit("0x7fffffffffffffff"), "logIndex": F.lit("0xffffffffff")})
    row = staging.stage_transfers(decode.decode_logs(odd)).first()
    assert (row.block_timestamp, row.transfer_date, row.log_index) == (None, None, None)


def test_headlines_from_published_marts(spark):
    tables = data_dir("sf0.001")
    for mart in (queries.daily_supply_metrics, queries.dim_wallets, queries.wallet_concentration, queries.daily_transfer_metrics, queries.large_transactions):
        first = _bag(mart(spark, tables))
        assert _bag(mart(spark, tables)) == first == _bag(spark.table(mart.__name__))
    stored = LedgerModels.from_marts(spark)
    assert reports.supply_kpis(stored.daily_supply_metrics, stored.dim_wallets).collect() == queries.supply_kpis(spark, tables).collect()
    assert concentration.concentration_kpis(stored.wallet_concentration).collect() == queries.concentration_kpis(spark, tables).collect()


def test_wide_balances_are_summed_exactly(spark):
    wide = [Decimal("12345678901234567890123457.123458"), Decimal("0.000001"), Decimal("12345678901234567890123457.123459")]
    rows = spark.createDataFrame([(v, 0, 1, 0) for v in wide], "balance decimal(38,6), start_idx int, end_idx int, _bucket int")
    digits = rows.select("_bucket", "start_idx", "end_idx", *concentration._digit_groups("balance")).toPandas()
    (out,) = concentration._sweep_bucket()(iter([digits]))
    with localcontext(prec=60):
        assert out["u"].tolist() == [sum(wide)]
        assert out["s"].tolist() == [2 * wide[1] + wide[0]]
    assert out["top"].tolist() == [sorted(wide, reverse=True)]
