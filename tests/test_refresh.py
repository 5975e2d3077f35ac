"""Marts refreshed arrival by arrival equal marts built from all logs at once."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from ledgerlens.plans.models import MARTS, LedgerModels
from ledgerlens.plans import refresh
from ledgerlens.plans.refresh import refresh_marts
from ledgerlens.sources.tables import read_stored


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_marts_equal_a_full_build(spark, scratch_dir, scale):
    whole = LedgerModels.from_tables(spark, data_dir(scale))
    second = F.coalesce(F.col("transactionHash").endswith("0") | (F.col("blockNumber") >= "0x16f5790"), F.lit(False))
    for arrival, rows in (("first", ~second), ("second", second), ("second", second)):
        refresh_marts(arrival, whole.raw_logs.where(rows), whole.labels, whole.opening, f"{scratch_dir}/store")
    for mart in MARTS:
        assert Counter(map(str, spark.table(mart).collect())) == Counter(map(str, getattr(whole, mart).collect())), mart


def test_many_arrivals_leave_few_parts(spark, scratch_dir, monkeypatch):
    whole, store = LedgerModels.from_tables(spark, data_dir("odd")), f"{scratch_dir}/store"
    share = F.coalesce(F.abs(F.hash("transactionHash")) % 4, F.lit(0))

    def arrive(part):
        refresh_marts(f"part-{part}", whole.raw_logs.where(share == part), whole.labels, whole.opening, store, fold=2)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    arrive(0)
    with monkeypatch.context() as stopped:
        stopped.setitem(refresh.PARTS, "large", stop)
        with pytest.raises(RuntimeError):
            arrive(1)
    for part in (1, 2, 3):
        arrive(part)
    folders = refresh.stored_folders(read_stored(spark, refresh.ARRIVALS, f"{store}/arrivals").collect())
    assert sorted(folders.values()) == [0, 1]
    for mart in MARTS:
        assert Counter(map(str, spark.table(mart).collect())) == Counter(map(str, getattr(whole, mart).collect())), mart
