"""Planted faults make each check fire; structural properties hold on real tables."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from helpers import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.config import TokenConfig
from ledgerlens.operators import activity, concentration, decode, quality, ranges
from ledgerlens.operators.ranking import global_rank
from ledgerlens.plans.models import LedgerModels
from ledgerlens.schemas import RAW_LOGS, TRANSFERS

ZERO = "0x" + "0" * 40
GOOD = "0x" + "1" * 40


def _transfer(tid, sender=GOOD, receiver=GOOD, amount="1", mint=False, burn=False, kind="transfer", tx=None):
    # A made-up ledger row for planting one fault at a time.
    return (
        tid, 1, None, None, tx or "0x" + "ab" * 32, 0, sender, receiver,
        None if amount is None else Decimal(amount), mint, burn, kind,
    )


@pytest.fixture(scope="module")
def planted(spark):
    rows = [
        _transfer("dup"), _transfer("dup"),
        _transfer("nullsender", sender=None),
        _transfer("swap", kind="swap"),
        _transfer("negative", amount="-1"),
        _transfer("badmint", mint=True, kind="mint"),
        _transfer("badburn", burn=True, kind="burn"),
        _transfer("zerozero", sender=ZERO, receiver=ZERO, mint=True, burn=True, kind="mint"),
        _transfer("twobad", sender="0x" + "1" * 39, receiver="1" * 42),
        _transfer("shorthash", tx="0x" + "a" * 63),
        _transfer("zzz", sender="0x" + "z" * 40),
    ]
    return spark.createDataFrame(rows, TRANSFERS)


def _ids(df):
    return sorted(r.transfer_id for r in df.select("transfer_id").collect())


def test_each_check_fires_on_its_fault(planted):
    assert [r.transfer_id for r in quality.check_unique(planted, "transfer_id").collect()] == ["dup"]
    not_null = quality.check_not_null_columns(planted)
    assert ("from_address", "nullsender") in {(r.column_name, r.transfer_id) for r in not_null.collect()}
    assert [r.transfer_type for r in quality.check_accepted_values(planted, "transfer_type").collect()] == ["swap"]
    assert _ids(quality.check_non_negative(planted)) == ["negative"]
    assert _ids(quality.check_mint_source(planted)) == ["badmint"]
    assert _ids(quality.check_burn_target(planted)) == ["badburn"]
    assert _ids(quality.check_not_mint_and_burn(planted)) == ["zerozero"]
    assert _ids(quality.check_address_format(planted)) == ["twobad", "twobad"]
    assert _ids(quality.check_tx_hash_format(planted)) == ["shorthash"]


def test_quality_report_counts_planted_faults(spark, planted):
    real = LedgerModels.from_tables(spark, data_dir("sf0.001"))
    models = {name: getattr(real, name) for name in quality.DECLARED_CHECKS}
    models["transfers"] = planted
    report = {(r.model, r.check_name, r.column_name): r for r in quality.quality_report(models).collect()}
    assert len(report) == 45
    assert report[("transfers", "unique", "transfer_id")].failures == 1
    assert report[("transfers", "address_format", "")].failures == 2
    assert report[("transfers", "accepted_values", "transfer_type")].passed is False
    assert report[("transfers", "not_null", "tx_hash")].passed is True


def test_malformed_payloads_decode_to_null(spark):
    # Made-up raw rows: each carries one decoding fault.
    topic = "0x" + "0" * 24 + "1" * 40
    rows = [
        ("two_topics", [TokenConfig().transfer_topic, topic], "0x01"),
        ("non_hex", [TokenConfig().transfer_topic, topic, topic], "0x" + "zz" + "0" * 62),
        ("too_big", [TokenConfig().transfer_topic, topic, topic], "0x1" + "0" * 26),
        ("two_pow_64", [TokenConfig().transfer_topic, topic, topic], "0x1" + "0" * 16),
        ("bare", [TokenConfig().transfer_topic, topic, topic], "0x"),
    ]
    raw = spark.createDataFrame(
        [(TokenConfig().contract, t, d, "0x166a0c0", "0x", "0x68dcddac", None, None, "0x", tx, "0x") for tx, t, d in rows],
        RAW_LOGS,
    )
    decoded = {r.tx_hash: r for r in decode.decode_logs(raw).collect()}
    assert decoded["two_topics"].to_address is None and decoded["two_topics"].is_burn is False
    assert decoded["non_hex"].amount is None
    assert decoded["too_big"].amount is None
    assert decoded["two_pow_64"].amount == Decimal("18446744073709.551616")
    assert decoded["bare"].amount == Decimal("0")
    reasons = {r.transactionHash: r.reason for r in decode.malformed_logs(raw).collect()}
    assert reasons == {"two_topics": "missing_topics", "non_hex": "bad_amount", "too_big": "bad_amount"}
    assert decode.well_formed_logs(raw).count() == 2


def test_global_rank_equals_row_number(spark):
    rng = random.Random(7)
    # Made-up balances with heavy ties and a hot value, to stress the range partitioning.
    rows = [(f"w{i:05d}", rng.choice([1, 2, 3, 1000, rng.randint(1, 10**6)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "wallet string, balance long").repartition(7)
    order = [F.col("balance").desc(), F.col("wallet").asc()]
    ours = global_rank(df, order, "r").select("wallet", "r")
    plain = df.select("wallet", F.row_number().over(Window.orderBy(*order)).alias("r"))
    assert sorted(ours.collect()) == sorted(plain.collect())


def _bisect(blocks, lo, hi, ceiling, min_span, depth=0):
    count = sum(1 for b in blocks if lo <= b <= hi)
    span = hi - lo + 1
    if count >= ceiling and span > min_span:
        mid = lo + span // 2
        return _bisect(blocks, lo, mid - 1, ceiling, min_span, depth + 1) + _bisect(
            blocks, mid, hi, ceiling, min_span, depth + 1
        )
    return [(lo, hi, count, depth, count >= ceiling)]


def test_split_dense_ranges_matches_recursive_halving(spark):
    config = TokenConfig(split_ceiling=6, split_min_span=100)
    models = LedgerModels.from_tables(spark, data_dir("sf0.001"), config)
    kept = models.kept_logs
    blocks = [r.b for r in kept.select(decode.hex_to_long("blockNumber").alias("b")).collect()]
    expected = []
    for k in range(ranges.chunk_count(config)):
        lo = config.from_block + k * config.chunk_size
        hi = min(lo + config.chunk_size - 1, config.to_block)
        expected += _bisect(blocks, lo, hi, config.split_ceiling, config.split_min_span)
    ours = [tuple(r) for r in ranges.split_dense_ranges(kept, config).collect()]
    assert sorted(ours) == sorted(expected)
    assert any(depth > 0 for _, _, _, depth, _ in expected)


def test_approximate_counts_within_five_percent(spark):
    models = LedgerModels.from_tables(spark, data_dir("sf0.01"))
    approx = {r.transfer_date: r for r in activity.approx_daily_active_addresses(models.transfers).collect()}
    sides = models.transfers.select(
        "transfer_date", F.explode(F.array("from_address", "to_address")).alias("a")
    )
    exact = {
        r.transfer_date: r
        for r in models.transfers.groupBy("transfer_date")
        .agg(F.count_distinct("from_address").alias("s"), F.count_distinct("to_address").alias("r"))
        .join(sides.groupBy("transfer_date").agg(F.count_distinct("a").alias("act")), "transfer_date")
        .collect()
    }
    for day, row in exact.items():
        for est, true in ((approx[day].est_senders, row.s), (approx[day].est_receivers, row.r), (approx[day].est_active, row.act)):
            assert abs(est - true) <= 0.05 * true
    summary = decode.approx_ledger_summary(models.decoded).collect()[0]
    exact_summary = decode.ledger_summary(models.decoded).collect()[0]
    assert abs(summary.est_senders - exact_summary.unique_senders) <= 0.05 * exact_summary.unique_senders
    assert summary.total_transfers == exact_summary.total_transfers


def test_results_do_not_depend_on_partitioning(spark):
    models = LedgerModels.from_tables(spark, data_dir("sf0.001"))
    def key(row):
        return tuple(str(v) for v in row)

    before = sorted(models.wallet_concentration.collect(), key=key)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(LedgerModels.from_tables(spark, data_dir("sf0.001")).wallet_concentration.collect(), key=key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_balances_are_conserved(spark):
    # The law holds when no opening address repeats, so repeated casings are dropped first.
    base = LedgerModels.from_tables(spark, data_dir("sf0.01"))
    opening = base.opening.withColumn("_k", F.lower("address")).dropDuplicates(["_k"]).drop("_k")
    models = LedgerModels(base.raw_logs, base.labels, opening)
    total = models.wallet_activity.agg(F.sum("current_balance")).collect()[0][0]
    initial = models.initial_supply.collect()[0][0]
    assert total == initial


def test_plans_use_no_python_and_read_the_materialized_rank(spark):
    models = LedgerModels.from_tables(spark, data_dir("sf0.001"))
    plan = models.wallet_concentration._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" in plan
    for df in (models.transfers, models.wallet_concentration, models.daily_transfer_metrics, models.large_transactions):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_gini_bounds(spark):
    kpis = concentration.concentration_kpis(LedgerModels.from_tables(spark, data_dir("sf0.01")).wallet_concentration)
    row = kpis.collect()[0]
    assert 0.0 <= row.gini <= 1.0 - 1.0 / row.holder_count


def test_holder_sweep_equals_day_expansion(spark):
    from helpers import rows_of

    from ledgerlens.operators import wallets

    models = LedgerModels.from_tables(spark, data_dir("odd"))
    daily = wallets.wallet_daily_balances(models.transfers, models.opening_rows)
    opening = wallets.opening_by_wallet(models.opening_rows)
    sweep = concentration.daily_holder_concentration(daily, opening, models.transfers)
    expanded = concentration.daily_holder_concentration_expanded(daily, opening, models.transfers)
    assert rows_of(sweep.collect()) == rows_of(expanded.collect())
