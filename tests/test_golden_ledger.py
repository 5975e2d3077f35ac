"""An eight-transfer ledger with hand-worked answers, encoded as raw logs.

The wallets, hashes and amounts are made up for the test; the expected
figures were worked out by hand from the definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import TRANSFER_TOPIC, ZERO_ADDRESS, TokenConfig
from ledgerlens.functions import hexcodec
from ledgerlens.operators import activity, adoption, compliance, concentration, ranges, supply, wallets
from ledgerlens.plans import reports
from ledgerlens.plans.models import LedgerModels
from ledgerlens.schemas import OPENING_BALANCES, RAW_LOGS, WALLET_LABELS

CONFIG = TokenConfig(from_block=18_900_000, to_block=19_000_000)
Z = ZERO_ADDRESS
A, B, C, D, E, F_ = ("0x" + ch * 40 for ch in "abcdef")

LEDGER = [
    ("2024-01-01 10:00:00", Z, A, "1000000"),
    ("2024-01-01 11:00:00", A, B, "100000"),
    ("2024-01-01 23:59:59", A, Z, "250000"),
    ("2024-01-02 00:00:00", B, C, "99999.999999"),
    ("2024-01-02 12:00:00", C, C, "0"),
    ("2024-01-03 09:00:00", A, E, "10000000"),
    ("2024-01-03 10:00:00", E, Z, "1000000"),
    ("2024-01-03 11:00:00", F_, C, "1000"),
]


def _topic(address: str) -> str:
    return "0x" + "0" * 24 + address[2:]


def _raw_rows():
    rows = []
    for i, (when, sender, receiver, amount) in enumerate(LEDGER):
        seconds = int(dt.datetime.fromisoformat(when).replace(tzinfo=dt.UTC).timestamp())
        units = int(Decimal(amount) * 10**6)
        tx_hash = "0x" + ("ab" * 32 if i == 0 else f"{i:02x}" * 32)
        rows.append(
            (
                CONFIG.contract,
                [TRANSFER_TOPIC, _topic(sender), _topic(receiver)],
                "0x" + format(units, "064x"),
                hex(18_900_000 + i),
                "0x" + "11" * 32,
                hex(seconds),
                "0x1",
                "0x1",
                "0x",
                tx_hash,
                "0x",
            )
        )
    return rows


@pytest.fixture(scope="module")
def models(spark):
    raw = spark.createDataFrame(_raw_rows(), RAW_LOGS)
    labels = spark.createDataFrame([("0x" + "A" * 40, "Treasury")], WALLET_LABELS)
    opening = spark.createDataFrame(
        [(A, Decimal("12000000")), (B, Decimal("500")), (D, Decimal("2000000"))], OPENING_BALANCES
    )
    return LedgerModels(raw, labels, opening, CONFIG)


def test_first_row_decodes_as_worked(models):
    first = models.transfers.where(F.col("block_number") == 18_900_000).collect()[0]
    assert first.transfer_id == "7596e111df5cf3630fd4d5dec2759f6a"
    assert first.log_index == 0
    assert first.amount == Decimal("1000000.000000")
    assert first.transfer_type == "mint"


def test_daily_metrics(models):
    rows = {r.transfer_date.isoformat(): r for r in models.daily_transfer_metrics.collect()}
    day1, day2, day3 = rows["2024-01-01"], rows["2024-01-02"], rows["2024-01-03"]
    assert (day1.total_tx_count, day1.total_volume) == (3, Decimal("1350000"))
    assert (day1.unique_senders, day1.unique_receivers) == (3, 3)
    assert day1.running_total_supply == Decimal("14750500")
    assert day1.velocity == 0.0915
    assert (day2.total_tx_count, day2.total_volume) == (2, Decimal("99999.999999"))
    assert (day2.unique_senders, day2.unique_receivers) == (2, 1)
    assert day2.running_total_supply is None and day2.velocity is None
    assert (day3.total_tx_count, day3.total_volume) == (3, Decimal("11001000"))
    assert day3.running_total_supply == Decimal("13750500")
    assert day3.velocity == 0.8


def test_supply_metrics(models):
    rows = {r.transfer_date.isoformat(): r for r in models.daily_supply_metrics.collect()}
    assert set(rows) == {"2024-01-01", "2024-01-03"}
    assert rows["2024-01-01"].daily_net_change == Decimal("750000")
    assert rows["2024-01-01"].rolling_7d_avg_net_change == 750000.0
    assert rows["2024-01-03"].daily_net_change == Decimal("-1000000")
    assert rows["2024-01-03"].rolling_7d_avg_net_change == -125000.0
    assert all(r.supply_growth_wow_pct is None for r in rows.values())


def test_wallets_and_ranks(models):
    conc = {r.wallet_address: r for r in models.wallet_concentration.collect()}
    expected = [
        (E, "9000000", 1, 64.2788),
        (A, "2650000", 2, 18.9265),
        (D, "2000000", 3, 14.2842),
        (Z, "250000", 4, 1.7855),
        (C, "100999.999999", 5, 0.7214),
        (B, "500.000001", 6, 0.0036),
    ]
    assert set(conc) == {e[0] for e in expected}
    for address, balance, rank, share in expected:
        assert conc[address].balance == Decimal(balance)
        assert conc[address].balance_rank == rank
        assert conc[address].share_pct == share
    dims = {r.wallet_address: r for r in models.dim_wallets.collect()}
    assert dims[F_].current_balance == Decimal("-1000") and dims[F_].wallet_tier == "empty (0)"
    assert dims[A].wallet_label == "Treasury" and dims[B].wallet_label == "Unknown"
    ages = {a: dims[a].account_age_days for a in (E, A, D, Z, C, B, F_)}
    assert ages == {E: 0, A: 2, D: None, Z: 2, C: 1, B: 1, F_: 0}
    assert dims[C].total_tx_count == 4


def test_concentration_headline(models):
    kpis = concentration.concentration_kpis(models.wallet_concentration).collect()[0]
    assert kpis.holder_count == 6
    assert kpis.total_supply == Decimal("14001500")
    assert round(kpis.gini, 6) == 0.647484
    assert round(kpis.hhi, 4) == 4697.7233


def test_threshold_counts(models):
    counts = compliance.threshold_counts(models.large_transactions).collect()[0]
    assert (counts.gt_100k, counts.gt_1m, counts.gt_10m) == (5, 3, 1)
    tiers = {r.amount: r.size_tier for r in models.large_transactions.collect()}
    assert tiers[Decimal("1000000")] == "large ($1M-$10M)"
    assert tiers[Decimal("10000000")] == "mega (>$10M)"
    assert Decimal("99999.999999") not in tiers


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=lambda row: tuple((v is None, v) for v in row))


def _days(df, *columns):
    return {r.transfer_date.day: tuple(r[c] for c in columns) for r in df.collect()}


def test_a_token_of_more_decimals_is_refused():
    with pytest.raises(ValueError, match="18"):
        hexcodec.token_amount("data", decimals=18)


def test_balance_history(models):
    daily = wallets.wallet_daily_balances(models.transfers, models.opening_rows)
    found = {(r.transfer_date.day, r.wallet_address): r.end_of_day_balance for r in daily.collect()}
    assert found == {
        (1, Z): Decimal("-750000"),
        (1, A): Decimal("12650000"),
        (1, B): Decimal("100500"),
        (2, B): Decimal("500.000001"),
        (2, C): Decimal("99999.999999"),
        (3, A): Decimal("2650000"),
        (3, E): Decimal("9000000"),
        (3, Z): Decimal("250000"),
        (3, F_): Decimal("-1000"),
        (3, C): Decimal("100999.999999"),
    }
    churn = wallets.holder_churn(daily, models.opening_rows, models.transfers)
    assert _days(churn, "new_holders", "exited_holders") == {1: (0, 0), 2: (1, 0), 3: (2, 0)}
    held = concentration.daily_holder_concentration(daily, wallets.opening_by_wallet(models.opening_rows), models.transfers)
    assert _days(held, "holder_count", "held_supply") == {
        1: (3, Decimal("14750500")),
        2: (4, Decimal("14750500")),
        3: (6, Decimal("14001500")),
    }


def test_leader_boards(models):
    tiers = concentration.tier_distribution(models.wallet_concentration)
    assert _rows(tiers, "wallet_tier", "wallet_count", "total_balance") == [
        ("large ($1M-$10M)", 3, Decimal("13650000")),
        ("medium ($100K-$1M)", 2, Decimal("350999.999999")),
        ("micro (<$1K)", 1, Decimal("500.000001")),
    ]
    assert [r[1] for r in _rows(reports.top_wallets(models.dim_wallets), "position", "wallet_address")] == [E, A, D, Z, C, B, F_]
    leaders = concentration.top_holders(models.wallet_concentration, models.dim_wallets, 2)
    assert _rows(leaders, "balance_rank", "wallet_address", "wallet_label") == [(1, E, "Unknown"), (2, A, "Treasury")]
    largest = _rows(compliance.top_transfers(models.large_transactions), "position", "amount")
    assert largest == [(1, 10_000_000), (2, 1_000_000), (3, 1_000_000), (4, 250_000), (5, 100_000)]


def test_trailing_figures(models):
    week = supply.trailing_supply(models.daily_supply_metrics).collect()[0]
    assert (week.minted_7d, week.burned_7d, week.net_change_mean) == (1_000_000, 1_250_000, -125_000.0)
    assert week.avg_daily_minted == pytest.approx(1_000_000 / 7)
    activity_week = activity.trailing_activity(models.daily_transfer_metrics).collect()[0]
    assert activity_week.avg_daily_tx_count == pytest.approx(8 / 3)
    assert activity_week.avg_velocity == pytest.approx((0.0915 + 0.8) / 2)


def test_blocks_of_a_date(spark, models):
    dates = ranges.window_dates(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 4))
    found = ranges.resolve_date_blocks(ranges.block_times(models.raw_logs), dates)
    assert {r.resolve_date.day: (r.block_after, r.block_before) for r in found.collect()} == {
        1: (18_900_000, None),
        2: (18_900_003, 18_900_003),
        3: (18_900_005, 18_900_004),
        4: (None, 18_900_007),
    }


def test_exchange_share_and_flows(models):
    flows = compliance.exchange_net_flows(models.transfers, models.labels, pattern="treasury")
    assert _days(flows, "inflow_count", "outflow_count", "net_flow") == {1: (1, 2, 650_000), 3: (0, 1, -10_000_000)}
    share = compliance.exchange_concentration(
        models.transfers, models.labels, models.opening_rows, models.initial_supply, pattern="treasury"
    )
    assert _days(share, "exchange_wallet_count", "exchange_balance", "circulating_supply") == {
        1: (1, 12_650_000, 14_750_500),
        2: (1, 12_650_000, 14_750_500),
        3: (1, 2_650_000, 13_750_500),
    }


def test_adoption(models):
    january = dt.date(2024, 1, 1)
    cohorts = adoption.wallet_retention(models.transfers, models.opening_rows)
    assert _rows(cohorts, "cohort_month", "active_month", "active_wallets", "cohort_size", "retention_pct") == [
        (january, january, 4, 4, 100.0),
        (None, january, 2, 2, 100.0),
    ]
    age = adoption.supply_age(models.transfers, models.opening_rows)
    assert _rows(age, "acquired_date", "held_amount", "wallet_count") == [
        (january, Decimal("1000500.000001"), 2),
        (dt.date(2024, 1, 2), Decimal("99999.999999"), 1),
        (dt.date(2024, 1, 3), Decimal("9251000"), 3),
        (None, Decimal("3650000"), 2),
    ]
    flows = adoption.tier_flows(models.transfers, models.opening_rows).where(F.dayofmonth("transfer_date") == 3)
    assert _rows(flows, "sender_tier", "receiver_tier", "transfer_count", "volume") == [
        ("empty (0)", "small ($1K-$100K)", 1, Decimal("1000")),
        ("mega (>$10M)", "empty (0)", 1, Decimal("10000000")),
    ]


def _ledger(spark, rows):
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame(
        [(day, tx, a, b, Decimal(amount), "transfer") for tx, a, b, amount in rows],
        "transfer_date date, tx_hash string, from_address string, to_address string, amount decimal(38,6), transfer_type string",
    )


def test_tokens_that_pass_through_count_once(spark):
    found = activity.adjusted_volume(_ledger(spark, [("t", A, B, 100), ("t", B, C, 100), ("u", A, A, 7), ("v", None, B, 5)]))
    assert _days(found, "transaction_count", "gross_volume", "net_volume") == {1: (3, 212, 105)}


def test_split_transfers_raise_one_alert(spark):
    labels = spark.createDataFrame([("0x" + "A" * 40, "b"), (A, "a"), (A, "a"), (A, None)], WALLET_LABELS)
    ledger = _ledger(spark, [("t", A, B, 60_000), ("u", A, C, 40_000), ("v", A, D, 100_000), ("w", B, C, 99_999), ("x", C, None, 60_000), ("y", C, None, 60_000)])
    found = compliance.structured_transfers(ledger, labels)
    assert _rows(found, "from_address", "transfer_count", "receiver_count", "total_amount", "largest_amount", "from_labels") == [
        (A, 2, 2, 100_000, 60_000, ["a", "b"]),
        (C, 2, 0, 120_000, 60_000, []),
    ]
