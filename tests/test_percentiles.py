"""Estimated balance percentiles stay within half a percentage point of the exact ranks."""

from __future__ import annotations

import pytest
from helpers import data_dir, duck_over

from ledgerlens.operators.percentiles import PERCENTILES
from ledgerlens.plans import queries
from ledgerlens.plans.reference_sql import DAILY_HOLDER_CONCENTRATION


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_day_is_within_the_stated_error(spark, scale):
    folder = data_dir(scale)
    at_day = DAILY_HOLDER_CONCENTRATION[: DAILY_HOLDER_CONCENTRATION.index("ranked AS (")].rstrip().rstrip(",")
    balances = {}
    for day, balance in duck_over(folder).sql(f"{at_day} SELECT y.transfer_date, CAST(a.balance AS DOUBLE) FROM days y LEFT JOIN at_day a ON a.transfer_date = y.transfer_date AND a.balance > 0").fetchall():
        balances.setdefault(day, []).extend([balance] if balance is not None else [])
    found = {r.transfer_date: r for r in queries.approx_balance_percentiles(spark, folder).collect()}
    assert found.keys() == balances.keys()
    for day, held in balances.items():
        row, n = found[day], len(held)
        assert row.holder_count == n
        assert row.est_p50 is None if n == 0 else row.est_p50 <= row.est_p90 <= row.est_p99
        for name, p in PERCENTILES.items() if n else ():
            assert sum(x < row[name] for x in held) <= (p + 0.005) * n
            assert sum(x <= row[name] for x in held) >= (p - 0.005) * n
