"""The report snapshot agrees with the headline queries it combines."""

from __future__ import annotations

from helpers import data_dir
from pyspark.sql import functions as F

from ledgerlens.operators import activity, compliance, concentration, supply
from ledgerlens.plans import queries
from ledgerlens.plans.models import LedgerModels


def test_snapshot_matches_its_parts(spark):
    folder = data_dir("sf0.01")
    snap = queries.report_snapshot(spark, folder).collect()[0]
    models = LedgerModels.from_tables(spark, folder)
    kpis = queries.supply_kpis(spark, folder).collect()[0]
    assert snap.latest_supply == kpis.current_supply
    assert snap.active_holders == kpis.active_holders
    trailing = supply.trailing_supply(models.daily_supply_metrics).collect()[0]
    assert (snap.supply_7d_mint_total, snap.supply_7d_burn_total) == (trailing.minted_7d, trailing.burned_7d)
    counts = compliance.threshold_counts(models.large_transactions).collect()[0]
    assert (snap.gt_100k, snap.gt_1m, snap.gt_10m) == (counts.gt_100k, counts.gt_1m, counts.gt_10m)
    conc = models.wallet_concentration
    assert snap.hhi == concentration.concentration_kpis(conc).collect()[0].hhi
    top10 = conc.where(F.col("balance_rank") <= 10).agg(F.sum(F.col("share_pct").cast("decimal(12,4)"))).collect()[0][0]
    assert abs(snap.top10_share - float(top10)) < 1e-9
    top50 = conc.where(F.col("balance_rank") <= 50)
    assert abs(snap.gini - concentration.concentration_kpis(top50).collect()[0].gini) < 1e-12
    act = activity.trailing_activity(models.daily_transfer_metrics).collect()[0]
    assert snap.avg_velocity_7d == act.avg_velocity
    ranks = [entry.balance_rank for entry in snap.top5]
    assert ranks == sorted(ranks) and set(ranks) <= {1, 2, 3, 4, 5}
    leaders = concentration.top_holders(conc, models.dim_wallets, 5).count()
    assert len(snap.top5) == leaders
