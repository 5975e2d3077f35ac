"""Percentiles of holder balances at the end of every day, from mergeable sketches.

A balance holds over an interval of days. Instead of a row per holder and day, each interval
is cut into few blocks of 1, 2, 4, 8, ... days that lie on a fixed grid, and each block has one
sketch of its balances. A day's balances are those of the blocks that contain it, one per
block length at most, so its sketch is the union of less than a dozen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.concentration import balance_intervals, ledger_days

#: Sketch size for a rank error of about 0.13% at 99% confidence, a quarter of the half percent allowed.
SKETCH_SIZE = 4096
#: Block lengths up to 2^14 days, more than a ledger has.
LEVELS = 15
PERCENTILES = {"est_p50": 0.5, "est_p90": 0.9, "est_p99": 0.99}


def _blocks() -> Column:
    """(level, block) pairs of the fixed grid that cover ``[start_idx, end_idx)`` once.

    On each level, a block at either edge is taken if the next level's grid would cut it.
    """
    edges = []
    for level in range(LEVELS):
        start, end = F.ceil(F.col("start_idx") / (1 << level)), F.floor(F.col("end_idx") / (1 << level))
        for cut, block in ((start % 2 == 1, start), (end % 2 == 1, end - 1)):
            edges.append(F.when((start < end) & cut, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*edges))


def approx_balance_percentiles(daily_balances: DataFrame, opening_by_wallet: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per ledger day: exact holder count and estimated percentiles of the holders' balances."""
    days = ledger_days(transfers)
    holding = balance_intervals(daily_balances, opening_by_wallet, days).where("balance > 0")
    pieces = holding.select(F.col("balance").cast("double").alias("balance"), F.inline(_blocks()))
    sketches = pieces.groupBy("level", "block").agg(F.kll_sketch_agg_double("balance", F.lit(SKETCH_SIZE)).alias("sketch"))
    # One row per ledger day and level.
    spread = days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumn("block", F.expr("shiftright(day_idx, level)"))
    of_day = spread.join(sketches, ["level", "block"], "left").groupBy("transfer_date").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    count = F.coalesce(F.kll_sketch_get_n_double("sketch"), F.lit(0)).cast("long").alias("holder_count")
    estimates = (F.when(F.kll_sketch_get_n_double("sketch") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name) for name, p in PERCENTILES.items())
    return of_day.select("transfer_date", count, *estimates)
