"""Days that depart from the recent level of minting, burning or large transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASELINE_ROWS = 28
LEAST_ROWS = 7
SPREADS = 5


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_days(supply: DataFrame, large: DataFrame) -> DataFrame:
    """Per series and date: the value, the median of the 28 rows before, their median distance from it, and a flag.

    ``supply`` has a row per day with mints or burns, ``large`` one per day with large transfers.
    Medians do not follow single outliers, so one extreme day does not hide the next. All
    windows hold daily rows, and later days never change a row.
    """
    minted_burned = F.array(*(F.struct(F.lit(name).alias("series"), F.col(c).cast("double").alias("value")) for name, c in (("minted", "daily_minted_amount"), ("burned", "daily_burned_amount"))))
    size = F.array(*(F.struct(F.lit(name).alias("series"), F.col(c).cast("double").alias("value")) for name, c in (("large_count", "tx_count"), ("large_volume", "total_volume"))))
    daily = supply.select("transfer_date", F.inline(minted_burned)).unionByName(large.select("transfer_date", F.inline(size)))
    before = Window.partitionBy("series").orderBy("transfer_date").rowsBetween(-BASELINE_ROWS, -1)
    rows = daily.withColumn("baseline", F.collect_list("value").over(before))
    enough = F.size("baseline") >= LEAST_ROWS
    rows = rows.withColumn("typical", F.when(enough, _median(F.col("baseline"))))
    spread = _median(F.transform("baseline", lambda x: F.abs(x - F.col("typical"))))
    rows = rows.withColumn("spread", F.when(enough, spread))
    flag = F.coalesce(F.abs(F.col("value") - F.col("typical")) > SPREADS * F.col("spread"), F.lit(False))
    return rows.select("series", "transfer_date", "value", "typical", "spread", flag.alias("is_unusual"))
