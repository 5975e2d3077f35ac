"""A gap-free global rank that never moves all rows into one partition.

``row_number()`` over an unpartitioned window plans a single-partition
exchange: at scale one task would sort every holder. Instead the rows are
range-partitioned on the sort key (Spark samples the key to balance the
ranges), sorted inside each partition, and numbered locally. A second, tiny
aggregate counts rows per partition; its running sum is each partition's
offset. The offsets table has one row per partition (bounded by the
partition count, not the data), so broadcasting it is safe.

The numbered rows are written once with ``checkpoint()`` (to the cluster's
shared checkpoint folder) before the two reads. Range bounds come from
sampling rows in arrival order, so two independent evaluations could pick
different bounds; reading one materialized copy keeps the per-partition counts
and the rows consistent, also when executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order for stable ranks.

    Equals ``row_number().over(Window.orderBy(*order))`` row for row.
    """
    order = list(order)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_row_id", F.monotonically_increasing_id())
    tagged = tagged.select(
        "*",
        F.shiftrightunsigned("_row_id", _LOCAL_BITS).alias("_part"),
        F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int")).drop(
        "_row_id", "_part", "_local", "_offset"
    )


def running_total(ranked: DataFrame, rank: str, value: str, name: str, block: int = 100_000) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all ranks up to the row's, for ranks 1..n as ``global_rank`` gives.

    Rows are summed in blocks of ranks; what stands before a block comes from one row per block.
    """
    kind = ranked.schema[value].dataType
    rows = ranked.withColumn("_block", F.floor((F.col(rank) - 1) / block))
    sums = rows.groupBy("_block").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_block").orderBy(rank)
    total = (F.col("_before") + F.sum(value).over(inside)).cast(kind)
    return rows.join(F.broadcast(offsets), "_block").withColumn(name, total).drop("_block", "_before")
