"""Block-range bookkeeping for backfills: chunk tiling, dense-range bisection, date lookups.

These re-express a fetch loop's logic as table operations over logs that are
already landed:

* ``chunk_block_ranges`` tiles the window and counts logs per chunk with one
  grouped count keyed by ``(block - from_block) div size``;
* ``split_dense_ranges`` halves dense chunks. A block's position in the
  bisection tree is arithmetic, so each block count is exploded onto the
  nodes that contain it (one per depth) and summed: only equi-joins, no
  range join;
* ``resolve_date_blocks`` finds, for each UTC midnight, the first block at or
  after it and the last at or before it, with running min/max over days
  instead of a join of every date with every block.

The tables built from the config (chunks, tree nodes, dates) are bounded by
the block window and chunk size, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, TokenConfig
from ledgerlens.functions.hexcodec import SECONDS_PER_DAY, hex_to_long


def chunk_count(config: TokenConfig = DEFAULT) -> int:
    return (config.to_block - config.from_block) // config.chunk_size + 1


def chunks(spark: SparkSession, config: TokenConfig = DEFAULT) -> DataFrame:
    """The inclusive chunks tiling ``[from_block, to_block]``; the last one is clipped."""
    start = F.lit(config.from_block) + F.col("id") * F.lit(config.chunk_size)
    return spark.range(chunk_count(config)).select(
        F.col("id").cast("int").alias("chunk_id"),
        start.cast("long").alias("chunk_start"),
        F.least(start + F.lit(config.chunk_size - 1), F.lit(config.to_block)).cast("long").alias("chunk_end"),
    )


def block_counts(kept: DataFrame) -> DataFrame:
    """Kept logs per block number."""
    return kept.groupBy(hex_to_long("blockNumber").alias("block")).agg(F.count(F.lit(1)).alias("n"))


def chunk_block_ranges(kept: DataFrame, config: TokenConfig = DEFAULT) -> DataFrame:
    """One row per chunk with its log count (0 when empty) and the running total."""
    spark = kept.sparkSession
    chunk_of = ((F.col("block") - F.lit(config.from_block)) / F.lit(config.chunk_size)).cast("long")
    counts = (
        block_counts(kept)
        .groupBy(chunk_of.cast("int").alias("chunk_id"))
        .agg(F.sum("n").alias("log_count"))
    )
    tiled = chunks(spark, config).join(F.broadcast(counts), "chunk_id", "left")
    running = Window.orderBy("chunk_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_count = F.coalesce(F.col("log_count"), F.lit(0)).cast("long")
    return tiled.select(
        "chunk_id",
        "chunk_start",
        "chunk_end",
        log_count.alias("log_count"),
        F.sum(log_count).over(running).cast("long").alias("running_total"),
    )


def max_split_depth(config: TokenConfig = DEFAULT) -> int:
    """Deepest node a chunk can reach: halving stops once a span is at most ``min_span``."""
    depth, span = 0, config.chunk_size
    while span > config.split_min_span:
        span = span - span // 2
        depth += 1
    return depth


def _descend(lo: Column, hi: Column, go_right: Column) -> Column:
    """The child range of ``[lo, hi]``: upper half when ``go_right``, else lower half."""
    mid = lo + F.floor((hi - lo + 1) / 2).cast("long")
    return F.struct(
        F.when(go_right, mid).otherwise(lo).alias("lo"),
        F.when(go_right, hi).otherwise(mid - 1).alias("hi"),
    )


def _tree_nodes(spark: SparkSession, config: TokenConfig) -> DataFrame:
    """Every node of every chunk's bisection tree, heap-numbered (root 1, children 2i, 2i+1)."""
    depth = max_split_depth(config)
    heap = F.explode(F.sequence(F.lit(1), F.lit((1 << (depth + 1)) - 1))).alias("node")
    base = chunks(spark, config).select("chunk_id", "chunk_start", "chunk_end", heap)
    level = F.floor(F.log2(F.col("node"))).cast("int")
    path_bits = F.sequence(F.lit(1), level) if depth else F.array()

    def step(acc: Column, j: Column) -> Column:
        bit = F.pmod(F.floor(F.col("node") / F.pow(F.lit(2), level - j)), F.lit(2)) == 1
        return _descend(acc["lo"], acc["hi"], bit)

    start = F.struct(F.col("chunk_start").alias("lo"), F.col("chunk_end").alias("hi"))
    bounds = F.when(level == 0, start).otherwise(F.aggregate(path_bits, start, step))
    return base.select(
        "chunk_id",
        F.col("node").cast("long").alias("node"),
        level.alias("depth"),
        bounds["lo"].alias("range_start"),
        bounds["hi"].alias("range_end"),
    ).where(F.col("range_start") <= F.col("range_end"))


def _block_paths(kept: DataFrame, config: TokenConfig) -> DataFrame:
    """Each block count placed on the heap node containing it at every depth."""
    depth = max_split_depth(config)
    counts = block_counts(kept).where(F.col("block").between(config.from_block, config.to_block))
    chunk_id = ((F.col("block") - F.lit(config.from_block)) / F.lit(config.chunk_size)).cast("int")
    chunk_start = F.lit(config.from_block) + chunk_id.cast("long") * F.lit(config.chunk_size)
    chunk_end = F.least(chunk_start + F.lit(config.chunk_size - 1), F.lit(config.to_block))

    def step(acc: Column, _: Column) -> Column:
        last = F.element_at(acc, -1)
        mid = last["lo"] + F.floor((last["hi"] - last["lo"] + 1) / 2).cast("long")
        right = F.col("block") >= mid
        child = _descend(last["lo"], last["hi"], right)
        node = last["node"] * 2 + F.when(right, F.lit(1)).otherwise(F.lit(0))
        return F.concat(acc, F.array(F.struct(child["lo"].alias("lo"), child["hi"].alias("hi"), node.alias("node"))))

    root = F.array(F.struct(chunk_start.alias("lo"), chunk_end.alias("hi"), F.lit(1).cast("long").alias("node")))
    path = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), root, step) if depth else root
    return counts.select(chunk_id.alias("chunk_id"), "n", F.inline(path)).select(
        "chunk_id", "node", "n"
    )


def split_dense_ranges(kept: DataFrame, config: TokenConfig = DEFAULT) -> DataFrame:
    """Final ranges of the repeated halving: every range under the ceiling or too short to split.

    A node splits when ``count >= ceiling`` and ``span > min_span``. Counts
    only shrink down the tree, so a node is final exactly when it does not
    split and it is a root or its parent splits. Only dense chunks grow a
    tree; every other chunk is final as it stands.
    """
    spark = kept.sparkSession
    tiled = chunk_block_ranges(kept, config)
    span = F.col("chunk_end") - F.col("chunk_start") + 1
    dense_flag = (F.col("log_count") >= config.split_ceiling) & (span > config.split_min_span)
    plain = tiled.where(~dense_flag).select(
        F.col("chunk_start").alias("range_start"),
        F.col("chunk_end").alias("range_end"),
        "log_count",
        F.lit(0).alias("depth"),
    )
    dense = tiled.where(dense_flag).select("chunk_id")
    dense_blocks = kept.join(
        F.broadcast(dense.select(F.col("chunk_id").alias("_dense_chunk"))),
        ((hex_to_long("blockNumber") - F.lit(config.from_block)) / F.lit(config.chunk_size)).cast("int")
        == F.col("_dense_chunk"),
        "left_semi",
    )
    node_counts = _block_paths(dense_blocks, config).groupBy("chunk_id", "node").agg(F.sum("n").alias("log_count"))
    tree = _tree_nodes(spark, config).join(F.broadcast(dense), "chunk_id", "left_semi")
    nodes = tree.join(node_counts, ["chunk_id", "node"], "left").select(
        "chunk_id",
        "node",
        "depth",
        "range_start",
        "range_end",
        F.coalesce("log_count", F.lit(0)).cast("long").alias("log_count"),
    )
    splits = (F.col("log_count") >= config.split_ceiling) & (
        (F.col("range_end") - F.col("range_start") + 1) > config.split_min_span
    )
    flagged = nodes.withColumn("splits", splits)
    parents = flagged.select("chunk_id", F.col("node").alias("parent"), F.col("splits").alias("parent_splits"))
    with_parent = flagged.withColumn("parent", F.shiftright("node", 1)).join(parents, ["chunk_id", "parent"], "left")
    final = with_parent.where(~F.col("splits") & F.coalesce("parent_splits", F.lit(False))).select(
        "range_start", "range_end", "log_count", "depth"
    )
    return plain.unionByName(final).select(
        F.col("range_start").cast("long"),
        F.col("range_end").cast("long"),
        F.col("log_count").cast("long"),
        F.col("depth").cast("int"),
        (F.col("log_count") >= config.split_ceiling).alias("saturated"),
    )


def block_times(logs: DataFrame) -> DataFrame:
    """Distinct blocks of the logs, each with the earliest timestamp seen for it (epoch seconds)."""
    return logs.groupBy(hex_to_long("blockNumber").alias("block_number")).agg(
        F.min(hex_to_long("timeStamp")).alias("block_seconds")
    ).where(F.col("block_number").isNotNull() & F.col("block_seconds").isNotNull())


def window_dates(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("resolve_date")
    )


def resolve_date_blocks(blocks: DataFrame, dates: DataFrame) -> DataFrame:
    """For each date's UTC midnight m: the smallest block with time >= m and the largest with time <= m.

    A block with time t is at or after the midnight of every day up to
    ``floor(t / day)``, and at or before the midnight of every day from
    ``ceil(t / day)``. So blocks are folded per day (min and max), and a
    descending running min / ascending running max over the day keys answers
    every date. Only the day-level table, one row per day, is windowed.
    """
    day_index = F.unix_date(F.col("resolve_date"))
    floor_day = F.floor(F.col("block_seconds") / SECONDS_PER_DAY).cast("int")
    ceil_day = F.ceil(F.col("block_seconds") / SECONDS_PER_DAY).cast("int")
    after = blocks.groupBy(floor_day.alias("day")).agg(F.min("block_number").alias("first_block"))
    before = blocks.groupBy(ceil_day.alias("day")).agg(F.max("block_number").alias("last_block"))
    wanted = dates.select(day_index.alias("day"), "resolve_date")
    days = (
        wanted.join(after, "day", "full")
        .join(before, "day", "full")
    )
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy(F.col("day").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    resolved = days.select(
        "resolve_date",
        F.min("first_block").over(later).alias("block_after"),
        F.max("last_block").over(earlier).alias("block_before"),
    )
    return resolved.where(F.col("resolve_date").isNotNull()).select(
        "resolve_date", F.col("block_after").cast("long"), F.col("block_before").cast("long")
    )
