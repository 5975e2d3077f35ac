"""Daily transfer activity: counts, volume, distinct parties, velocity.

Exact distinct counts use Spark's own plan for several distinct aggregates
(an ``Expand`` with partial aggregation), which deduplicates hot wallets on
the map side before the shuffle. The approximate variant keeps one
fixed-size HyperLogLog sketch per day and side and unions them, so its state
does not grow with the number of wallets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import avg_transfer_size, velocity
from ledgerlens.operators.supply import last_rows

_MONEY = "decimal(38,6)"


def _summary(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "transfer_date",
        "transfer_type",
        F.col("daily_tx_count").cast("long"),
        F.col("daily_volume").cast(_MONEY),
        (F.col("daily_volume").cast("double") / F.when(F.col("_amounts") > 0, F.col("_amounts"))).alias("avg_tx_size"),
        F.col("unique_senders").cast("long"),
        F.col("unique_receivers").cast("long"),
    )


def daily_transfer_summary(transfers: DataFrame) -> DataFrame:
    """Per (date, type): count, volume, mean size, distinct senders and receivers."""
    return _summary(
        transfers.groupBy("transfer_date", "transfer_type").agg(
            F.count("transfer_id").alias("daily_tx_count"),
            F.sum("amount").alias("daily_volume"),
            F.count("amount").alias("_amounts"),
            F.count_distinct("from_address").alias("unique_senders"),
            F.count_distinct("to_address").alias("unique_receivers"),
        )
    )


def daily_parties(transfers: DataFrame) -> DataFrame:
    """One row per (date, type, side, address) of a batch; the sending side carries counts and volume.

    Sorted by date, so a later batch that touches few days reads few row groups.
    """
    sides = F.array(
        F.struct(
            F.lit("from").alias("side"),
            F.col("from_address").alias("address"),
            F.col("transfer_id").isNotNull().cast("long").alias("_tx"),
            F.col("amount").alias("_amount"),
        ),
        F.struct(
            F.lit("to").alias("side"),
            F.col("to_address").alias("address"),
            F.lit(0).cast("long").alias("_tx"),
            F.lit(None).cast(_MONEY).alias("_amount"),
        ),
    )
    rows = transfers.select("transfer_date", "transfer_type", F.inline(sides))
    return (
        rows.groupBy("transfer_date", "transfer_type", "side", "address")
        .agg(F.sum("_tx").alias("tx_count"), F.sum("_amount").alias("volume"), F.count("_amount").alias("amounts"))
        .sortWithinPartitions("transfer_date")
    )


def summary_parts(parties: DataFrame, earlier: DataFrame) -> DataFrame:
    """What a batch adds to the daily summary, given the ``daily_parties`` of it and of all earlier batches.

    Counts and volumes add up as they are. An address is counted in the first batch that has it
    on that day, so distinct counts add up too. Only the days of the batch are looked up.
    """
    first, last = parties.agg(F.min("transfer_date"), F.max("transfer_date")).first()
    day = F.col("transfer_date")
    seen = earlier.where(day.isNull() | day.between(F.lit(first), F.lit(last))).alias("seen")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in ("transfer_date", "transfer_type", "side", "address")]
    fresh = parties.where(F.col("address").isNotNull()).alias("new").join(seen, same, "left_anti")
    none = F.lit(0).cast("long")
    keys = ("transfer_date", "transfer_type")
    totals = parties.groupBy(*keys).agg(
        F.sum("tx_count").alias("daily_tx_count"),
        F.sum("volume").alias("daily_volume"),
        F.sum("amounts").alias("_amounts"),
        F.max(none).alias("unique_senders"),
        F.max(none).alias("unique_receivers"),
    )
    distinct = fresh.groupBy(*keys).agg(
        F.max(none).alias("daily_tx_count"),
        F.max(F.lit(None).cast(_MONEY)).alias("daily_volume"),
        F.max(none).alias("_amounts"),
        F.count_if(F.col("side") == "from").alias("unique_senders"),
        F.count_if(F.col("side") == "to").alias("unique_receivers"),
    )
    return totals.unionByName(distinct)


def summary_of_parts(parts: DataFrame) -> DataFrame:
    """``daily_transfer_summary`` of all batches, from the parts each of them added."""
    sums = [F.sum(c).alias(c) for c in parts.columns if c not in ("transfer_date", "transfer_type")]
    return _summary(parts.groupBy("transfer_date", "transfer_type").agg(*sums))


def _typed(value: str, kind: str, zero) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("transfer_type") == kind, F.col(value))), zero)


def pivot_daily_types(summary: DataFrame) -> DataFrame:
    """Per date: totals, zero-filled per-type counts and volumes, summed per-type distinct counts."""
    zero_money = F.lit(0).cast(_MONEY)
    zero_count = F.lit(0).cast("long")
    return summary.groupBy("transfer_date").agg(
        F.sum("daily_tx_count").cast("long").alias("total_tx_count"),
        F.sum("daily_volume").cast(_MONEY).alias("total_volume"),
        _typed("daily_tx_count", "transfer", zero_count).cast("long").alias("regular_tx_count"),
        _typed("daily_tx_count", "mint", zero_count).cast("long").alias("mint_tx_count"),
        _typed("daily_tx_count", "burn", zero_count).cast("long").alias("burn_tx_count"),
        _typed("daily_volume", "transfer", zero_money).cast(_MONEY).alias("regular_volume"),
        _typed("daily_volume", "mint", zero_money).cast(_MONEY).alias("mint_volume"),
        _typed("daily_volume", "burn", zero_money).cast(_MONEY).alias("burn_volume"),
        F.sum("unique_senders").cast("long").alias("unique_senders"),
        F.sum("unique_receivers").cast("long").alias("unique_receivers"),
    )


def daily_transfer_metrics(summary: DataFrame, supply: DataFrame) -> DataFrame:
    """Daily activity mart: per-type split, mean size, same-day circulating supply and velocity.

    Supply joins on the exact date and is never carried forward, so days
    without a mint or burn have NULL supply and velocity. Both sides hold one
    row per day, so the join is small whatever the ledger size.
    """
    daily = pivot_daily_types(summary)
    supply_by_day = supply.select("transfer_date", "running_total_supply")
    joined = daily.join(supply_by_day, "transfer_date", "left")
    return joined.select(
        "transfer_date",
        "total_tx_count",
        "total_volume",
        "regular_tx_count",
        "mint_tx_count",
        "burn_tx_count",
        "regular_volume",
        "mint_volume",
        "burn_volume",
        "unique_senders",
        "unique_receivers",
        avg_transfer_size("total_volume", "total_tx_count").alias("avg_transfer_size"),
        F.col("running_total_supply").cast(_MONEY),
        velocity("total_volume", "running_total_supply").alias("velocity"),
    )


def trailing_activity(transfer_metrics: DataFrame, n: int = 7) -> DataFrame:
    """True means over the ``n`` latest activity days; zeros when there are none.

    Velocities carry 4 decimals, so they are summed exactly as decimals.
    """
    recent = last_rows(transfer_metrics, n)
    velocity = F.col("velocity").cast("decimal(20,4)")
    return recent.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_volume").alias("_vs"),
        F.count("total_volume").alias("_vc"),
        F.sum("total_tx_count").alias("_tc"),
        F.sum(velocity).alias("_ves"),
        F.count(velocity).alias("_vec"),
        F.sum("unique_senders").alias("_us"),
        F.sum("unique_receivers").alias("_ur"),
    ).select(
        *[
            F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(expr).alias(name)
            for name, expr in (
                ("avg_daily_volume", F.col("_vs").cast("double") / F.when(F.col("_vc") > 0, F.col("_vc"))),
                ("avg_daily_tx_count", F.col("_tc").cast("double") / F.col("_rows")),
                ("avg_velocity", F.col("_ves").cast("double") / F.when(F.col("_vec") > 0, F.col("_vec"))),
                ("avg_unique_senders", F.col("_us").cast("double") / F.col("_rows")),
                ("avg_unique_receivers", F.col("_ur").cast("double") / F.col("_rows")),
            )
        ]
    )


def approx_daily_active_addresses(transfers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per date: exact row count and HyperLogLog estimates of senders, receivers and active addresses.

    The active-address estimate unions the day's sender and receiver sketches
    instead of re-reading the rows.
    """
    return (
        transfers.groupBy("transfer_date")
        .agg(
            F.count(F.lit(1)).alias("transfer_count"),
            F.hll_sketch_agg("from_address", lg_config_k).alias("_s"),
            F.hll_sketch_agg("to_address", lg_config_k).alias("_r"),
        )
        .select(
            "transfer_date",
            F.col("transfer_count").cast("long"),
            F.hll_sketch_estimate("_s").cast("double").alias("est_senders"),
            F.hll_sketch_estimate("_r").cast("double").alias("est_receivers"),
            F.hll_sketch_estimate(F.hll_union("_s", "_r", True)).cast("double").alias("est_active"),
        )
    )


def hourly_transfer_activity(transfers: DataFrame) -> DataFrame:
    """Per UTC weekday (1 = Sunday .. 7 = Saturday) and hour: transfer count, volume and active days.

    The activity heatmap: one partially aggregated pass, at most 168 groups.
    """
    seconds = F.unix_seconds("block_timestamp")
    hour = (F.pmod(seconds, F.lit(86_400)) / 3600).cast("int")
    weekday = F.dayofweek(F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")))
    return (
        transfers.where(F.col("block_timestamp").isNotNull())
        .groupBy(weekday.alias("weekday"), hour.alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("transfer_count"),
            F.coalesce(F.sum("amount"), F.lit(0).cast(_MONEY)).cast(_MONEY).alias("total_volume"),
            F.count_distinct("transfer_date").cast("long").alias("active_days"),
        )
    )


def adjusted_volume(ledger: DataFrame) -> DataFrame:
    """Daily volume without tokens that only pass through a wallet within one transaction.

    Within a transaction, each address counts with what it receives minus what it sends;
    the positive ones add up to the transaction's net volume. ``ledger`` holds one row per
    transfer id.
    """
    zero = F.lit(0).cast(_MONEY)
    amount = F.coalesce(F.col("amount"), zero)
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), zero.alias("received"), amount.alias("sent")),
        F.struct(F.col("to_address").alias("address"), amount.alias("received"), zero.alias("sent")),
    )
    regular = ledger.where((F.col("transfer_type") == "transfer") & F.col("transfer_date").isNotNull())
    net = (
        regular.select("transfer_date", "tx_hash", F.inline(sides))
        .groupBy("transfer_date", "tx_hash", "address")
        .agg(F.sum("received").alias("received"), F.sum("sent").alias("sent"))
    )
    per_transaction = net.groupBy("transfer_date", "tx_hash").agg(
        F.sum("received").alias("gross"), F.sum(F.greatest(F.col("received") - F.col("sent"), zero)).alias("net")
    )
    return per_transaction.groupBy("transfer_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("gross").cast(_MONEY).alias("gross_volume"),
        F.sum("net").cast(_MONEY).alias("net_volume"),
    )
