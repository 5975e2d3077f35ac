"""Structured Streaming versions of the ledger jobs.

Logs arrive as Parquet files in a folder. Every stream declares its schema,
keeps a checkpoint, and writes through a sink that is exactly-once on
restart:

* ``start_stage_transfers`` and ``start_large_transactions`` are stateless
  and append to a file sink, whose commit log makes a restarted query skip
  files it already wrote.
* ``start_daily_transfer_summary`` stores, per micro-batch, who sent and
  received on each day and what the batch adds to the daily summary. Distinct
  counts stay exact and late rows of any age are counted; transfers are never
  read again. Replays overwrite the batch's own folders.
* ``start_unique_transfers`` does the same with one row per transfer id: the ids seen so far are
  kept in the state store on disk and survive a restart. They never expire, because a log can
  be delivered again however late.
* ``start_supply_changes`` keeps one state row per day in the state store
  (bounded by the calendar) and rewrites the small daily table each batch;
  the running supply is a window over those day rows when read.
* ``start_wallet_balances`` keeps one state row per wallet in the state
  store and appends each batch's changed wallets to a changelog; readers take
  each wallet's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.config import DEFAULT, TokenConfig
from ledgerlens.operators import activity, compliance, decode, staging
from ledgerlens.operators.supply import running_supply
from ledgerlens.schemas import RAW_LOGS, TRANSFER_COLUMNS, TRANSFERS
from ledgerlens.sources.tables import read_stored

_MONEY = "decimal(38,6)"


def _zero():
    return F.lit(0).cast(_MONEY)


def raw_log_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw logs arriving as Parquet files in ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(RAW_LOGS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def staged_stream(raw: DataFrame, config: TokenConfig = DEFAULT) -> DataFrame:
    """Filter, decode and stage a raw log stream; stateless, row for row."""
    return staging.stage_transfers(decode.decode_logs(decode.filter_logs(raw, config), config))


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def start_stage_transfers(
    raw: DataFrame, sink_path: str, checkpoint: str, config: TokenConfig = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Append staged transfers to a date-partitioned Parquet ledger."""
    writer = (
        staged_stream(raw, config)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("transfer_date")
        .outputMode("append")
    )
    return _trigger(writer, once).start()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_unique_transfers(
    raw: DataFrame, sink_path: str, checkpoint: str, config: TokenConfig = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Append each transfer once, whichever of its copies comes first; rows without an id are left out.

    A batch is compared with the ids in the state store, so it costs what it brings and not
    what the ledger holds.
    """
    spark = raw.sparkSession
    unique = staged_stream(raw, config).where(F.col("transfer_id").isNotNull()).dropDuplicates(["transfer_id"])
    writer = unique.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint).outputMode("append")
    before = spark.conf.get(STATE_STORE)
    # A query keeps the settings it started with.
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return _trigger(writer, once).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_staged_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The appended ledger in its twelve columns (only committed files are read)."""
    return spark.read.schema(TRANSFERS).parquet(sink_path).select(*TRANSFER_COLUMNS)


LARGE_SCHEMA = T.StructType(
    [f for f in TRANSFERS.fields if f.name not in ("is_mint", "is_burn")]
    + [T.StructField(n, T.StringType()) for n in ("from_label", "to_label", "size_tier")]
)


def start_large_transactions(
    raw: DataFrame,
    labels: DataFrame,
    sink_path: str,
    checkpoint: str,
    config: TokenConfig = DEFAULT,
    once: bool = True,
) -> StreamingQuery:
    """Emit each large transfer, labelled and tiered, as its log arrives (stream-static joins)."""
    alerts = compliance.large_transactions(staged_stream(raw, config), labels, config)
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, once).start()


def read_large_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema(LARGE_SCHEMA).parquet(sink_path).select(*[f.name for f in LARGE_SCHEMA.fields])


def _write_one_file(df: DataFrame, path: str) -> None:
    """Replace the small table at ``path``. Only its rows meet in one task; the work that makes them stays spread."""
    df.repartition(1).write.mode("overwrite").parquet(path)


def _dynamic_overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def start_daily_transfer_summary(
    raw: DataFrame, parties_path: str, summary_path: str, checkpoint: str, config: TokenConfig = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Keep the daily per-type summary current, late rows included, with exact distinct counts."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parties = activity.daily_parties(batch)
        parties.write.mode("overwrite").parquet(f"{parties_path}/batch_id={batch_id}")
        stored = read_stored(spark, T.StructType([*parties.schema, T.StructField("batch_id", T.LongType())]), parties_path)
        new = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
        parts = activity.summary_parts(new, stored.where(F.col("batch_id") < batch_id))
        _write_one_file(parts, f"{summary_path}/batch_id={batch_id}")

    writer = staged_stream(raw, config).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return _trigger(writer, once).start()


SUMMARY_PARTS = (
    "transfer_date date, transfer_type string, daily_tx_count long, daily_volume decimal(38,6), "
    "_amounts long, unique_senders long, unique_receivers long"
)


def read_summary_sink(spark: SparkSession, summary_path: str) -> DataFrame:
    """The summary of all batches so far; each has left a few rows per day it touched."""
    return activity.summary_of_parts(read_stored(spark, SUMMARY_PARTS, summary_path))


DAILY_SUPPLY_SCHEMA = T.StructType(
    [
        T.StructField("transfer_date", T.DateType()),
        T.StructField("daily_minted_amount", T.DecimalType(38, 6)),
        T.StructField("daily_burned_amount", T.DecimalType(38, 6)),
    ]
)


def start_supply_changes(
    raw: DataFrame, daily_path: str, checkpoint: str, config: TokenConfig = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Daily minted and burned totals in the state store; the small day table is rewritten each batch."""
    events = staging.supply_events(staged_stream(raw, config))
    daily = events.groupBy("transfer_date").agg(
        F.coalesce(F.sum(F.when(F.col("is_mint"), F.col("amount"))), _zero()).cast(_MONEY).alias("daily_minted_amount"),
        F.coalesce(F.sum(F.when(F.col("is_burn"), F.col("amount"))), _zero()).cast(_MONEY).alias("daily_burned_amount"),
    )

    def write(batch: DataFrame, _: int) -> None:
        _write_one_file(batch, daily_path)

    writer = daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, once).start()


def read_supply_changes(spark: SparkSession, daily_path: str, initial: DataFrame) -> DataFrame:
    """Supply changes from the streamed day table: net change and running supply."""
    daily = spark.read.schema(DAILY_SUPPLY_SCHEMA).parquet(daily_path).select(
        "transfer_date",
        "daily_minted_amount",
        "daily_burned_amount",
        (F.col("daily_minted_amount") - F.col("daily_burned_amount")).cast(_MONEY).alias("daily_net_change"),
    )
    return running_supply(daily, initial)


WALLET_STATE_SCHEMA = T.StructType(
    [
        T.StructField("wallet_address", T.StringType()),
        T.StructField("tx_sent_count", T.LongType()),
        T.StructField("tx_received_count", T.LongType()),
        T.StructField("net_flow", T.DecimalType(38, 6)),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_wallet_balances(
    raw: DataFrame, changelog_path: str, checkpoint: str, config: TokenConfig = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Per-wallet counts and net flow in the state store; changed wallets are appended each batch."""
    transfers = staged_stream(raw, config)
    amount = F.col("amount")
    sides = F.array(
        F.struct(
            F.col("from_address").alias("wallet_address"),
            F.lit(1).alias("sent"),
            F.lit(0).alias("received"),
            F.coalesce(-amount, _zero()).cast(_MONEY).alias("flow"),
        ),
        F.struct(
            F.col("to_address").alias("wallet_address"),
            F.lit(0).alias("sent"),
            F.lit(1).alias("received"),
            F.coalesce(amount, _zero()).cast(_MONEY).alias("flow"),
        ),
    )
    rows = transfers.select(F.inline(sides)).where(F.col("wallet_address").isNotNull())
    state = rows.groupBy("wallet_address").agg(
        F.sum("sent").cast("long").alias("tx_sent_count"),
        F.sum("received").cast("long").alias("tx_received_count"),
        F.sum("flow").cast(_MONEY).alias("net_flow"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        _dynamic_overwrite(changed, changelog_path, "batch_id")

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(writer, once).start()


def read_wallet_balances(spark: SparkSession, changelog_path: str, opening_rows: DataFrame) -> DataFrame:
    """Each wallet's latest streamed state joined with its opening balance.

    Wallets known only from the opening rows appear with zero counts.
    """
    log = spark.read.schema(WALLET_STATE_SCHEMA).parquet(changelog_path)
    newest = Window.partitionBy("wallet_address").orderBy(F.col("batch_id").desc())
    latest = log.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", "batch_id")
    opening = (
        opening_rows.where(F.col("wallet_address").isNotNull())
        .groupBy("wallet_address")
        .agg(F.coalesce(F.sum("starting_balance"), _zero()).cast(_MONEY).alias("starting_balance"))
    )
    joined = latest.join(opening, "wallet_address", "full")
    starting = F.coalesce(F.col("starting_balance"), _zero()).cast(_MONEY)
    return joined.select(
        "wallet_address",
        starting.alias("starting_balance"),
        F.coalesce("tx_sent_count", F.lit(0)).cast("long").alias("tx_sent_count"),
        F.coalesce("tx_received_count", F.lit(0)).cast("long").alias("tx_received_count"),
        (starting + F.coalesce(F.col("net_flow"), _zero())).cast(_MONEY).alias("current_balance"),
    )
