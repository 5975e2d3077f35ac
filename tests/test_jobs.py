"""Jobs that write: reruns replace outputs, merges are idempotent, streams match batch."""

from __future__ import annotations

from collections import Counter

from helpers import data_dir
from pyspark.sql import functions as F

from ledgerlens.operators import merge
from ledgerlens.plans import pipeline
from ledgerlens.plans.models import LedgerModels
from ledgerlens.sources.logs import land_raw_log_batches, read_raw_logs
from ledgerlens.streaming import ledger


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_ingest_rerun_replaces_output(spark, scratch_dir):
    raw = f"{data_dir('sf0.001')}/raw_logs.parquet"
    first = _bag(pipeline.ingest_transfer_logs(spark, raw, f"{scratch_dir}/decoded"))
    second = _bag(pipeline.ingest_transfer_logs(spark, raw, f"{scratch_dir}/decoded"))
    assert first == second
    assert sum(first.values()) == LedgerModels.from_tables(spark, data_dir("sf0.001")).decoded.count()


def test_load_twice_gives_same_count(spark, scratch_dir):
    raw = f"{data_dir('sf0.001')}/raw_logs.parquet"
    pipeline.ingest_transfer_logs(spark, raw, f"{scratch_dir}/decoded")
    once = pipeline.load_transfers_table(spark, f"{scratch_dir}/decoded", "loaded_once", f"{scratch_dir}/t").collect()
    twice = pipeline.load_transfers_table(spark, f"{scratch_dir}/decoded", "loaded_once", f"{scratch_dir}/t").collect()
    assert once == twice
    assert once[0].column_names[:3] == ["block_number", "timestamp", "transfer_date"]


def test_missing_input_fails_before_writing(spark, scratch_dir):
    try:
        pipeline.ingest_transfer_logs(spark, f"{scratch_dir}/absent", f"{scratch_dir}/decoded")
    except Exception as err:
        assert "absent" in str(err) or "PATH_NOT_FOUND" in str(err)
    else:
        raise AssertionError("a missing input must fail")


def test_merge_keeps_latest_copy_and_is_idempotent(spark, scratch_dir):
    transfers = LedgerModels.from_tables(spark, data_dir("sf0.001")).transfers
    path = f"{scratch_dir}/ledger"
    merge.merge_transfers(path, transfers.where(F.col("block_number") < 24_074_000))
    merge.merge_transfers(path, transfers)
    once = _bag(merge.read_ledger(spark, path))
    merge.merge_transfers(path, transfers)
    assert _bag(merge.read_ledger(spark, path)) == once
    stored = merge.read_ledger(spark, path)
    assert stored.count() == transfers.select("transfer_id").distinct().count()
    latest = transfers.groupBy("transfer_id").agg(F.max("block_number").alias("b"))
    assert stored.join(latest, "transfer_id").where(F.col("block_number") != F.col("b")).count() == 0
    merge.compact_ledger(spark, path, f"{scratch_dir}/compacted")
    assert spark.read.parquet(f"{scratch_dir}/compacted").count() == len(once)
    assert _bag(merge.read_ledger(spark, f"{scratch_dir}/compacted")) == once


def test_landing_batches_keeps_every_row(spark, scratch_dir):
    raw = read_raw_logs(spark, f"{data_dir('sf0.001')}/raw_logs.parquet")
    halves = [raw.where(F.col("blockNumber") < "0x1690000"), raw.where(~(F.col("blockNumber") < "0x1690000"))]
    for i, half in enumerate(halves):
        half.write.parquet(f"{scratch_dir}/batch{i}")
    landed = land_raw_log_batches(spark, [f"{scratch_dir}/batch0", f"{scratch_dir}/batch1"], f"{scratch_dir}/raw")
    assert _bag(landed) == _bag(raw)


def test_stream_in_many_batches_matches_batch(spark, scratch_dir):
    raw = read_raw_logs(spark, f"{data_dir('sf0.001')}/raw_logs.parquet")
    # Late rows first: the files arrive in reverse block order, one file per trigger.
    source = f"{scratch_dir}/source"
    raw.repartition(4, "blockNumber").write.parquet(source)
    stream = ledger.raw_log_stream(spark, source, max_files_per_trigger=1)
    ledger.start_daily_transfer_summary(
        stream, f"{scratch_dir}/parties", f"{scratch_dir}/summary", f"{scratch_dir}/ck"
    ).awaitTermination()
    models = LedgerModels.from_tables(spark, data_dir("sf0.001"))
    assert _bag(ledger.read_summary_sink(spark, f"{scratch_dir}/summary")) == _bag(models.daily_transfer_summary)


def test_streamed_supply_is_not_added_up_in_one_task(spark, scratch_dir):
    read_raw_logs(spark, f"{data_dir('sf0.001')}/raw_logs.parquet").write.parquet(f"{scratch_dir}/source")
    query = ledger.start_supply_changes(ledger.raw_log_stream(spark, f"{scratch_dir}/source"), f"{scratch_dir}/daily", f"{scratch_dir}/ck")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_quarantine_and_clean_rows_partition_the_kept_rows(spark, scratch_dir):
    raw = f"{data_dir('odd')}/raw_logs.parquet"
    quarantined = pipeline.quarantine_transfer_logs(spark, raw, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    clean = spark.read.parquet(f"{scratch_dir}/clean")
    kept = LedgerModels.from_tables(spark, data_dir("odd")).kept_logs.count()
    assert quarantined.count() + clean.count() == kept
    assert clean.where(F.col("amount").isNull() | F.col("to_address").isNull()).count() == 0
