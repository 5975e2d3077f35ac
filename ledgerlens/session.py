"""Session-level helpers: where shared, fault-tolerant files go.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session and
never invented here: on a cluster it must be shared storage that outlives any
one executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running ledger jobs"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{shared_dir(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back.

    The written table replaces the plan, so Spark may drop the plan's shuffle files at once.
    """
    spark = frame.sparkSession
    path, before = run_dir(spark, name), spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(frame.schema).parquet(path)
