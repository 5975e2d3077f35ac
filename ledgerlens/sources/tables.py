"""Table sinks: the decoded ledger files, named tables and published marts.

Every write replaces its target in full (``overwrite``), so a rerun after a
stop yields the same tables as one clean run. Tables are external: their files
live at an explicit location, so they survive a new session and never depend
on a machine-local warehouse folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlens.schemas import DECODED, DECODED_COLUMNS


def write_decoded(decoded: DataFrame, path: str) -> None:
    """Replace the decoded table at ``path``, partitioned by ``transfer_date``.

    The rows of a day are brought together first, whatever order they arrive in, so a day has few
    files; adaptive execution splits a day that is too large for one task.
    """
    decoded.select(*DECODED_COLUMNS).hint("rebalance", F.col("transfer_date")).write.mode("overwrite").partitionBy("transfer_date").parquet(path)


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """The decoded table in its declared column order; fails when the files are missing."""
    return spark.read.schema(DECODED).parquet(path).select(*DECODED_COLUMNS)


def read_stored(spark: SparkSession, schema: T.StructType | str, *paths: str) -> DataFrame:
    """Parquet files of a declared schema; no rows when nothing has been stored there yet."""
    try:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def save_table(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()) -> None:
    """Replace table ``name`` in full with ``df``, its files at ``location``."""
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def load_table(spark: SparkSession, source_path: str, name: str, location: str) -> DataFrame:
    """Reload a decoded Parquet output into table ``name`` in full.

    Reading the source first makes a missing input fail before anything is
    replaced. The table is dropped from the catalog and rewritten, never
    appended to, so loading twice gives the same count.
    """
    source = read_decoded(spark, source_path)
    save_table(source, name, location)
    return spark.table(name)


def verify_load(spark: SparkSession, name: str) -> DataFrame:
    """One row describing a loaded table: name, row count and column list."""
    table = spark.table(name)
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        F.col("row_count").cast("long"),
        F.array(*[F.lit(c) for c in table.columns]).alias("column_names"),
    )


def publish(df: DataFrame, name: str, kind: str = "view", location: str | None = None) -> DataFrame:
    """Publish a model as a temporary view or as a fully rebuilt table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        if location is None:
            raise ValueError("a published table needs a location")
        save_table(df, name, location)
    else:
        raise ValueError(f"unknown materialization {kind!r}")
    return df.sparkSession.table(name)


def switch_table(spark: SparkSession, name: str, location: str) -> None:
    """Let table ``name`` read the complete files at ``location``, in one change of the catalog.

    Queries that began before go on with the earlier files, which stay where they are.
    """
    if spark.catalog.tableExists(name):
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", {"name": name, "location": location})
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")


def read_mart(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a published model, whole or projected to ``columns``."""
    try:
        table = spark.table(name)
    except AnalysisException as err:
        raise LookupError(f"model {name!r} is not published") from err
    return table.select(*columns) if columns else table
