"""Publishing marts behind their data checks.

A new build is written beside the published table and checked there. Only if every declared
check passes does the table switch to it; else readers keep the earlier one. Each mart is
decided on its own, and a run that stops part-way leaves all published tables whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.quality import write_checked
from ledgerlens.plans.models import MARTS, LedgerModels
from ledgerlens.sources.tables import switch_table


def publish_checked_marts(spark: SparkSession, models: LedgerModels, folder: str, always: bool = False) -> DataFrame:
    """Build the five marts in the new folder ``folder`` and publish those that pass; ``always`` publishes all.

    Returns per mart: model, failed_checks, published, row_count (of the table that readers find now).
    """
    report = []
    for mart in MARTS:
        rows, failed = write_checked(mart, getattr(models, mart), f"{folder}/{mart}")
        published = always or failed == 0
        if published:
            switch_table(spark, mart, f"{folder}/{mart}")
        elif spark.catalog.tableExists(mart):
            rows = spark.table(mart).count()
        else:
            rows = 0
        report.append((mart, failed, published, rows))
    return spark.createDataFrame(report, "model string, failed_checks long, published boolean, row_count long")
