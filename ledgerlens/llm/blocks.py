"""Comparing a set of queries with all rows, in blocks of bounded size.

Rows are dealt into blocks and queries into groups; each pair of a block and a group is a
task of its own, which yields its best rows per query only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most queries that meet a block of rows at a time.
GROUP = 4096


def by_id(vectors: DataFrame, *others: str) -> DataFrame:
    """(vec_id, others, embedding as doubles) without vectors that are NULL or hold a NULL or non-finite component.

    Of rows that repeat an id the smallest stays; rows without an id go.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), *others, F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where("vec_id is not null").where(F.coalesce(finite, F.lit(False)))
    return usable.groupBy("vec_id").agg(F.min(F.struct(*others, "embedding")).alias("row")).select("vec_id", "row.*")


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def compare(queries: DataFrame, rows: DataFrame, n_queries: int, blocks: int, task: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``task(queries, rows)`` for each group of queries with each of the ``blocks`` blocks that ``rows.block`` names."""
    groups = max(-(-n_queries // GROUP), 1)

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", all_of(blocks))
    # Fresh aliases, as both sides may come from one table.
    held = rows.select(*(F.col(name).alias(name) for name in rows.columns)).withColumn("group", all_of(groups))
    meet = ["block", "group"]
    return asked.groupBy(*meet).cogroup(held.groupBy(*meet)).applyInPandas(task, schema)
