"""Keeping the documents that a de-duplication chose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged


def chosen_documents(docs: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """The rows of ``docs`` whose id has a ``chosen`` row in ``groups``, all columns as they were.

    Rows that repeat both an id and its text stay once; different texts of one id stay or go
    together. Only ids with several rows have their texts compared, so where ids are unique the
    documents are joined with a list of ids and nothing else.
    """
    counted = groups.groupBy(F.col("doc_id").alias("chosen_id")).agg(F.bool_or(chosen).alias("chosen"), (F.count("*") > 1).alias("repeated"))
    ids = staged(counted.where("chosen").select("chosen_id", "repeated"), "chosen-ids")
    # A table of its own, so that Spark knows how small it is before it plans the join.
    repeated = staged(ids.where("repeated"), "repeated-ids")

    def rows_of(some: DataFrame) -> DataFrame:
        return docs.join(some, docs["doc_id"].eqNullSafe(some["chosen_id"]), "left_semi")

    return rows_of(ids.where(~F.col("repeated"))).union(rows_of(repeated).dropDuplicates(["doc_id", "text"]))
