"""Exact de-duplication of documents that differ at most in white space.

Documents are grouped by a 128-bit hash of their text without white space, and
the texts inside a group are compared byte by byte, so a hash collision never
joins two different texts. The longest original text of a group stays; among
equally long ones, the smallest id.

The text is shuffled once, after each task has merged its own copies, so a text
that fills a third of the table arrives as one row per task. Everything after
that works on rows of a few numbers and digests.

Defined results for odd input: NULL text counts as empty, and all empty texts are
copies of each other; a NULL id is the smallest id; of rows that repeat an id
and its text one stays, different texts of one id stay or go together; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.selection import chosen_documents
from ledgerlens.llm.staging import staged
from ledgerlens.llm.text import SPACE, whole


def exact_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``content_hash`` maps the normalised text to the grouping hash.
    """
    bare = docs.select("doc_id", F.length(whole()).alias("length"), F.regexp_replace(whole(), f"{SPACE}+", "").alias("bare"))
    keyed = bare.withColumns({"hash": content_hash(F.col("bare")), "text_sha256": F.sha2("bare", 256)})

    # Grouping by the text itself, next to its hash, is the byte comparison.
    texts = keyed.groupBy("hash", "text_sha256", "bare").agg(
        F.count("*").alias("group_size"), F.min(F.struct(-F.col("length"), F.col("doc_id"))).alias("first")
    )
    groups = staged(texts.select("hash", "text_sha256", "group_size", F.col("first.doc_id").alias("keep_id")), "exact-groups")

    members = keyed.select("doc_id", "hash", "text_sha256")
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of copies, all columns as they were."""
    return chosen_documents(docs, exact_groups(docs), F.col("kept"))
