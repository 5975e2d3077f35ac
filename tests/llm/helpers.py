"""Small document tables that the tests build."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source) as a documents table."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}
