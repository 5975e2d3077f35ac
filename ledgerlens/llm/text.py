"""Column expressions over document text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str = "text") -> Column:
    """How many runs of non-space characters the text has; 0 for NULL."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")
