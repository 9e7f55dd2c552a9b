"""Column expressions over whole texts, shared by the corpus operators.

A word is a run of characters other than the space and the control characters
tab to carriage return.  All expressions treat a NULL text as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a blank or NULL text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_of(text: Column, pattern: str) -> Column:
    """How often the regular expression ``pattern`` matches in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")
