"""Splitting text into words on single spaces.

The rules are those of a Java ``String.split(" ")``: trailing empty pieces are
dropped and every other piece is kept, so runs of spaces give empty words and a
leading space gives a leading empty word. An empty text gives one empty word and
a text of only spaces gives none. Only U+0020 separates; tabs, carriage returns,
newlines and punctuation stay inside words. Nothing is case folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rtrim_spaces(text: Column) -> Column:
    return F.regexp_replace(text, " +\\z", "")


def words(text: Column | str) -> Column:
    """Array of words of ``text``; null text gives null (no words)."""
    t = F.col(text) if isinstance(text, str) else text
    trimmed = _rtrim_spaces(t)
    return (
        F.when(t.isNull(), F.lit(None))
        .when((F.length(trimmed) == 0) & (F.length(t) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
