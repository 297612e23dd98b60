"""Collapsing delivered copies.

Stored feeds hold identical repeated rows; the columns that identify a record
(an id, or bus coordinates) say which rows are copies. ``dropDuplicates`` on
those columns is a hash aggregate with a map-side partial step, so copies are
removed before the shuffle as far as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each distinct value of ``keys``; rows sharing it are copies."""
    return df.dropDuplicates(list(keys))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project to ``cols`` and keep each distinct row once."""
    return df.select(*cols).dropDuplicates()
