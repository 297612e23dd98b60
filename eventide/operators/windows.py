"""Tumbling windows.

``groupBy(window(...), keys)`` aggregates partially before the shuffle, so a hot
key or a hot word costs one partial row per task and window, not a row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling(
    df: DataFrame,
    time_col: str | Column,
    size: str,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate per key per window ``[start, start + size)`` aligned to the epoch.

    Returns ``window_start``, ``window_end``, the keys and the aggregates.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    grouped = df.groupBy(F.window(t, size).alias("_w"), *keys).agg(*aggs)
    return grouped.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *[c for c in grouped.columns if c != "_w"],
    )
