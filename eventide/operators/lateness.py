"""Event time against a watermark, on a bounded input.

The watermark an event sees is the largest event time among events that arrived
before it, minus the allowed delay; an event strictly below it is late. That is
a running maximum over the whole input in arrival order. Arrival time is cut
into chunks: each chunk computes its own running maximum in parallel, and a
table with one row per chunk (its size set by the time span, not by the data
volume) gives each chunk the maximum of all earlier chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def late_flags(
    df: DataFrame,
    arrival_order: Sequence[str],
    event_time: Column,
    chunk: Column,
    delay: int = 0,
    out: str = "late",
) -> DataFrame:
    """Add ``out``: whether ``event_time`` is strictly below the watermark seen on
    arrival. ``arrival_order`` must be a total order and ``chunk`` must not
    decrease along it. The first arrival is never late."""
    staged = df.withColumn("_ch", chunk).withColumn("_et", event_time)
    earlier = Window.partitionBy("_ch").orderBy(*arrival_order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_m_in", F.max("_et").over(earlier))
    per_chunk = local.groupBy("_ch").agg(F.max("_et").alias("_m"))
    before = Window.orderBy("_ch").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select("_ch", F.max("_m").over(before).alias("_m_before"))
    joined = local.join(prefix, on="_ch", how="inner")
    seen = F.greatest(F.col("_m_in"), F.col("_m_before"))
    late = F.coalesce(F.col("_et") < seen - F.lit(delay), F.lit(False))
    return joined.withColumn(out, late).drop("_ch", "_et", "_m_in", "_m_before")
