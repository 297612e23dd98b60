"""Integer time columns for ordering, bucketing and range arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP or TIMESTAMP_NTZ column."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, `{name}`)")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.col(name).cast("long")
    raise TypeError(f"{name} is {dtype}, not a time column")


def interval_micros(duration: str | int) -> int:
    """``'1 hour'``, ``'5 seconds'`` or a number of microseconds, as microseconds."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
    }[unit]
    return int(float(amount) * scale)
