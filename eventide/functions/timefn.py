"""Event-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds (UTC) to a TIMESTAMP."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(c)
