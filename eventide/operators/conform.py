"""Column contracts of a target table, checked before writing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Add ``accepted`` and ``reason``.

    A string longer than its limit (in Unicode code points, spaces counted,
    nothing trimmed) rejects the row with reason ``<column>_too_long``; several
    failures are listed comma-separated in the order of ``limits``. Null is allowed.
    """
    fails = [F.when(F.length(F.col(c)) > F.lit(n), F.lit(f"{c}_too_long")) for c, n in limits.items()]
    joined = F.concat_ws(",", *fails)
    return df.withColumn("reason", F.when(joined != F.lit(""), joined)).withColumn(
        "accepted", F.col("reason").isNull()
    )
