"""Composite alert keys: each field followed by a colon, null giving an empty part."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def composite_key(df: DataFrame, fields: Sequence[str] = ("userid", "ip", "action")) -> Column:
    """``f1:f2:...:`` from the named columns of ``df``, values as stored.

    A null keeps its slot as an empty part (so ``concat_ws``, which skips nulls,
    is not used). Naming a column that ``df`` lacks is an error. The label is for
    people; group and join on the columns themselves, since values holding colons
    can make two keys print alike.
    """
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"unknown key fields: {missing}; columns are {df.columns}")
    parts = []
    for f in fields:
        parts.append(F.coalesce(df[f].cast("string"), F.lit("")))
        parts.append(F.lit(":"))
    return F.concat(*parts)
