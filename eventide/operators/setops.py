"""Filters, routing and bag unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_like_union(df: DataFrame, column: str, pattern: str, other: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` matches SQL ``LIKE pattern`` (case-sensitive,
    null never matches), bag-unioned with ``other`` (default: ``df`` itself).

    A prefix pattern reaches a Parquet scan as a pushed ``StringStartsWith``.
    """
    right = df if other is None else other
    return df.where(F.col(column).like(pattern)).unionByName(right)


def repeat_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """The same rows as ``filter_like_union(df, column, pattern)`` in one pass: a matching row
    comes twice. For a ``df`` that is costly to compute, which the union would do twice."""
    times = F.when(F.col(column).like(pattern), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    return df.select("*", F.explode(times).alias("_times")).drop("_times")


def split_by(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Two branches: rows where ``predicate`` is true, and all others (null included)."""
    p = F.coalesce(predicate, F.lit(False))
    return df.where(p), df.where(~p)


def route(df: DataFrame, predicate: Column, true_label: str, false_label: str, out: str = "branch") -> DataFrame:
    """Tag every row with the branch it takes; each row lands in exactly one."""
    p = F.coalesce(predicate, F.lit(False))
    return df.withColumn(out, F.when(p, F.lit(true_label)).otherwise(F.lit(false_label)))
