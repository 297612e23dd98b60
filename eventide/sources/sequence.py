"""Number sequences: every long from ``start`` to ``end``, both included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sequence_source(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """Column ``value`` holding ``start`` .. ``end`` inclusive, generated in parallel."""
    return spark.range(start, end + 1, 1, num_partitions).withColumnRenamed("id", "value")
