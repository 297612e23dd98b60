"""The count-window average and running totals on a stream of keyed values.

Both need a key's records in ``seq`` order and run once the input is closed (see
``eventide.streaming.keyed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.values import average_windows, totals_so_far
from eventide.sinks.targets import TableTarget
from eventide.streaming.control import StreamPaths
from eventide.streaming.keyed import ordered_records_stream

OUT_SCHEMA = "key LONG, window_no LONG, avg LONG"
RUNNING_SCHEMA = "key LONG, seq LONG, running_count LONG, running_sum LONG"


def count_window_average_stream(
    spark: SparkSession, values: DataFrame, paths: StreamPaths, size: int = 2, trigger: dict | None = None
) -> StreamingQuery | None:
    """Average of every ``size`` records of a key in the streaming ``values`` (key, seq, value)."""
    return ordered_records_stream(spark, values, paths, lambda rows: average_windows(rows, size), OUT_SCHEMA, trigger)


def read_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return TableTarget(spark, paths.output, OUT_SCHEMA).read()


def running_total_stream(
    spark: SparkSession, values: DataFrame, paths: StreamPaths, trigger: dict | None = None
) -> StreamingQuery | None:
    """Running count and sum per key, in ``seq`` order: one row per record, null values skipped."""
    return ordered_records_stream(spark, values, paths, totals_so_far, RUNNING_SCHEMA, trigger)


def read_running_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return TableTarget(spark, paths.output, RUNNING_SCHEMA).read()
