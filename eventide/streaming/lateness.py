"""Per-account event counts per minute of event time, with a zero-delay watermark.

Events behind the watermark (the largest event time seen so far) are dropped
and counted; each window is appended once, when the watermark passes its end.
Copies of an event share its id and are removed within the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.control import EOI, RunningJob, StreamPaths, keeping, run_event_time_job, with_end_marker

OUT = "account_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, events BIGINT"


def late_event_drop_stream(
    spark: SparkSession,
    events: DataFrame,
    paths: StreamPaths,
    size: str = "1 minute",
    delay: str = "0 seconds",
    trigger: dict | None = None,
) -> dict | RunningJob:
    base = events.select("event_id", "account_id", F.timestamp_millis("event_ms").alias("event_time"))
    src = with_end_marker(spark, base, paths, "event_time").withWatermark("event_time", keeping(delay))
    once = src.dropDuplicatesWithinWatermark(["event_id", EOI])
    counted = (
        once.where(~F.col(EOI))
        .groupBy("account_id", F.window("event_time", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("account_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    )
    writer = (
        counted.writeStream.outputMode("append").format("parquet")
        .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
    )
    return run_event_time_job(spark, writer, paths, trigger)


def read_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(OUT).parquet(paths.output)
