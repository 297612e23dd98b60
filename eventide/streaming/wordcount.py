"""The windowed word count as a restartable stream.

Lines stream in with their arrival time; words are counted per 5-second window
in append mode, so each window is written once, when the watermark (the latest
arrival time minus the allowed lateness) has passed its end. The file sink and
the checkpoint together make the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import words
from eventide.streaming.control import EOI, StreamPaths, run_job, with_end_marker


def windowed_word_count_stream(
    spark: SparkSession,
    lines: DataFrame,
    paths: StreamPaths,
    text_col: str = "line",
    time_col: str = "arrived_at",
    size: str = "5 seconds",
    allowed_lateness: str = "30 seconds",
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Count the words of the streaming DataFrame ``lines``; completed windows are appended to
    ``paths.output``. Without a ``trigger`` the available input is read and the job ends."""
    src = with_end_marker(spark, lines.select(time_col, text_col), paths, time_col)
    counted = (
        src.withWatermark(time_col, allowed_lateness)
        .select(time_col, F.explode(F.when(~F.col(EOI), words(F.col(text_col)))).alias("word"))
        .groupBy(F.window(time_col, size).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    )
    return run_job(_appending(counted, paths), trigger)


def _appending(counted: DataFrame, paths: StreamPaths):
    return (
        counted.writeStream.outputMode("append").format("parquet")
        .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
    )


def live_word_count(
    spark: SparkSession, lines: DataFrame, paths: StreamPaths, text_col: str = "line", size: str = "5 seconds",
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Count words per window of the clock time at which the job takes up their line, until stopped.

    A clock tick each second moves time on while no line arrives, so every window is written once,
    soon after its end."""
    taken = lines.select(F.current_timestamp().alias("at"), F.col(text_col).alias("line"))
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    ticks = ticks.select(F.col("timestamp").alias("at"), F.lit(None).cast("string").alias("line"))
    counted = (
        taken.unionByName(ticks).withWatermark("at", "0 seconds")
        .select("at", F.explode(words(F.col("line"))).alias("word"))
        .groupBy(F.window("at", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    )
    return run_job(_appending(counted, paths), trigger or {"processingTime": "1 second"})


def read_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(
        "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT"
    ).parquet(paths.output)
