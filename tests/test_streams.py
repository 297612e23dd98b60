"""Streaming jobs equal their batch forms, whatever the micro-batch split and
across a stop and restart from the checkpoint. Inputs are small tables the tests
write as files."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from eventide.plans.text import count_words_per_window
from eventide.sources.tables import stream_table
from eventide.streaming import alerts, countwindow, wordcount
from eventide.streaming.control import StreamPaths, close_input
from eventide.operators.trailing import trailing_count
from tests.compare import assert_same, rows_of_spark

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, tzinfo=UTC)


def _write_files(spark, df, order, n):
    folder = tempfile.mkdtemp(prefix="feed-")
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    staged = folder + "/_staged"
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(staged)
    parts = sorted(s.getPath().getName() for s in fs.listStatus(Path(staged)) if s.getPath().getName().startswith("part-"))
    for i, p in enumerate(parts):
        dest = Path(f"{folder}/{i:04d}.parquet")
        fs.rename(Path(f"{staged}/{p}"), dest)
        fs.setTimes(dest, 1_600_000_000_000 + i * 1000, -1)
    fs.delete(Path(staged), True)
    return folder


def _lines(spark):
    # Made-up text lines; line 4 arrives 20 s earlier than line 3 (clock skew).
    rows = [(1, 0.5, "a b a"), (2, 3.0, "b  c "), (3, 40.0, "  "), (4, 20.0, "a"), (5, 41.0, ""), (6, 61.0, "c a")]
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=s), "src", line) for i, s, line in rows],
        "line_id BIGINT, arrived_at TIMESTAMP, source STRING, line STRING",
    )


def test_word_count_stream_any_split_and_restart(spark):
    lines = _lines(spark)
    want = rows_of_spark(count_words_per_window(lines, "line", "arrived_at"))
    feed = _write_files(spark, lines, ["line_id"], 3)
    for per_trigger in (1, 3):
        paths = StreamPaths(tempfile.mkdtemp(prefix="wc-"))
        src = lambda: stream_table(spark, feed, "text_lines", max_files_per_trigger=per_trigger)
        wordcount.windowed_word_count_stream(spark, src(), paths)
        wordcount.windowed_word_count_stream(spark, src(), paths)  # restart, nothing new
        close_input(spark, paths, "arrived_at")
        wordcount.windowed_word_count_stream(spark, src(), paths)
        assert_same(rows_of_spark(wordcount.read_output(spark, paths)), want)


def test_count_window_stream_out_of_order(spark):
    # Key 1 arrives out of seq order and with a repeated row; key 2 has a gap.
    rows = [(1, 2, 5), (1, 1, 3), (2, 10, 7), (1, 4, 4), (1, 3, 7), (1, 3, 7), (2, 30, -8), (1, 5, 2), (2, 20, None)]
    df = spark.createDataFrame([r + (i,) for i, r in enumerate(rows)], "key BIGINT, seq BIGINT, value BIGINT, pos BIGINT")
    feed = _write_files(spark, df, ["pos"], 3)
    paths = StreamPaths(tempfile.mkdtemp(prefix="cw-"))
    for close in (False, True):
        if close:
            close_input(spark, paths, "_marker_time")
        countwindow.count_window_average_stream(
            spark, stream_table(spark, feed, schema="key BIGINT, seq BIGINT, value BIGINT", max_files_per_trigger=1), paths
        )
    got = sorted(tuple(r) for r in countwindow.read_output(spark, paths).collect())
    assert got == [(1, 1, 4), (1, 2, 5), (2, 1, 0)]


def _actions(spark):
    minutes = [0, 30, 60, 61, 61, 200]
    rows = [(i, "u", None, "click", T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + (5 if i == 1 else 0))) for i, m in enumerate(minutes)]
    rows.append(rows[2])  # a repeated delivery
    return spark.createDataFrame(rows, "action_id BIGINT, userid STRING, ip STRING, action STRING, ts TIMESTAMP, received_at TIMESTAMP").withColumn("phone", F.lit(None).cast("string"))


def test_alert_stream_equals_batch(spark):
    df = _actions(spark)
    counted = trailing_count(df.select("action_id", "userid", "ip", "action", "ts"), ["userid", "ip", "action"], "ts", ["action_id"])
    want = {(r["action_id"], r["n"]) for r in counted.where("n >= 2").collect()}
    feed = _write_files(spark, df, ["received_at", "action_id"], 4)
    for bucket in (None, "20 minutes"):
        paths = StreamPaths(tempfile.mkdtemp(prefix="al-"))
        src = lambda: stream_table(spark, feed, "user_actions", max_files_per_trigger=1)
        alerts.action_alert_stream(spark, src(), paths, threshold=2, bucket=bucket)
        close_input(spark, paths, "ts")
        alerts.action_alert_stream(spark, src(), paths, threshold=2, bucket=bucket)
        got = {(r["action_id"], r["count"]) for r in alerts.read_output(spark, paths).collect()}
        assert got == want

