"""Streams at their bounds: disorder, lateness, and jobs that run until stopped. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
import time

import pandas as pd

from eventide.operators.keyed import running_total_step
from eventide.sources.tables import stream_table
from eventide.streaming import alerts, books, countwindow, ingest, keyed, latest, wordcount
from eventide.streaming.control import EOI, StreamPaths, close_input


def feed(spark, folder, rows, schema, at):
    """One file of a feed; files are read in the order of ``at``."""
    staged = tempfile.mkdtemp(prefix="eventide-feed-") + "/rows"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(folder))
    part = next(s.getPath() for s in fs.listStatus(path(staged)) if s.getPath().getName().startswith("part-"))
    target = path(f"{folder}/{at:03d}.parquet")
    fs.setTimes(part, 1_600_000_000_000 + 1000 * at, -1)
    fs.rename(part, target)


def new_paths():
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    return StreamPaths(f"{root}/job"), f"{root}/feed"


def test_far_disorder_loses_no_record(spark):
    paths, folder = new_paths()
    schema = "key bigint, seq bigint, value bigint"
    feed(spark, folder, [(1, 1, 10), (1, 70_000, 1)], schema, 0)
    feed(spark, folder, [(1, 2, 20), (2, 1, 5), (2, 5, 7)], schema, 1)

    def run():
        countwindow.count_window_average_stream(spark, stream_table(spark, folder, "keyed_values", max_files_per_trigger=1), paths)

    run()
    feed(spark, folder, [(1, 70_001, 4)], schema, 2)  # the job is stopped here and goes on from its checkpoint
    run()
    close_input(spark, paths, "_marker_time")
    run()
    found = {(r["key"], r["window_no"]): r["avg"] for r in countwindow.read_output(spark, paths).collect()}
    assert found == {(1, 1): 15, (1, 2): 2, (2, 1): 6}


def test_ingestion_runs_until_stopped(spark):
    paths, folder = new_paths()
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"
    feed(spark, folder, [("input-topic", 0, 0, None, b"a,1", None, 0), ("input-topic", 0, 1, None, b"\xff\xfe", None, 0)], schema, 0)
    query = ingest.ingest_topic(spark, stream_table(spark, folder, "topic_messages"), paths, bounded=False, checkpoint_interval="1 second")
    try:
        query.processAllAvailable()
        feed(spark, folder, [("input-topic", 0, 2, None, b"b,2", None, 0)], schema, 1)
        until = time.monotonic() + 60
        while ingest.read_rows(spark, paths).count() < 2 and time.monotonic() < until:
            time.sleep(0.5)
        assert query.isActive
    finally:
        query.stop()
    assert {r["name"] for r in ingest.read_rows(spark, paths).collect()} == {"a", "b"}
    assert ingest.read_quarantine(spark, paths).count() == 1


def test_book_deliveries(spark):
    """Deliveries overtake each other, repeat and fail once; the first record to arrive inserts a book."""
    paths, folder = new_paths()
    schema = "delivery_no bigint, delivered_at timestamp, record_no bigint, id bigint, title string, authors string, year int"
    feed(spark, folder, [(1, None, 7, 3, "late number", None, 1), (1, None, 8, None, "no id", None, 1), (1, None, 9, 4, "x" * 101, None, 1)], schema, 0)
    feed(spark, folder, [(2, None, 2, 3, "early number", None, 1), (2, None, 3, 5, "five", None, 1), (2, None, 9, 4, "x" * 101, None, 1)], schema, 1)
    feed(spark, folder, [(3, None, 8, None, "no id", None, 1), (3, None, 10, 9, "nine", None, 1)], schema, 2)
    # Known numbers that come again with another id or a shorter title are no new records.
    feed(spark, folder, [(4, None, 10, None, "nine", None, 1), (4, None, 9, 4, "short", None, 1), (4, None, 11, -12, "own", None, 1)], schema, 3)
    for fail_at in (1, None):
        stream = stream_table(spark, folder, "book_deliveries", max_files_per_trigger=1)
        try:
            books.book_first_wins_stream(spark, stream, paths, fail_after_publish=lambda b, f=fail_at: b == f)
        except Exception as e:
            assert fail_at is not None and "failure drill" in str(e)
    found = books.read_catalogue(spark, paths)
    assert {r["record_no"]: r["title"] for r in found.collect()} == {7: "late number", 8: "no id", 3: "five", 10: "nine", 11: "own"}
    assert found.select("id").distinct().count() == 5
    rejects = spark.read.parquet(f"{paths.output}/quarantine/data/*")
    assert [r["record_no"] for r in rejects.collect()] == [9]


def test_input_closed_before_its_backlog_is_read(spark):
    """The job is stopped after one file and closed while two are still unread."""
    paths, folder = new_paths()
    schema = "key bigint, seq bigint, value bigint"
    init, step = running_total_step()

    def run():
        rows = stream_table(spark, folder, "keyed_values", max_files_per_trigger=1)
        keyed.keyed_process_stream(spark, rows, paths, ["key"], ["seq"], init, step, countwindow.RUNNING_SCHEMA)

    feed(spark, folder, [(1, 5, 1)], schema, 0)
    run()
    assert countwindow.read_running_output(spark, paths).count() == 0
    feed(spark, folder, [(1, 2, 10), (1, 5, 1)], schema, 1)
    feed(spark, folder, [(1, 1, 100), (2, 1, 7)], schema, 2)
    close_input(spark, paths, "_marker_time")
    run()
    run()
    assert sorted(map(tuple, countwindow.read_running_output(spark, paths).collect())) == [(1, 1, 1, 100), (1, 2, 2, 110), (1, 5, 3, 111), (2, 1, 1, 7)]


def wait_for(found, seconds=90):
    until = time.monotonic() + seconds
    while not found() and time.monotonic() < until:
        time.sleep(0.5)
    return found()


def test_latest_values_run_until_stopped(spark):
    paths, folder = new_paths()
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"
    early, late = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)

    def message(value, offset, at):
        return ("input-topic", 0, offset, None, value, at, 0)

    def table():
        return {r["name"]: r["value"] for r in latest.read_latest(spark, paths).collect()}

    feed(spark, folder, [message(b"a,1", 0, late), message(b"a,2", 1, late), message(b",3", 2, early), message(b"\xff", 3, early)], schema, 0)
    for values, want in (([b"a,9", b"b,4"], {"a": 2, "": 3, "b": 4}), ([b"b,5", b"b,x"], {"a": 2, "": 3, "b": 5})):
        query = latest.latest_values_stream(spark, stream_table(spark, folder, "topic_messages"), paths, trigger={"processingTime": "1 second"})
        try:
            query.processAllAvailable()
            # Later messages with an early time replace nothing that is newer.
            feed(spark, folder, [message(v, 10 * len(want) + i + want["b"], early) for i, v in enumerate(values)], schema, want["b"])
            assert wait_for(lambda w=want: table() == w)
            assert query.isActive
        finally:
            query.stop()
    assert ingest.read_quarantine(spark, paths).count() == 2


def test_live_word_count_writes_the_last_window_while_idle(spark):
    paths, folder = new_paths()
    schema = "line_id bigint, arrived_at timestamp, source string, line string"

    def counts():
        if not glob.glob(f"{paths.output}/*.parquet"):
            return {}
        rows = wordcount.read_output(spark, paths).groupBy("word").sum("count").collect()
        return {r[0]: r[1] for r in rows}

    feed(spark, folder, [(1, None, "s", "a b a"), (2, None, "s", None)], schema, 0)
    for at, want in ((1, {"a": 2, "b": 1}), (2, {"a": 3, "b": 1})):
        query = wordcount.live_word_count(spark, stream_table(spark, folder, "text_lines"), paths)
        try:
            assert wait_for(lambda w=want: counts() == w)
            assert query.isActive
        finally:
            query.stop()
        feed(spark, folder, [(at + 2, None, "s", "a")], schema, at)


class ShardState:
    """The state of one shard between two calls, as a stream keeps it."""

    exists, hasTimedOut, get = False, False, None

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, at):
        pass

    def update(self, value):
        self.exists, self.get = True, value


def test_alert_state_holds_a_busy_key_once():
    state, run = ShardState(), alerts._alert_fn(["userid"], 3_600_000_000, None, 2)
    for start in (0, 20):  # the last ten actions are delivered again
        pieces = [pd.DataFrame({"userid": ["a", None] * 5, "action_id": range(i, i + 10), "ts_us": range(i, i + 10), EOI: False}) for i in range(start, start + 30, 10)]
        assert not list(run((1,), iter(pieces), state))
    names, *packed = state.get
    assert names == ["a", None]
    assert [len(v) for v in packed] == [400, 400, 400, 50, 50]
