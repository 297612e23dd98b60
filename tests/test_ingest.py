"""Ingestion of bus records: parsing, quarantine, redelivery and failure drills."""

from __future__ import annotations

import datetime as dt
import tempfile

from eventide.sources.tables import stream_table
from eventide.streaming import ingest
from eventide.streaming.control import StreamPaths
from tests.test_streams import _write_files

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _records(spark):
    # Made-up bus records: well-formed, malformed, another topic, and copies of
    # records delivered again in a later file.
    values = ["a,1", "b,-7,x", ",+5", "a", "a, 5", "c,2147483648", None, "d,4", "e,0"]
    rows = [("input-topic", i % 2, i, None, None if v is None else v.encode(), T0 + dt.timedelta(seconds=i), 0, i)
            for i, v in enumerate(values)]
    rows.append(("input-topic-audit", 0, 100, None, b"z,9", T0, 0, 20))
    rows += [r[:7] + (30 + n,) for n, r in enumerate(rows[:4])]
    schema = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, timestampType INT, pos BIGINT"
    return spark.createDataFrame(rows, schema)


WANT = {("input-topic", 0, 0, "a", 1), ("input-topic", 1, 1, "b", -7), ("input-topic", 0, 2, "", 5),
        ("input-topic", 1, 7, "d", 4), ("input-topic", 0, 8, "e", 0)}
BAD = {3, 4, 5, 6}


def _run(spark, feed, paths, **hooks):
    src = stream_table(spark, feed, "topic_messages", max_files_per_trigger=1)
    try:
        ingest.ingest_topic(spark, src, paths, **hooks)
    except Exception:
        return False
    return True


def test_ingest_exactly_once_with_failures(spark):
    feed = _write_files(spark, _records(spark), ["pos"], 4)
    for hooks, failures in (
        ({}, 0),
        ({"fail_after_publish": lambda b: b == 1}, 1),
        ({"fail_before_publish": lambda b: b == 2}, 1),
    ):
        paths = StreamPaths(tempfile.mkdtemp(prefix="ing-"))
        attempts, current = 0, hooks
        while not _run(spark, feed, paths, **current):
            # Restart from the same checkpoint without the drill.
            attempts, current = attempts + 1, {}
        assert attempts == failures
        got = ingest.read_rows(spark, paths).collect()
        assert sorted(tuple(r) for r in got) == sorted(WANT)
        bad = [r["offset"] for r in ingest.read_quarantine(spark, paths).collect()]
        assert sorted(bad) == sorted(BAD)


def test_append_mode_leaves_out_known_copies(spark):
    feed = _write_files(spark, _records(spark), ["pos"], 4)
    paths = StreamPaths(tempfile.mkdtemp(prefix="ing-"))
    ingest.ingest_topic(spark, stream_table(spark, feed, "topic_messages", max_files_per_trigger=1), paths, mode="append")
    assert sorted(tuple(r) for r in ingest.read_rows(spark, paths).collect()) == sorted(WANT)
