"""Counting rules and many-stage patterns on streams equal their batch forms, for any split of the
input and any stops, and count what comes too late."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.staged import Stage, StagedPattern
from eventide.plans.actions import fired_rate_rules
from eventide.plans.inputs import trade_order
from eventide.plans.trades import STAGED_PATTERNS, match_staged
from eventide.sources.tables import stream_table
from eventide.streaming import rates, staged
from eventide.streaming.control import StreamPaths, close_input
from eventide.streaming.settled import MARKER_TIME, dropped_rows
from tests.compare import assert_same, rows_of_spark
from tests.test_streams import _write_files

HOUR = 3600


@pytest.mark.parametrize("files", [1, 5])
def test_rate_rules(spark, files):
    rng = random.Random(3)
    # Made-up actions over two days, up to two hours late; one user has a third of them.
    rows = [(i, rng.choice(["a", "a", None, "b", ""]), rng.choice(["view", "purchase"]), i * 300 - rng.randrange(2 * HOUR)) for i in range(600)]
    df = spark.createDataFrame(rows + rows[40:60], "action_id BIGINT, userid STRING, action STRING, s BIGINT")
    df = df.select("action_id", "userid", F.lit(None).cast("string").alias("ip"), F.lit("1").alias("phone"), "action",
                   F.timestamp_seconds("s").alias("ts"), F.timestamp_seconds(F.col("action_id")).alias("received_at"))
    rules = [
        {"rule_id": "busy", "expr": "key_count(1, 'hour', 'userid,ip') >= 6"},
        {"rule_id": "mixed", "expr": "action = 'purchase' AND key_count(10, 'hour', 'userid') > 20 * key_count(5, 'minute', 'action')"},
    ]
    want = rows_of_spark(fired_rate_rules(df, rules))
    assert {r[1] for r in want} == {"busy", "mixed"}
    feed, paths = _write_files(spark, df, ["action_id"], files), StreamPaths(tempfile.mkdtemp(prefix="rates-"))
    source = lambda: stream_table(spark, feed, "user_actions", max_files_per_trigger=1)
    rates.rate_rule_stream(spark, source(), paths, rules, "2 hours")
    early = rows_of_spark(rates.read_alerts(spark, paths))
    assert early and not early - want
    close_input(spark, paths, MARKER_TIME)
    for _ in range(2):
        rates.rate_rule_stream(spark, source(), paths, rules, "2 hours")
        assert_same(rows_of_spark(rates.read_alerts(spark, paths)), want)
    assert dropped_rows(spark, paths) == 0


def test_staged_patterns_and_late_events(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 1, 2, 3]), rng.choice(["buy", "buy", "sell", None]), rng.choice([None, *range(9)]), (i * 8 - rng.randrange(60)) * 1000) for i in range(1500)]
    schema = "event_id BIGINT, account_id BIGINT, event_type STRING, value INT, event_ms BIGINT"
    late = [(9000, 1, "buy", 1, 0), (9001, 1, "sell", 1, 1)]
    df = spark.createDataFrame(rows + rows[:20], schema)
    want = rows_of_spark(match_staged(df, trade_order(), STAGED_PATTERNS, "account_id BIGINT"))
    assert {r[0] for r in want} == {"churn", "ladder"}
    arrived = df.union(spark.createDataFrame(late, schema)).withColumn("ingest_ts", F.timestamp_seconds("event_id"))
    feed, paths = _write_files(spark, arrived, ["event_id"], 5), StreamPaths(tempfile.mkdtemp(prefix="staged-"))
    source = lambda: stream_table(spark, feed, "market_events", max_files_per_trigger=1)
    staged.staged_pattern_stream(spark, source(), paths, allowed_lateness="1 minute", step="10 minutes")
    close_input(spark, paths, MARKER_TIME)
    staged.staged_pattern_stream(spark, source(), paths, allowed_lateness="1 minute", step="10 minutes")
    assert_same(rows_of_spark(staged.read_matches(spark, paths)), want)
    assert dropped_rows(spark, paths) == len(late)


def test_a_pattern_on_a_stream_needs_a_bound(spark):
    endless = StagedPattern("endless", [Stage(lambda event, earlier: True)])
    with pytest.raises(ValueError, match="endless"):
        staged.staged_pattern_stream(spark, None, None, [endless])
