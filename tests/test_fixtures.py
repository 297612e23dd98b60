"""Operators on small hand-built inputs, including nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eventide.functions.decimal_rules import discount_eligible, register_rule_functions
from eventide.functions.keys import composite_key
from eventide.functions.parsing import parse_name_value
from eventide.functions.text import words
from eventide.operators.conform import check_lengths
from eventide.operators.iterate import iterate_until, iterate_until_arrays
from eventide.operators.keyed import count_window_step, keyed_process
from eventide.operators.ordered import count_windows, running_totals
from eventide.operators.patterns import EventOrder, followed_within, match_composed, match_followed_by, match_next, match_with_rules
from eventide.operators.setops import filter_like_union, route
from eventide.operators.trailing import trailing_count
from eventide.operators.windows import tumbling
from eventide.sources.sequence import sequence_source

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def test_increment_each_value(spark):
    df = spark.createDataFrame([(1,), (21,), (22,), (None,)], "value BIGINT")
    got = sorted(r[0] for r in df.select((F.col("value") + 1).alias("v")).collect() if r[0] is not None)
    assert got == [2, 22, 23]


def test_count_window_average(spark):
    rows = [(1, i, v) for i, v in enumerate([3, 5, 7, 4, 2], 1)] + [(2, 1, -3), (2, 2, -4), (3, 1, 9)]
    df = spark.createDataFrame(rows, "key BIGINT, seq BIGINT, value BIGINT")
    groups = count_windows(df, ["key"], ["seq"], F.floor(F.col("seq") / 2), F.col("value"), 2)
    got = sorted(tuple(r) for r in groups.select("key", "window_no", F.expr("total div 2")).collect())
    assert got == [(1, 1, 4), (1, 2, 5), (2, 1, -3)]
    init, step = count_window_step(2)
    stepped = keyed_process(df, ["key"], ["seq"], init, step, "key LONG, window_no LONG, avg LONG")
    assert sorted(tuple(r) for r in stepped.collect()) == got


def test_running_totals_cross_buckets(spark):
    df = spark.createDataFrame([(1, s, s * 10) for s in range(1, 8)], "key BIGINT, seq BIGINT, value BIGINT")
    out = running_totals(df, ["key"], ["seq"], F.floor(F.col("seq") / 3), {"run": F.col("value")}, "n")
    got = sorted((r["seq"], r["n"], r["run"]) for r in out.collect())
    assert got == [(s, s, 10 * s * (s + 1) // 2) for s in range(1, 8)]


def test_sequence_and_countdown(spark):
    assert sequence_source(spark, 1, 10).count() == 10
    df = sequence_source(spark, 0, 1000)
    for it in (
        iterate_until(F.col("value"), lambda v: v - 1, lambda v: v > 0, max_rounds=1000),
        iterate_until_arrays(F.col("value"), lambda v: v - 1, lambda v: v > 0, max_rounds=1000),
    ):
        out = df.select(it["value"].alias("v"), it["rounds"].alias("r"), it["done"].alias("d"))
        agg = out.agg(
            F.sum(F.when(F.col("v") == -1, 1).otherwise(0)),
            F.sum(F.when(F.col("v") == 0, 1).otherwise(0)),
            F.sum("r"),
            F.max("r"),
            F.min(F.col("d").cast("int")),
        ).first()
        assert tuple(agg) == (1, 1000, 500501, 1000, 1)


def test_iteration_round_limit(spark):
    df = spark.createDataFrame([(5,), (None,), (1,)], "value BIGINT")
    it = iterate_until_arrays(F.col("value"), lambda v: v - 1, lambda v: v > 0, max_rounds=3)
    got = sorted((tuple(r) for r in df.select(it["value"], it["rounds"], it["done"]).collect()), key=str)
    assert got == sorted([(2, 3, False), (None, None, None), (0, 1, True)], key=str)


def test_filter_union_bag(spark):
    df = spark.createDataFrame([(1, "hello"), (2, "Fox"), (3, "fox"), (4, None)], "count INT, word STRING")
    got = sorted((r[0], r[1] or "") for r in filter_like_union(df, "word", "F%").collect())
    assert got == sorted([(1, "hello"), (2, "Fox"), (2, "Fox"), (3, "fox"), (4, "")])


def test_route_every_row_once(spark):
    df = spark.createDataFrame([(1,), (0,), (-2,), (None,)], "value BIGINT")
    got = sorted((r[0] if r[0] is not None else 99, r[1]) for r in route(df, F.col("value") > 0, "positive", "non_positive").collect())
    assert got == [(-2, "non_positive"), (0, "non_positive"), (1, "positive"), (99, "non_positive")]


def test_parse_name_value(spark):
    # Made-up message texts, several deliberately malformed.
    cases = [
        ("a,1", ("a", 1, False)), ("b,-7,extra", ("b", -7, False)), (",+5", ("", 5, False)),
        ("a,-0", ("a", 0, False)), ("a", (None, None, True)), ("a,", (None, None, True)),
        ("a, 5", (None, None, True)), ("a,1.5", (None, None, True)), ("a,2147483648", (None, None, True)),
        ("a,-2147483648", ("a", -2147483648, False)), ("", (None, None, True)), (None, (None, None, True)),
        ("a,5\n", (None, None, True)), ("a,٥", (None, None, True)), ("a;5", (None, None, True)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v STRING")
    got = [tuple(r[0]) for r in df.select(parse_name_value(F.col("v"))).collect()]
    assert got == [want for _, want in cases]


def test_words_split_rules(spark):
    cases = [("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("  ", []), ("x\ty\r", ["x\ty\r"]), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t STRING")
    got = [r[0] for r in df.select(words(F.col("t"))).collect()]
    assert got == [w for _, w in cases]


def test_word_windows(spark):
    df = spark.createDataFrame([("a b a", ts(1)), ("b", ts(4)), ("a", ts(5))], "line STRING, t TIMESTAMP")
    wd = df.select("t", F.explode(words(F.col("line"))).alias("word"))
    out = tumbling(wd, "t", "5 seconds", ["word"], [F.count(F.lit(1)).alias("n")])
    # Collected timestamps are local wall-clock values; compare as instants.
    got = sorted((r["window_start"].timestamp(), r["word"], r["n"]) for r in out.collect())
    assert got == [(ts(0).timestamp(), "a", 2), (ts(0).timestamp(), "b", 2), (ts(5).timestamp(), "a", 1)]


def _trades(spark, pairs, keyed: bool):
    rows = [(t, i, (t if keyed else "all"), i * 1000) for t, i in pairs]
    df = spark.createDataFrame(rows, "event_type STRING, event_id BIGINT, k STRING, event_ms BIGINT")
    df = df.withColumn("value", F.col("event_id").cast("int"))
    spec = EventOrder(("k",), ("event_ms", "event_id"), "event_ms", "event_id", "event_type", "value", 2000)
    return df, spec


TRADES = [("buy", 1), ("sell", 2), ("sell", 3), ("buy", 4), ("sell", 5), ("buy", 6)]


def test_trade_patterns_keyed_and_unkeyed(spark):
    for keyed, nxt, fol_any, composed in [
        (True, [], [(2, 3), (3, 5)], []),
        (False, [(3, 4), (5, 6)], [(2, 3), (3, 4), (5, 6)], [(2, 3, 4), (3, 5, 6)]),
    ]:
        df, spec = _trades(spark, TRADES, keyed)
        got_next = sorted((r["event_id"], r["nxt"]["event_id"]) for r in match_next(df, spec, "sell", "buy").collect())
        got_any = sorted((r["event_id"], r["fol"]["event_id"]) for r in match_followed_by(df, spec, "sell", None).collect())
        got_c = sorted(
            (r["event_id"], r["mid"]["event_id"], r["mid"]["nxt"]["event_id"])
            for r in match_composed(df, spec, "sell", "sell", "buy").collect()
        )
        assert (got_next, got_any, got_c) == (nxt, fol_any, composed)


def test_composed_not_retried(spark):
    df, spec = _trades(spark, [("sell", 1), ("sell", 2), ("sell", 3), ("buy", 4)], False)
    got = [(r["event_id"], r["mid"]["event_id"], r["mid"]["nxt"]["event_id"]) for r in match_composed(df, spec, "sell", "sell", "buy").collect()]
    assert got == [(2, 3, 4)]


def _timed(spark):
    rows = [("a", 1), ("b", 2), ("a", 3), ("c", 4), ("d", 5)]
    df = spark.createDataFrame([(n, v, v, "k") for n, v in rows], "event_type STRING, value INT, event_ms BIGINT, k STRING")
    df = df.withColumn("event_id", F.col("value").cast("long"))
    spec = EventOrder(("k",), ("event_ms", "event_id"), "event_ms", "event_id", "event_type", "value", 2)
    return df, spec


def test_timed_patterns(spark):
    df, spec = _timed(spark)
    got = sorted((r["event_id"], r["fol"]["value"] - r["value"], r["matched"]) for r in followed_within(df, spec, "a", "c", 5000).collect())
    assert got == [(1, 3, True), (3, 1, True)]
    got = sorted((r["event_id"], r["matched"]) for r in followed_within(df, spec, "a", "c", 3).collect())
    assert got == [(1, False), (3, True)]
    got = sorted((r["event_id"], r["matched"]) for r in followed_within(df, spec, "a", "b", 5000).collect())
    assert got == [(1, True), (3, False)]
    rules = [
        {"rule_id": "r0", "start_type": "a", "end_type": "c", "max_delta": 2, "within": 5000},
        {"rule_id": "r1", "start_type": "a", "end_type": "b", "max_delta": 2, "within": 5000},
        {"rule_id": "r2", "start_type": "a", "end_type": "c", "max_delta": 2, "within": 5000},
    ]
    out = match_with_rules(df, spec, rules, ["event_id"], "k STRING").where(F.col("end_id").isNotNull())
    got = sorted((r["rule_id"], r["start_id"], int(r["end_v"] - r["start_v"])) for r in out.collect())
    assert got == [("r0", 3, 1), ("r1", 1, 1), ("r2", 3, 1)]


def test_discount_rule(spark):
    # Prices, rates and limits with known outcomes.
    rows = [(Decimal("20"), Decimal("0.1"), Decimal("100")), (Decimal("1000"), Decimal("0.1"), Decimal("100")),
            (Decimal("100"), Decimal("0.3"), Decimal("30")), (None, Decimal("0.3"), Decimal("30"))]
    df = spark.createDataFrame(rows, "price DECIMAL(18,2), discount DECIMAL(9,4), lim DECIMAL(18,2)")
    got = [r[0] for r in df.select(discount_eligible(F.col("discount"), F.col("price"), F.col("lim"))).collect()]
    assert got == [True, False, False, None]
    register_rule_functions(spark)
    got = [r[0] for r in df.select(F.expr("is_discount(discount, price, lim)")).collect()]
    assert got == [True, False, False, None]


def test_composite_key_and_trailing_count(spark):
    # Two actions of one user, the second without an address.
    df = spark.createDataFrame(
        [(1, "9527", "127.0.0.1", "click", ts(0)), (2, "9527", None, "click", ts(60))],
        "action_id BIGINT, userid STRING, ip STRING, action STRING, ts TIMESTAMP",
    )
    assert [r[0] for r in df.select(composite_key(df, ["userid", "ip", "action"])).orderBy("action_id").collect()] == [
        "9527:127.0.0.1:click:", "9527::click:"]
    minutes = [0, 30, 60, 61, 61]
    # Action 1 is delivered twice (identical rows).
    rows = [(i, "u", None, "click", ts(m * 60)) for i, m in enumerate(minutes)] + [(1, "u", None, "click", ts(30 * 60))]
    df = spark.createDataFrame(rows, "action_id BIGINT, userid STRING, ip STRING, action STRING, ts TIMESTAMP")
    for bucket in (None, "10 minutes"):
        out = trailing_count(df, ["userid", "ip", "action"], "ts", ["action_id"], "1 hour", bucket)
        got = sorted((r["action_id"], r["n"]) for r in out.collect())
        assert got == [(0, 1), (1, 2), (2, 2), (3, 4), (4, 4)]


def test_trailing_count_without_ids_counts_every_row(spark):
    df = spark.createDataFrame([("u", ts(0)), ("u", ts(0)), ("u", ts(1800)), ("u", ts(3600))], "userid STRING, ts TIMESTAMP")
    for bucket in (None, "10 minutes"):
        out = trailing_count(df, ["userid"], "ts", [], "1 hour", bucket)
        assert sorted((r["ts"].timestamp(), r["n"]) for r in out.collect()) == [(ts(0).timestamp(), 2), (ts(0).timestamp(), 2), (ts(1800).timestamp(), 3), (ts(3600).timestamp(), 2)]


def test_conform_lengths(spark):
    rows = [(1, "t" * 100, "a"), (2, "t" * 101, "a"), (3, "t" * 101, "a" * 101), (4, None, "é" * 100)]
    df = spark.createDataFrame(rows, "record_no BIGINT, title STRING, authors STRING")
    got = sorted((r["record_no"], r["accepted"], r["reason"]) for r in check_lengths(df, {"title": 100, "authors": 100}).collect())
    assert got == [(1, True, None), (2, False, "title_too_long"), (3, False, "title_too_long,authors_too_long"), (4, True, None)]


def test_register_rule_function(spark):
    from eventide.functions.decimal_rules import register_rule_function

    register_rule_function(spark, "over_limit", [("x", "INT"), ("lim", "INT")], "BOOLEAN", "x > lim")
    df = spark.createDataFrame([(1,), (5,), (None,)], "x INT")
    assert [r[0] for r in df.select(F.expr("over_limit(x, 3)")).collect()] == [False, True, None]


def test_matched_events_one_row_per_stage(spark):
    from eventide.operators.patterns import matched_events

    df, spec = _trades(spark, TRADES, False)
    m = match_composed(df, spec, "sell", "sell", "buy")
    rows = matched_events(m, spec, [("first", ""), ("middle", "mid"), ("last", "mid.nxt")])
    got = sorted((r["match_id"], r["stage"], r["id"]) for r in rows.collect())
    assert got == sorted([(2, "first", 2), (2, "middle", 3), (2, "last", 4), (3, "first", 3), (3, "middle", 5), (3, "last", 6)])
