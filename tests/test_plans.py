"""Physical plan properties: filters reach the scan, scans read only the columns
a job uses, and matching never pairs events with a nested-loop or cartesian join."""

from __future__ import annotations

import re

from eventide.plans import actions, orders, trades


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str, table_hint: str) -> list[set[str]]:
    out = []
    for line in plan.splitlines():
        if "FileScan parquet" in line and table_hint in line:
            m = re.search(r"FileScan parquet \[([^\]]*)\]", line)
            out.append({c.split("#")[0] for c in m.group(1).split(",")})
    return out


def test_like_prefix_reaches_the_scan(spark, sf001):
    plan = _plan(orders.status_filter_union(spark, sf001))
    assert "StringStartsWith(o_orderstatus,F)" in plan
    assert all(cols == {"o_orderkey", "o_custkey", "o_orderstatus"} for cols in _read_columns(plan, "orders"))


def test_trailing_count_reads_only_key_columns(spark, sf001):
    plan = _plan(actions.windowed_key_count(spark, sf001))
    cols = _read_columns(plan, "user_actions")
    assert cols and all(c == {"action_id", "userid", "ip", "action", "ts"} for c in cols)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_pattern_plans_have_no_pairing_joins(spark, sf001):
    for job in (trades.match_followed_by, trades.match_composed, trades.match_within, trades.trade_pattern_report):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert all("ingest_ts" not in c for c in _read_columns(plan, "market_events"))


def test_one_scan_and_no_join(spark, sf0001):
    """Work that one pass can do reads its table once."""
    from eventide.plans import actions, text, trades

    for job, joins in ((actions.windowed_key_count, 0), (text.word_filter_union, 0), (trades.match_single, 0)):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1, job.__name__
        assert plan.count("Join") == joins, job.__name__
    assert "EqualTo(event_type,sell)" in plan
