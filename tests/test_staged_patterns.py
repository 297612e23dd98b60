"""Patterns of many stages against a matcher that follows every start event on its own."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from eventide.operators.staged import NEXT, Stage, StagedPattern, match_staged
from eventide.plans.inputs import trade_order
from eventide.plans.trades import STAGED_PATTERNS, staged_trade_patterns
from tests.conftest import data_root

SCHEMA = "event_id bigint, account_id bigint, event_type string, value int, event_ms bigint"


def brute_force(rows, patterns):
    """Follow each start to its end by scanning the events after it."""
    accounts = defaultdict(list)
    for i, account, kind, value, ms in set(rows):
        accounts[account].append({"event_id": i, "event_type": kind, "value": float("nan") if value is None else value, "event_ms": ms})
    found = set()
    for account, events in accounts.items():
        events.sort(key=lambda e: (e["event_ms"], e["event_id"]))
        for p in patterns:
            for at, first in enumerate(events):
                taken = [first] if p.stages[0].condition(first, []) else None
                for stage in p.stages[1:] if taken else ():
                    later = events[at + 1 :]
                    hits = [k for k, e in enumerate(later[:1] if stage.take == NEXT else later) if stage.condition(e, taken)]
                    if not hits:
                        taken = None
                        break
                    taken = [*taken, later[hits[0]]]
                    at += 1 + hits[0]
                if taken and (p.bound is None or taken[-1]["event_ms"] < first["event_ms"] + p.bound):
                    found |= {(p.name, first["event_id"], k, account, e["event_id"]) for k, e in enumerate(taken, 1)}
    return found


@pytest.mark.parametrize("bounded", [True, False])
def test_random_events(spark, bounded):
    rng = random.Random(8)
    rows = [(i, rng.randrange(4), rng.choice(["buy", "buy", "sell", "hold", None]), rng.choice([None, *range(9)]), rng.randrange(400) * 2000) for i in range(900)]
    patterns = list(STAGED_PATTERNS)
    if not bounded:
        patterns.append(StagedPattern("rise", [Stage(lambda e, _: e["value"] == 0), Stage(lambda e, s: e["value"] > s[0]["value"] + 7)]))
    want = brute_force(rows, patterns)
    assert {w[0] for w in want} == {p.name for p in patterns}
    got = match_staged(spark.createDataFrame(rows + rows[:50], SCHEMA), trade_order(), patterns, "account_id bigint").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_stored_trades(spark):
    folder = f"{data_root()}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/market_events.parquet").select("event_id", "account_id", "event_type", "value", "event_ms").collect()]
    got = staged_trade_patterns(spark, folder).collect()
    assert got and set(map(tuple, got)) == brute_force(rows, STAGED_PATTERNS)


def test_a_null_fits_no_condition(spark):
    rows = [(1, 1, "buy", 5, 0), (2, 1, None, None, 1), (3, 1, "sell", 6, 2)]
    differs = StagedPattern("differs", [Stage(lambda e, _: e["event_type"] == "buy"), Stage(lambda e, s: e["value"] != s[0]["value"])])
    other = StagedPattern("other", [Stage(lambda e, _: e["event_type"] != "sell")])
    got = match_staged(spark.createDataFrame(rows, SCHEMA), trade_order(), [differs, other], "account_id bigint").collect()
    assert {(r["pattern"], r["event_id"]) for r in got} == {("differs", 1), ("differs", 3), ("other", 1)}
