"""Pattern operators against a brute-force matcher on random event lists.

Buckets are made tiny so matches often lie in later buckets than their start.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators.patterns import EventOrder, followed_within, match_followed_by, match_next, match_with_rules

TYPES = ["buy", "sell", "hold", None]

events_strategy = st.lists(
    st.tuples(
        st.integers(0, 1),                      # account
        st.sampled_from(TYPES),                 # type
        st.integers(0, 30),                     # event_ms, ties likely
        st.one_of(st.none(), st.integers(-5, 5)),  # value
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, evs):
    rows = [(a, t, ms, v, i) for i, (a, t, ms, v) in enumerate(evs)]
    return spark.createDataFrame(rows, "account BIGINT, event_type STRING, event_ms BIGINT, value INT, event_id BIGINT")


def _ordered(evs):
    by_key: dict[int, list] = {}
    for i, (a, t, ms, v) in enumerate(evs):
        by_key.setdefault(a, []).append((ms, i, t, v))
    return {k: sorted(v) for k, v in by_key.items()}


def brute_first(evs, start, end, bound=None, max_delta=None):
    out = {}
    for _, seq in _ordered(evs).items():
        for j, (ms, i, t, v) in enumerate(seq):
            if t != start:
                continue
            hit = None
            for ms2, i2, t2, v2 in seq[j + 1:]:
                if end is not None and t2 != end:
                    continue
                if bound is not None and not ms2 < ms + bound:
                    continue
                if max_delta is not None and (v is None or v2 is None or v2 - v > max_delta):
                    continue
                hit = i2
                break
            out[i] = hit
    return out


SPEC = EventOrder(("account",), ("event_ms", "event_id"), "event_ms", "event_id", "event_type", "value", 3)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(events_strategy, st.integers(1, 12), st.one_of(st.none(), st.integers(-3, 3)))
def test_patterns_match_brute_force(spark, evs, bound, max_delta):
    df = _frame(spark, evs)
    want_fol = {k: v for k, v in brute_first(evs, "sell", "buy").items() if v is not None}
    got_fol = {r["event_id"]: r["fol"]["event_id"] for r in match_followed_by(df, SPEC, "sell", "buy").collect()}
    assert got_fol == want_fol

    want_next = {}
    for k, v in brute_first(evs, "sell", None).items():
        if v is not None and evs[v][1] == "buy":
            want_next[k] = v
    got_next = {r["event_id"]: r["nxt"]["event_id"] for r in match_next(df, SPEC, "sell", "buy").collect()}
    assert got_next == want_next

    first = brute_first(evs, "sell", "buy")
    want_within = {k for k, v in first.items() if v is not None and evs[v][2] < evs[k][2] + bound}
    got_within = {r["event_id"] for r in followed_within(df, SPEC, "sell", "buy", bound).where("matched").collect()}
    assert got_within == want_within

    rule = {"rule_id": "r", "start_type": "sell", "end_type": "buy", "max_delta": max_delta, "within": bound}
    want_rule = brute_first(evs, "sell", "buy", bound, max_delta)
    got_rule = {
        r["start_id"]: r["end_id"]
        for r in match_with_rules(df, SPEC, [rule], ["event_id"], "account BIGINT").collect()
    }
    assert got_rule == want_rule


def test_groups_spanning_many_arrow_batches(spark):
    import random

    rnd = random.Random(7)
    evs = [(rnd.randint(0, 2), rnd.choice(TYPES), rnd.randint(0, 60), rnd.choice([None, *range(-4, 5)])) for _ in range(300)]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = _frame(spark, evs)
        rule = {"rule_id": "r", "start_type": "sell", "end_type": "buy", "max_delta": 1, "within": 9}
        got = {
            r["start_id"]: r["end_id"]
            for r in match_with_rules(df, SPEC, [rule], ["event_id"], "account BIGINT").collect()
        }
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == brute_first(evs, "sell", "buy", 9, 1)
