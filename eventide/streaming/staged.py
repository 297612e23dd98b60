"""Patterns of many stages on a stream of trade events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.staged import StagedPattern, match_staged
from eventide.plans.inputs import trade_order
from eventide.plans.trades import STAGED_PATTERNS
from eventide.sinks.targets import TableTarget
from eventide.streaming.control import StreamPaths
from eventide.streaming.settled import settled_stream

MATCHES = "pattern STRING, start_event_id BIGINT, stage INT, account_id BIGINT, event_id BIGINT"


def staged_pattern_stream(
    spark: SparkSession,
    events: DataFrame,
    paths: StreamPaths,
    patterns: Sequence[StagedPattern] = STAGED_PATTERNS,
    allowed_lateness: str = "3 hours",
    step: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Matches of ``patterns`` as :func:`eventide.plans.trades.staged_trade_patterns` finds them, each written once.

    An attempt is decided once no more events inside its time bound can arrive, so every pattern
    needs a bound. One that is open then, or at the end of input, gives nothing."""
    if unbounded := [p.name for p in patterns if p.bound is None]:
        raise ValueError(f"patterns without a time bound: {unbounded}")
    event_us = F.col("event_ms") * 1000

    def matches(rows: DataFrame, since: int, until: int) -> DataFrame:
        return match_staged(rows, trade_order(), patterns, "account_id BIGINT", starts=event_us.between(since, until - 1))

    return settled_stream(
        spark, events, paths, event_us, matches, MATCHES, allowed_lateness,
        ahead=max((p.bound for p in patterns), default=0) * 1000, step=step, trigger=trigger,
    )


def read_matches(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return TableTarget(spark, paths.output, MATCHES).read()
