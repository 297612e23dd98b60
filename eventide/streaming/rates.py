"""Alert rules that count a key's recent actions, on a stream of actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.actions import RATE_RULES, counted_periods, fired_rate_rules
from eventide.sinks.targets import TableTarget
from eventide.streaming.control import StreamPaths
from eventide.streaming.settled import settled_stream

ALERTS = "action_id BIGINT, rule_id STRING, ts TIMESTAMP"


def rate_rule_stream(
    spark: SparkSession,
    actions: DataFrame,
    paths: StreamPaths,
    rules: Sequence[dict] = RATE_RULES,
    allowed_lateness: str = "7 hours",
    step: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Alerts of the rule texts of :func:`eventide.plans.actions.rate_rule_alerts`, each written once.

    An action's counts are final once no earlier action can arrive any more. A longer ``step``
    reads the actions of the longest period less often and holds alerts back for longer."""

    def alerts(rows: DataFrame, since: int, until: int) -> DataFrame:
        fired = fired_rate_rules(rows, rules)
        return fired.where(F.unix_micros("ts").between(since, until - 1))

    return settled_stream(
        spark, actions, paths, F.unix_micros("ts"), alerts, ALERTS, allowed_lateness,
        behind=max(counted_periods(rules), default=0), step=step, trigger=trigger,
    )


def read_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return TableTarget(spark, paths.output, ALERTS).read()
