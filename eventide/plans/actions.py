"""Rate alerts on the user action feed.

The alert key is (userid, ip, action) as stored: case, spaces and empty strings
matter and null equals null. Counts are over event time ``ts``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import composite_key
from eventide.operators.dedup import one_per_key
from eventide.operators.rules import evaluate_rules
from eventide.operators.sequences import next_match
from eventide.operators.timecols import interval_micros
from eventide.operators.trailing import trailing_count
from eventide.operators.windows import tumbling
from eventide.plans.inputs import user_actions

ALERT_KEY = ("userid", "ip", "action")
DEFAULT_THRESHOLD = 10_000
FUNNEL_BUCKET_US = 6 * 3_600_000_000  # one task handles a quarter of a user's day


def composite_key_labels(spark: SparkSession, data_dir: str, fields: Sequence[str] = ALERT_KEY) -> DataFrame:
    """Each action's alert label: the fields, each followed by a colon."""
    df = one_per_key(user_actions(spark, data_dir), ["action_id"])
    return df.select("action_id", composite_key(df, fields).alias("alert_key"))


def windowed_key_count(spark: SparkSession, data_dir: str, period: str = "1 hour") -> DataFrame:
    """Per action, the actions of its key in the trailing period ``(ts - period, ts]``."""
    df = user_actions(spark, data_dir).select("action_id", *ALERT_KEY, "ts")
    return trailing_count(df, ALERT_KEY, "ts", ["action_id"], period=period, out="n")


def action_threshold_alert(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD, period: str = "1 hour"
) -> DataFrame:
    """Actions whose key occurred at least ``threshold`` times in the trailing period."""
    counted = windowed_key_count(spark, data_dir, period)
    alerts = counted.where(F.col("n") >= F.lit(threshold))
    return alerts.select(
        "action_id", composite_key(alerts, ALERT_KEY).alias("alert_key"), "ts", F.col("n").alias("count")
    )


def hourly_action_counts(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Actions per (userid, action) per clock hour of event time."""
    df = one_per_key(user_actions(spark, data_dir), ["action_id"])
    counted = tumbling(df, "ts", "1 hour", ["userid", "action"], [F.count(F.lit(1)).alias("n")])
    return counted.where(F.col("n") >= F.lit(min_count))


def bucketed_key_count(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Actions per alert key and clock hour, flagged at ``threshold``: the fixed-bucket
    stand-in for the trailing counter. Any trailing-hour count is at most the sum
    of its own and the previous bucket."""
    df = one_per_key(user_actions(spark, data_dir), ["action_id"])
    # Epoch-aligned hour windows are UTC clock hours whatever the session time zone.
    counted = df.groupBy(*ALERT_KEY, F.window("ts", "1 hour").start.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.withColumn("alert", F.col("n") >= F.lit(threshold))


def compact_alert_key(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ("userid", "ip", "phone", "action"), max_length: int = 32
) -> DataFrame:
    """A counter key of bounded length for each action: its label, or the label's MD5 where it is longer."""
    df = one_per_key(user_actions(spark, data_dir), ["action_id"])
    hashed = F.length("label") > F.lit(max_length)
    return df.select("action_id", composite_key(df, fields).alias("label")).select(
        "action_id", F.when(hashed, F.md5("label")).otherwise(F.col("label")).alias("counter_key"), hashed.alias("hashed")
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, threshold: int = 100, period: str = "1 hour", quiet: str = "1 hour"
) -> DataFrame:
    """Bursts of alerting actions of a key, as one notification each: start, end, size and peak count.

    An episode goes on while the next alert comes at most ``quiet`` after the one before."""
    alerts = windowed_key_count(spark, data_dir, period).where(F.col("n") >= F.lit(threshold))
    # Sessions that touch are joined, so a gap of exactly ``quiet`` stays inside.
    return alerts.groupBy(*ALERT_KEY, F.session_window("ts", quiet)).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("alerts"), F.max("n").alias("peak")
    ).drop("session_window")


def alert_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = (60, 3_600, 86_400),
    thresholds: Sequence[int] = (10, 100, 1_000, 10_000),
) -> DataFrame:
    """How many alerts each period (in seconds) and threshold would have raised, for how many keys and users.

    Counts are summed up per key, then per user, so no distinct values are gathered."""
    if not periods or not thresholds:
        raise ValueError("no periods or no thresholds")
    results = []
    for period in periods:
        names = [f"over_{t}" for t in thresholds]
        counted = windowed_key_count(spark, data_dir, f"{period} seconds")
        keys = counted.groupBy(*ALERT_KEY).agg(*[F.count_if(F.col("n") >= t).alias(n) for t, n in zip(thresholds, names)])
        users = keys.groupBy("userid").agg(
            *[F.struct(F.sum(n).alias("alerts"), F.count_if(F.col(n) > 0).alias("keys")).alias(n) for n in names]
        )
        total = lambda of: F.coalesce(F.sum(of), F.lit(0))
        rows = [
            F.struct(
                F.lit(period).cast("bigint").alias("period_seconds"), F.lit(t).cast("bigint").alias("threshold"),
                total(f"{n}.alerts").alias("alerts"), total(f"{n}.keys").alias("keys"),
                F.count_if((F.col(f"{n}.alerts") > 0) & F.col("userid").isNotNull()).alias("users"),
            )
            for t, n in zip(thresholds, names)
        ]
        results.append(users.agg(F.array(*rows).alias("rows")).select(F.inline("rows")))
    return reduce(DataFrame.unionByName, results)


def action_funnel(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = ("login", "view", "click", "purchase"),
    within: str = "24 hours",
) -> DataFrame:
    """Attempts per UTC day that start with the first stage, and how many reach each later one in time.

    Each stage is the user's first such action after the one before; other actions between are skipped."""
    df = user_actions(spark, data_dir).select("action_id", "userid", "action", "ts")
    df = df.withColumn("at", F.unix_micros("ts")).drop("ts")
    order, bucket, carried = ["at", "action_id"], F.floor(F.col("at") / F.lit(FUNNEL_BUCKET_US)), ["at"]
    # From the last stage back, every action learns the chain of stages that follows it.
    for k in range(len(stages) - 1, 0, -1):
        df = next_match(df, ["userid"], order, bucket, F.col("action") == stages[k], carried, f"stage{k}", ["action_id"] if k == len(stages) - 1 else None, keep_bucket=True)
        bucket, carried = "_bk", ["at", f"stage{k}"]
    starts = df.where(F.col("action") == stages[0])
    end = F.col("at") + F.lit(interval_micros(within))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / F.lit(interval_micros("1 day"))).cast("int"))
    reached = [F.count_if(F.col(".".join(f"stage{j}" for j in range(1, k + 1)) + ".at") < end).alias(f"{stages[k]}s") for k in range(1, len(stages))]
    return starts.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias(f"{stages[0]}s"), *reached)


RATE_RULES = [
    {"rule_id": "ip_rate", "expr": "key_count(1, 'hour', 'userid,ip,action') >= 100"},
    {"rule_id": "busy_buyer", "expr": "action = 'purchase' AND key_count(1, 'day', 'userid') >= 100"},
]
_KEY_COUNT = re.compile(r"key_count\(\s*(\d+)\s*,\s*'(second|minute|hour|day)'\s*,\s*'([^']*)'\s*\)")


def rate_rule_alerts(spark: SparkSession, data_dir: str, rules: Sequence[dict] = RATE_RULES) -> DataFrame:
    """Actions that fire a rule text; ``key_count(number, unit, fields)`` in a text is the trailing count of a key.

    Every different count becomes a column of its own, and the texts are then plain SQL over the columns."""
    return fired_rate_rules(user_actions(spark, data_dir), rules)


def counted_periods(rules: Sequence[dict]) -> list[int]:
    """The periods over which the rule texts count, in microseconds."""
    return [interval_micros(f"{m[1]} {m[2]}") for r in rules for m in _KEY_COUNT.finditer(r["expr"])]


def fired_rate_rules(actions: DataFrame, rules: Sequence[dict]) -> DataFrame:
    """The alerts of :func:`rate_rule_alerts` for any table of actions, repeated deliveries included."""
    df = one_per_key(actions, ["action_id"])
    counts = sorted({m.groups() for r in rules for m in _KEY_COUNT.finditer(r["expr"])})
    for k, (number, unit, fields) in enumerate(counts):
        keys = [f.strip() for f in fields.split(",")]
        if unknown := set(keys) - set(df.columns):
            raise ValueError(f"unknown key fields: {sorted(unknown)}")
        df = trailing_count(df, keys, "ts", [], f"{number} {unit}", out=f"key_count_{k}")
    texts = [r | {"expr": _KEY_COUNT.sub(lambda m: f"key_count_{counts.index(m.groups())}", r["expr"])} for r in rules]
    return evaluate_rules(df, texts, ["action_id", "ts"]).where("fired").select("action_id", "rule_id", "ts")


# DuckDB statements of the results above, over the stored tables as views.
ALERT_KEY_LABEL_SQL = """
SELECT DISTINCT action_id,
       coalesce(userid, '') || ':' || coalesce(ip, '') || ':' || coalesce(action, '') || ':' AS alert_key
FROM user_actions
"""

TRAILING_HOUR_KEY_COUNT_SQL = """
WITH a AS (SELECT DISTINCT action_id, userid, ip, action, ts FROM user_actions)
SELECT action_id, userid, ip, action, ts,
       count(*) OVER (PARTITION BY userid, ip, action ORDER BY epoch_us(ts)
                      RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS n
FROM a
"""

TRAILING_HOUR_ALERT_SQL = """
WITH a AS (SELECT DISTINCT action_id, userid, ip, action, ts FROM user_actions),
c AS (
  SELECT *, count(*) OVER (PARTITION BY userid, ip, action ORDER BY epoch_us(ts)
                           RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS cnt
  FROM a)
SELECT action_id,
       coalesce(userid, '') || ':' || coalesce(ip, '') || ':' || coalesce(action, '') || ':' AS alert_key,
       ts, cnt AS count
FROM c WHERE cnt >= 10000
"""

HOURLY_USER_ACTION_COUNTS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       userid, action, count(*) AS n
FROM (SELECT DISTINCT action_id, userid, action, ts FROM user_actions)
GROUP BY ALL
"""

HOURLY_KEY_BUCKET_COUNTS_SQL = """
SELECT userid, ip, action, date_trunc('hour', ts) AS bucket_start, count(*) AS n, count(*) >= 10000 AS alert
FROM (SELECT DISTINCT action_id, userid, ip, action, ts FROM user_actions)
GROUP BY ALL
"""

SHORT_COUNTER_KEY_SQL = """
WITH a AS (SELECT DISTINCT action_id, coalesce(userid, '') || ':' || coalesce(ip, '') || ':' ||
                  coalesce(phone, '') || ':' || coalesce(action, '') || ':' AS label FROM user_actions)
SELECT action_id, CASE WHEN length(label) > 32 THEN md5(label) ELSE label END AS counter_key, length(label) > 32 AS hashed FROM a
"""

ALERT_EPISODES_SQL = """
WITH a AS (SELECT DISTINCT action_id, userid, ip, action, ts FROM user_actions),
c AS (
  SELECT *, count(*) OVER (PARTITION BY userid, ip, action ORDER BY epoch_us(ts)
                           RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS n FROM a),
g AS (
  SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY userid, ip, action ORDER BY ts, action_id)
                      <= 3600000000 THEN 0 ELSE 1 END AS starts FROM c WHERE n >= 100),
e AS (SELECT *, sum(starts) OVER (PARTITION BY userid, ip, action ORDER BY ts, action_id) AS episode FROM g)
SELECT userid, ip, action, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS alerts, max(n) AS peak
FROM e GROUP BY userid, ip, action, episode
"""

ALERTS_BY_SETTING_SQL = """
WITH a AS (SELECT DISTINCT action_id, userid, ip, action, epoch_us(ts) AS t FROM user_actions),
c AS (
  SELECT 60 AS period_seconds, *, count(*) OVER (PARTITION BY userid, ip, action ORDER BY t RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n FROM a
  UNION ALL
  SELECT 3600, *, count(*) OVER (PARTITION BY userid, ip, action ORDER BY t RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) FROM a
  UNION ALL
  SELECT 86400, *, count(*) OVER (PARTITION BY userid, ip, action ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) FROM a)
SELECT period_seconds, threshold, count(*) FILTER (n >= threshold) AS alerts,
       count(DISTINCT {'u': userid, 'i': ip, 'a': action}) FILTER (n >= threshold) AS keys,
       count(DISTINCT userid) FILTER (n >= threshold) AS users
FROM c CROSS JOIN (VALUES (10), (100), (1000), (10000)) v(threshold) GROUP BY ALL
"""

DAILY_FUNNEL_SQL = """
WITH a AS (SELECT DISTINCT action_id, userid, action, ts FROM user_actions WHERE userid IS NOT NULL),
p AS (SELECT *, first_value(CASE WHEN action = 'purchase' THEN ts END IGNORE NULLS) OVER w AS bought FROM a
      WINDOW w AS (PARTITION BY userid ORDER BY ts, action_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
c AS (SELECT *, first_value(CASE WHEN action = 'click' THEN {'c': ts, 'p': bought} END IGNORE NULLS) OVER w AS clicked FROM p
      WINDOW w AS (PARTITION BY userid ORDER BY ts, action_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
v AS (SELECT *, first_value(CASE WHEN action = 'view' THEN {'v': ts, 'n': clicked} END IGNORE NULLS) OVER w AS viewed FROM c
      WINDOW w AS (PARTITION BY userid ORDER BY ts, action_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT CAST(ts AS DATE) AS day, count(*) AS logins,
       count(*) FILTER (viewed.v < ts + INTERVAL 24 HOUR) AS views,
       count(*) FILTER (viewed.n.c < ts + INTERVAL 24 HOUR) AS clicks,
       count(*) FILTER (viewed.n.p < ts + INTERVAL 24 HOUR) AS purchases
FROM v WHERE action = 'login' GROUP BY 1
"""

RATE_RULE_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT action_id, userid, ip, action, ts FROM user_actions),
c AS (
  SELECT *, count(*) OVER (PARTITION BY userid, ip, action ORDER BY epoch_us(ts)
                           RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS hour_n,
            count(*) OVER (PARTITION BY userid ORDER BY epoch_us(ts)
                           RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS day_n
  FROM a)
SELECT action_id, 'ip_rate' AS rule_id, ts FROM c WHERE hour_n >= 100
UNION ALL
SELECT action_id, 'busy_buyer', ts FROM c WHERE action = 'purchase' AND day_n >= 100
"""
