"""Patterns, alerts and count windows on the shared event table.

Identical rows count once and rows without time or user are left out. Events
are keyed by user and ordered by (ts, event_id, event_type, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import count_windows
from eventide.operators.patterns import (
    followed_within,
    is_type,
    match_composed,
    match_followed_by,
    match_next,
    match_with_rules,
)
from eventide.operators.trailing import trailing_count
from eventide.operators.windows import tumbling
from eventide.plans.inputs import event_order, shared_event_rows, shared_events

DAY_US = 86_400_000_000


def event_purchase_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """One match per purchase."""
    ev = shared_events(spark, data_dir)
    return ev.where(is_type(event_order(), "purchase")).select("user_id", "event_id", "value")


def event_click_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose very next event of the user is a purchase."""
    m = match_next(shared_event_rows(spark, data_dir), event_order(), "click", "purchase")
    return m.select("user_id", F.col("event_id").alias("click_id"), F.col("nxt.event_id").alias("purchase_id"))


def event_click_followed_by_purchase(spark: SparkSession, data_dir: str, end_type: str | None = "purchase") -> DataFrame:
    """Clicks with the first later purchase of the user (``end_type=None``: any event)."""
    m = match_followed_by(shared_event_rows(spark, data_dir), event_order(), "click", end_type)
    return m.select("user_id", F.col("event_id").alias("click_id"), F.col("fol.event_id").alias("purchase_id"))


def event_view_click_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """A view, the first later click, then immediately a purchase."""
    m = match_composed(shared_event_rows(spark, data_dir), event_order(), "view", "click", "purchase")
    return m.select(
        "user_id",
        F.col("event_id").alias("view_id"),
        F.col("mid.event_id").alias("click_id"),
        F.col("mid.nxt.event_id").alias("purchase_id"),
    )


def _click_purchase_within(spark: SparkSession, data_dir: str, bound_us: int) -> DataFrame:
    return followed_within(shared_event_rows(spark, data_dir), event_order(), "click", "purchase", bound_us)


def event_click_purchase_within_day(spark: SparkSession, data_dir: str, bound_us: int = DAY_US) -> DataFrame:
    """Clicks whose first later purchase comes strictly within 24 hours."""
    m = _click_purchase_within(spark, data_dir, bound_us).where("matched")
    return m.select("user_id", F.col("event_id").alias("click_id"), F.col("fol.event_id").alias("purchase_id"))


def event_click_timeouts(spark: SparkSession, data_dir: str, bound_us: int = DAY_US) -> DataFrame:
    """Clicks whose click-then-purchase attempt timed out."""
    m = _click_purchase_within(spark, data_dir, bound_us).where(~F.col("matched"))
    return m.select("user_id", F.col("event_id").alias("click_id"))


def event_click_purchase_close_value(
    spark: SparkSession, data_dir: str, bound_us: int = DAY_US, max_delta: float = 2.0
) -> DataFrame:
    """Clicks with the first later purchase within 24 hours whose value exceeds the
    click's by at most ``max_delta``."""
    rule = {"rule_id": "click_purchase", "start_type": "click", "end_type": "purchase", "max_delta": max_delta, "within": bound_us}
    m = match_with_rules(
        shared_events(spark, data_dir), event_order(), [rule], ["event_id", "event_type", "value"], "user_id BIGINT"
    ).where(F.col("end_id").isNotNull())
    return m.select("user_id", F.col("start_id").alias("click_id"), F.col("end_id").alias("purchase_id"))


def event_trailing_hour_alert(spark: SparkSession, data_dir: str, threshold: int = 2, period: str = "1 hour") -> DataFrame:
    """Events whose (user, type) occurred at least ``threshold`` times in the trailing hour."""
    ev = shared_event_rows(spark, data_dir).select("event_id", "user_id", "event_type", "ts", "value")
    counted = trailing_count(
        ev, ["user_id", "event_type"], "ts", ["event_id", "ts", "value"], period=period, out="count"
    )
    return counted.where(F.col("count") >= F.lit(threshold)).select("event_id", "user_id", "event_type", "ts", "count")


def event_hourly_counts(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Events per user and type per clock hour, groups of at least ``min_count``."""
    counted = tumbling(shared_events(spark, data_dir), "ts", "1 hour", ["user_id", "event_type"], [F.count(F.lit(1)).alias("n")])
    return counted.where(F.col("n") >= F.lit(min_count))


def event_value_pair_avg(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """Per user, the integer average in cents of each consecutive pair of values."""
    ev = shared_events(spark, data_dir).where(F.col("value").isNotNull())
    cents = F.round(F.col("value") * F.lit(100)).cast("long")
    spec = event_order()
    groups = count_windows(ev, ["user_id"], spec.order_cols, spec.bucket(), cents, size)
    return groups.select("user_id", "window_no", F.expr(f"total div {int(size)}").alias("avg_cents"))


# DuckDB statements of the results above, over the stored tables as views.
_EVENTS = """
WITH e AS (
  SELECT DISTINCT event_id, ts, user_id, event_type, value FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL),
o AS (
  SELECT *,
    lead(event_id) OVER w AS n_id, lead(event_type) OVER w AS n_type,
    first_value(CASE WHEN event_type = 'purchase' THEN event_id END IGNORE NULLS) OVER f AS p_id,
    first_value(CASE WHEN event_type = 'purchase' THEN ts END IGNORE NULLS) OVER f AS p_ts,
    first_value(CASE WHEN event_type = 'click' THEN event_id END IGNORE NULLS) OVER f AS c_id
  FROM e
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST, value NULLS FIRST),
         f AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST, value NULLS FIRST
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
"""

PURCHASE_EVENTS_SQL = _EVENTS + "SELECT user_id, event_id, value FROM o WHERE event_type = 'purchase'"

CLICK_NEXT_PURCHASE_SQL = _EVENTS + """
SELECT user_id, event_id AS click_id, n_id AS purchase_id FROM o WHERE event_type = 'click' AND n_type = 'purchase'
"""

CLICK_LATER_PURCHASE_SQL = _EVENTS + """
SELECT user_id, event_id AS click_id, p_id AS purchase_id FROM o WHERE event_type = 'click' AND p_id IS NOT NULL
"""

VIEW_CLICK_NEXT_PURCHASE_SQL = _EVENTS + """
SELECT o.user_id, o.event_id AS view_id, m.event_id AS click_id, m.n_id AS purchase_id
FROM o JOIN o AS m ON m.user_id = o.user_id AND m.event_id = o.c_id AND m.event_type = 'click'
WHERE o.event_type = 'view' AND m.n_type = 'purchase'
"""

CLICK_PURCHASE_WITHIN_DAY_SQL = _EVENTS + """
SELECT user_id, event_id AS click_id, p_id AS purchase_id FROM o
WHERE event_type = 'click' AND p_id IS NOT NULL AND p_ts < ts + INTERVAL 24 HOUR
"""

CLICK_TIMEOUTS_DAY_SQL = _EVENTS + """
SELECT user_id, event_id AS click_id FROM o
WHERE event_type = 'click' AND (p_id IS NULL OR p_ts >= ts + INTERVAL 24 HOUR)
"""

CLICK_PURCHASE_CLOSE_VALUE_SQL = _EVENTS + """,
c AS (
  SELECT s.user_id, s.event_id AS click_id, b.event_id AS purchase_id,
         row_number() OVER (PARTITION BY s.user_id, s.ts, s.event_id, s.value
                            ORDER BY b.ts, b.event_id, b.event_type NULLS FIRST, b.value NULLS FIRST) AS rk
  FROM e s JOIN e b ON b.user_id = s.user_id
   AND (b.ts > s.ts OR (b.ts = s.ts AND b.event_id > s.event_id)
        OR (b.ts = s.ts AND b.event_id = s.event_id AND b.event_type > s.event_type))
   AND b.ts < s.ts + INTERVAL 24 HOUR
  WHERE s.event_type = 'click' AND b.event_type = 'purchase' AND b.value - s.value <= 2)
SELECT user_id, click_id, purchase_id FROM c WHERE rk = 1
"""

USER_TYPE_TRAILING_HOUR_ALERT_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, ts, user_id, event_type, value FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL),
c AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, event_type ORDER BY epoch_us(ts)
                           RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS cnt
  FROM e)
SELECT event_id, user_id, event_type, ts, cnt AS count FROM c WHERE cnt >= 2
"""

USER_TYPE_HOURLY_COUNTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, ts, user_id, event_type, value FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       user_id, event_type, count(*) AS n
FROM e GROUP BY ALL HAVING count(*) >= 2
"""

USER_VALUE_PAIR_CENTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, ts, user_id, event_type, value FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL),
n AS (SELECT user_id, CAST(round(value * 100) AS BIGINT) AS cents,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST, value) AS rn FROM e),
g AS (SELECT user_id, (rn - 1) // 2 + 1 AS window_no, count(*) AS c, sum(cents) AS s FROM n GROUP BY ALL)
SELECT user_id, CAST(window_no AS BIGINT) AS window_no,
       CAST(CASE WHEN s >= 0 THEN s // 2 ELSE -((-s) // 2) END AS BIGINT) AS avg_cents
FROM g WHERE c = 2
"""
