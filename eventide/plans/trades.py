"""Pattern matching, windows and event time on the trade event stream.

Events are keyed by account and ordered by (event_ms, event_id); types compare
exactly, so 'SELL', 'Buy ' and null are neither sell nor buy. Every sell starts
its own attempt and matches may share events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefn import millis_to_timestamp
from eventide.operators.dedup import one_per_key
from eventide.operators.iterate import iterate_table
from eventide.operators.lateness import late_flags
from eventide.operators.patterns import (
    followed_within,
    is_type,
    match_composed as composed,
    match_followed_by as followed_by,
    match_next as next_,
    match_with_rules,
    with_next,
)
from eventide.operators.rules import load_rules
from eventide.operators.staged import NEXT, Stage, StagedPattern, match_staged
from eventide.operators.windows import tumbling
from eventide.plans.inputs import market_events, trade_events, trade_order
from eventide.session import new_work_dir
from eventide.shipping import ship_with_tasks
from eventide.sources.tables import SCHEMAS, read_table

BOUND_MS = 5_000
MAX_DELTA = 2


def bounded_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade table read with its declared schema, every stored row as stored."""
    return read_table(spark, data_dir, "market_events", SCHEMAS["market_events"])


def match_single(spark: SparkSession, data_dir: str, event_type: str = "sell") -> DataFrame:
    """One match per event of ``event_type``."""
    # Copies are alike, so the type is filtered first, at the scan.
    ev = trade_events(spark, data_dir).where(F.col("event_type") == event_type)
    return one_per_key(ev, ["event_id"]).select("account_id", "event_id", "event_ms", "value")


def match_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sells whose very next event in the account is a buy."""
    m = next_(trade_events(spark, data_dir), trade_order(), "sell", "buy")
    return m.select(
        "account_id",
        F.col("event_id").alias("sell_event_id"),
        F.col("nxt.event_id").alias("buy_event_id"),
        F.col("value").alias("sell_value"),
        F.col("nxt.value").alias("buy_value"),
    )


def match_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sells with the first later buy of the account, other events skipped."""
    m = followed_by(trade_events(spark, data_dir), trade_order(), "sell", "buy")
    return m.select("account_id", F.col("event_id").alias("sell_event_id"), F.col("fol.event_id").alias("buy_event_id"))


def match_composed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sell, the first later sell, then immediately a buy."""
    m = composed(trade_events(spark, data_dir), trade_order(), "sell", "sell", "buy")
    return m.select(
        "account_id",
        F.col("event_id").alias("first_sell_id"),
        F.col("mid.event_id").alias("second_sell_id"),
        F.col("mid.nxt.event_id").alias("buy_id"),
    )


def _sell_then_buy(spark: SparkSession, data_dir: str, bound_ms: int) -> DataFrame:
    return followed_within(trade_events(spark, data_dir), trade_order(), "sell", "buy", bound_ms)


def match_within(spark: SparkSession, data_dir: str, bound_ms: int = BOUND_MS) -> DataFrame:
    """Sells whose first later buy comes strictly within the bound."""
    m = _sell_then_buy(spark, data_dir, bound_ms).where("matched")
    return m.select(
        "account_id",
        F.col("event_id").alias("sell_event_id"),
        F.col("fol.event_id").alias("buy_event_id"),
        (F.col("fol.event_ms") - F.col("event_ms")).alias("elapsed_ms"),
    )


def match_timeouts(spark: SparkSession, data_dir: str, bound_ms: int = BOUND_MS) -> DataFrame:
    """Sells whose sell-then-buy attempt expired; the end of input closes all attempts."""
    m = _sell_then_buy(spark, data_dir, bound_ms).where(~F.col("matched"))
    return m.select(
        "account_id",
        F.col("event_id").alias("sell_event_id"),
        millis_to_timestamp(F.col("event_ms") + F.lit(bound_ms)).alias("timeout_at"),
    )


def _rule_attempts(spark: SparkSession, data_dir: str, rules: list[dict]) -> DataFrame:
    return match_with_rules(
        market_events(spark, data_dir), trade_order(), rules, ["event_id"], "account_id BIGINT"
    )


def match_correlated(spark: SparkSession, data_dir: str, bound_ms: int = BOUND_MS, max_delta: int = MAX_DELTA) -> DataFrame:
    """Sells with the first later buy within the bound whose value exceeds the
    sell's by at most ``max_delta`` (a null value fails)."""
    rule = {"rule_id": "sell_buy", "start_type": "sell", "end_type": "buy", "max_delta": max_delta, "within": bound_ms}
    m = _rule_attempts(spark, data_dir, [rule]).where(F.col("end_id").isNotNull())
    return m.select(
        "account_id",
        F.col("start_id").alias("sell_event_id"),
        F.col("end_id").alias("buy_event_id"),
        (F.col("end_v") - F.col("start_v")).cast("int").alias("delta"),
    )


def trade_rules(spark: SparkSession, data_dir: str) -> list[dict]:
    """The pattern rules, read once at job start."""
    rows = load_rules(read_table(spark, data_dir, "pattern_rules"), enabled_col=None)
    return [dict(r, within=r["within_ms"]) for r in rows]


def rule_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start event of every rule, with its end or nulls."""
    return _rule_attempts(spark, data_dir, trade_rules(spark, data_dir))


def rule_driven_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of every rule: start type, first qualifying end type within the bound."""
    rules = trade_rules(spark, data_dir)
    labels = {r["rule_id"]: f"{r['start_type']}->{r['end_type']}" for r in rules}
    label = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    m = _rule_attempts(spark, data_dir, rules).where(F.col("end_id").isNotNull())
    return m.select(
        "rule_id",
        "account_id",
        F.col("start_id").alias("start_event_id"),
        F.col("end_id").alias("end_event_id"),
        label[F.col("rule_id")].alias("label"),
        (F.col("end_v") - F.col("start_v")).cast("int").alias("delta"),
    )


def rule_pattern_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start events of every rule with no qualifying end inside the bound."""
    rules = trade_rules(spark, data_dir)
    within = F.create_map(*[F.lit(x) for r in rules for x in (r["rule_id"], int(r["within"]))])
    m = _rule_attempts(spark, data_dir, rules).where(F.col("end_id").isNull())
    return m.select(
        "rule_id",
        "account_id",
        F.col("start_id").alias("start_event_id"),
        millis_to_timestamp(F.col("start_t") + within[F.col("rule_id")]).alias("timeout_at"),
    )


def pattern_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each rule does: starts, matches, timeouts, accounts with a match, and the time that
    at least 50 and 95 per cent of its matches don't exceed.

    Times are exact; a task holds at most one count per millisecond of a rule's bound."""
    rules = read_table(spark, data_dir, "pattern_rules").select("rule_id")
    matched = F.col("end_id").isNotNull()
    elapsed = F.when(matched, F.col("end_t") - F.col("start_t"))
    done = rule_attempts(spark, data_dir).withColumn("elapsed", elapsed).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(matched).alias("matches"), F.count_if(~matched).alias("timeouts"),
        F.count_distinct(F.when(matched, F.col("account_id"))).alias("accounts"),
        *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY elapsed)").cast("bigint").alias(n) for q, n in ((0.5, "median_ms"), (0.95, "p95_ms"))],
    )
    return rules.join(done, "rule_id", "left").fillna(0, ["starts", "matches", "timeouts", "accounts"])


def _twice_as_far(chains: DataFrame, table: DataFrame) -> DataFrame:
    """Each chain joined with the one that begins where it ends."""
    onward = table.select(
        F.col("first_event_id").alias("last_event_id"),
        F.struct("last_event_id", "last_ms", "links", "open").alias("on"),
    )
    joined = chains.join(onward, "last_event_id", "left")
    return joined.select(
        "account_id", "first_event_id", "first_ms",
        *[F.coalesce(f"on.{c}", c).alias(c) for c in ("last_event_id", "last_ms")],
        (F.col("links") + F.coalesce("on.links", F.lit(0))).alias("links"),
        F.coalesce("on.open", F.lit(False)).alias("open"),
    )


def rule_match_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of reactions: rule matches followed from event to event until an event starts none.

    An event leads to the earliest end among the matches it starts. There is one row for each event
    that leads on and that no other event leads to. Every round doubles the length of all
    chains, so a chain of a million links takes some twenty rounds.
    """
    matches = rule_attempts(spark, data_dir).where("end_id is not null")
    links = matches.groupBy("account_id", "start_id", "start_t").agg(F.min(F.struct("end_t", "end_id")).alias("to")).select(
        "account_id", F.col("start_id").alias("first_event_id"), F.col("start_t").alias("first_ms"),
        F.col("to.end_id").alias("last_event_id"), F.col("to.end_t").alias("last_ms"),
        F.lit(1).cast("bigint").alias("links"), F.lit(True).alias("open"),
    )
    folder = new_work_dir(spark, "match-chains")
    chains = iterate_table(links, _twice_as_far, F.col("open"), folder)
    # What the loop began with is still stored there.
    led_to = spark.read.schema(links.schema).parquet(f"{folder}/rounds=0/done=false").select(F.col("last_event_id").alias("first_event_id"))
    return chains.join(led_to, "first_event_id", "left_anti").select(
        "account_id", "first_event_id", "last_event_id", "links", (F.col("last_ms") - F.col("first_ms")).alias("elapsed_ms")
    )


def trade_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three patterns from one ordered pass: every sell ('single'), a sell whose next
    event is a buy ('next'), and a sell with the next event of any type
    ('followed')."""
    return _three_patterns(trade_events(spark, data_dir), ("account_id",))


def trade_patterns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three patterns with events grouped by event type, all accounts together.
    Only the sell group can hold a match, so only it is scanned."""
    ev = trade_events(spark, data_dir).where(is_type(trade_order(), "sell"))
    return _three_patterns(ev, ("event_type",)).drop("event_type")


def _three_patterns(ev: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    spec = trade_order(keys)
    d = with_next(ev, spec).where(is_type(spec, "sell"))
    nxt_type = F.col("nxt.event_type")
    rows = F.array(
        F.struct(F.lit("single").alias("pattern"), F.lit(None).cast("long").alias("end_event_id")),
        F.when(
            F.coalesce(nxt_type == F.lit("buy"), F.lit(False)),
            F.struct(F.lit("next").alias("pattern"), F.col("nxt.event_id").alias("end_event_id")),
        ),
        F.when(
            F.col("nxt").isNotNull(),
            F.struct(F.lit("followed").alias("pattern"), F.col("nxt.event_id").alias("end_event_id")),
        ),
    )
    out = d.select(*keys, F.col("event_id").alias("start_event_id"), F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("m"))
    return out.select(F.col("m.pattern").alias("pattern"), *keys, "start_event_id", F.col("m.end_event_id").alias("end_event_id"))


def tumbling_sum(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Events and value total per account per tumbling window of event time."""
    ev = market_events(spark, data_dir).withColumn("event_time", millis_to_timestamp("event_ms"))
    agg = tumbling(
        ev, "event_time", size, ["account_id"],
        [F.count(F.lit(1)).alias("events"), F.sum(F.col("value").cast("long")).alias("total")],
    )
    return agg.select("account_id", "window_start", "window_end", "events", "total")


def with_event_time(spark: SparkSession, data_dir: str, delay_ms: int = 0, chunk: str = "1 minute") -> DataFrame:
    """Event time from ``event_ms`` and whether each event arrived behind the watermark
    (largest earlier-arrived event time minus ``delay_ms``)."""
    ev = market_events(spark, data_dir)
    flagged = late_flags(
        ev,
        ["ingest_ts", "event_id"],
        F.col("event_ms"),
        F.date_trunc(_trunc_unit(chunk), "ingest_ts"),
        delay_ms,
    )
    return flagged.select("event_id", millis_to_timestamp("event_ms").alias("event_time"), "late")


def _trunc_unit(chunk: str) -> str:
    unit = chunk.split()[-1].rstrip("s")
    return {"second": "second", "minute": "minute", "hour": "hour"}[unit]


def _is(event_type: str):
    return lambda event, earlier: event["event_type"] == event_type


def _buy_above_the_last(event: dict, earlier: list[dict]) -> bool:
    return event["event_type"] == "buy" and event["value"] > earlier[-1]["value"]


STAGED_PATTERNS = [
    StagedPattern("churn", [Stage(_is("sell")), Stage(_is("buy"), NEXT), Stage(_is("sell")), Stage(_is("buy"), NEXT)], 60_000),
    StagedPattern("ladder", [
        Stage(_is("buy")), Stage(_buy_above_the_last), Stage(_buy_above_the_last),
        Stage(lambda event, earlier: event["event_type"] == "sell" and event["value"] > earlier[0]["value"], NEXT),
    ], 60_000),
]


def staged_trade_patterns(spark: SparkSession, data_dir: str, patterns: Sequence[StagedPattern] = STAGED_PATTERNS) -> DataFrame:
    """Matches of several many-stage patterns per account, one row for each event of a match.

    By default: accounts that sell and buy back twice, and purchases at rising values that end in a sale."""
    return match_staged(trade_events(spark, data_dir), trade_order(), patterns, "account_id BIGINT")


# DuckDB statements of the results above, over the stored tables as views.
_TRADES = """
WITH e AS (SELECT DISTINCT event_id, account_id, event_type, value, event_ms, ingest_ts FROM market_events),
o AS (
  SELECT *,
    lead(event_id) OVER w AS n_id, lead(event_type) OVER w AS n_type, lead(value) OVER w AS n_value,
    first_value(CASE WHEN event_type = 'buy' THEN event_id END IGNORE NULLS) OVER f AS b_id,
    first_value(CASE WHEN event_type = 'buy' THEN event_ms END IGNORE NULLS) OVER f AS b_ms,
    first_value(CASE WHEN event_type = 'sell' THEN event_id END IGNORE NULLS) OVER f AS s_id
  FROM e
  WINDOW w AS (PARTITION BY account_id ORDER BY event_ms, event_id),
         f AS (PARTITION BY account_id ORDER BY event_ms, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
"""

STORED_TRADES_SQL = "SELECT * FROM market_events"

SELL_EVENTS_SQL = _TRADES + "SELECT account_id, event_id, event_ms, value FROM o WHERE event_type = 'sell'"

SELL_NEXT_BUY_SQL = _TRADES + """
SELECT account_id, event_id AS sell_event_id, n_id AS buy_event_id, value AS sell_value, n_value AS buy_value
FROM o WHERE event_type = 'sell' AND n_type = 'buy'
"""

SELL_LATER_BUY_SQL = _TRADES + """
SELECT account_id, event_id AS sell_event_id, b_id AS buy_event_id FROM o
WHERE event_type = 'sell' AND b_id IS NOT NULL
"""

SELL_SELL_NEXT_BUY_SQL = _TRADES + """
SELECT o.account_id, o.event_id AS first_sell_id, m.event_id AS second_sell_id, m.n_id AS buy_id
FROM o JOIN o AS m ON m.event_id = o.s_id
WHERE o.event_type = 'sell' AND m.n_type = 'buy'
"""

SELL_BUY_WITHIN_5S_SQL = _TRADES + """
SELECT account_id, event_id AS sell_event_id, b_id AS buy_event_id, b_ms - event_ms AS elapsed_ms FROM o
WHERE event_type = 'sell' AND b_id IS NOT NULL AND b_ms < event_ms + 5000
"""

SELL_BUY_TIMEOUTS_5S_SQL = _TRADES + """
SELECT account_id, event_id AS sell_event_id, make_timestamp((event_ms + 5000) * 1000) AS timeout_at FROM o
WHERE event_type = 'sell' AND (b_id IS NULL OR b_ms >= event_ms + 5000)
"""

SELL_BUY_CLOSE_VALUE_SQL = _TRADES + """,
c AS (
  SELECT s.account_id, s.event_id AS sell_event_id, b.event_id AS buy_event_id, b.value - s.value AS delta,
         row_number() OVER (PARTITION BY s.event_id ORDER BY b.event_ms, b.event_id) AS rk
  FROM e s JOIN e b ON b.account_id = s.account_id
   AND (b.event_ms > s.event_ms OR (b.event_ms = s.event_ms AND b.event_id > s.event_id))
   AND b.event_ms < s.event_ms + 5000
  WHERE s.event_type = 'sell' AND b.event_type = 'buy' AND b.value - s.value <= 2)
SELECT account_id, sell_event_id, buy_event_id, CAST(delta AS INTEGER) AS delta FROM c WHERE rk = 1
"""

THREE_SELL_PATTERNS_SQL = _TRADES + """
SELECT 'single' AS pattern, account_id, event_id AS start_event_id, CAST(NULL AS BIGINT) AS end_event_id
FROM o WHERE event_type = 'sell'
UNION ALL
SELECT 'next', account_id, event_id, n_id FROM o WHERE event_type = 'sell' AND n_type = 'buy'
UNION ALL
SELECT 'followed', account_id, event_id, n_id FROM o WHERE event_type = 'sell' AND n_id IS NOT NULL
"""

SELL_PATTERNS_BY_TYPE_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_type, event_ms FROM market_events),
o AS (SELECT *, lead(event_id) OVER (PARTITION BY event_type ORDER BY event_ms, event_id) AS n_id FROM e)
SELECT 'single' AS pattern, event_id AS start_event_id, CAST(NULL AS BIGINT) AS end_event_id
FROM o WHERE event_type = 'sell'
UNION ALL
SELECT 'followed', event_id, n_id FROM o WHERE event_type = 'sell' AND n_id IS NOT NULL
"""

_RULE_MATCHES = """
WITH e AS (SELECT DISTINCT event_id, account_id, event_type, value, event_ms FROM market_events),
c AS (
  SELECT r.rule_id, s.account_id, s.event_id AS start_event_id, b.event_id AS end_event_id,
         r.start_type || '->' || r.end_type AS label, b.value - s.value AS delta,
         row_number() OVER (PARTITION BY r.rule_id, s.event_id ORDER BY b.event_ms, b.event_id) AS rk
  FROM pattern_rules r
  JOIN e s ON s.event_type = r.start_type
  JOIN e b ON b.account_id = s.account_id AND b.event_type = r.end_type
   AND (b.event_ms > s.event_ms OR (b.event_ms = s.event_ms AND b.event_id > s.event_id))
   AND b.event_ms < s.event_ms + r.within_ms
   AND (r.max_delta IS NULL OR b.value - s.value <= r.max_delta)),
m AS (SELECT * FROM c WHERE rk = 1)
"""

RULE_MATCHES_SQL = _RULE_MATCHES + """
SELECT rule_id, account_id, start_event_id, end_event_id, label, CAST(delta AS INTEGER) AS delta FROM m
"""

RULE_TIMEOUTS_SQL = _RULE_MATCHES + """
SELECT r.rule_id, s.account_id, s.event_id AS start_event_id,
       make_timestamp((s.event_ms + r.within_ms) * 1000) AS timeout_at
FROM pattern_rules r JOIN e s ON s.event_type = r.start_type
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.rule_id = r.rule_id AND m.start_event_id = s.event_id)
"""

RULE_REPORT_SQL = _RULE_MATCHES + """,
t AS (
  SELECT m.rule_id, m.account_id, b.event_ms - s.event_ms AS ms,
         row_number() OVER (PARTITION BY m.rule_id ORDER BY b.event_ms - s.event_ms) AS place, count(*) OVER (PARTITION BY m.rule_id) AS n
  FROM m JOIN e s ON s.event_id = m.start_event_id JOIN e b ON b.event_id = m.end_event_id),
d AS (
  SELECT rule_id, count(*) AS matches, count(DISTINCT account_id) AS accounts, min(ms) FILTER (100 * place >= 50 * n) AS median_ms,
         min(ms) FILTER (100 * place >= 95 * n) AS p95_ms FROM t GROUP BY rule_id),
s AS (SELECT r.rule_id, count(e.event_id) AS starts FROM pattern_rules r LEFT JOIN e ON e.event_type = r.start_type GROUP BY r.rule_id)
SELECT s.rule_id, starts, coalesce(matches, 0) AS matches, starts - coalesce(matches, 0) AS timeouts,
       coalesce(accounts, 0) AS accounts, median_ms, p95_ms FROM s LEFT JOIN d USING (rule_id)
"""

MATCH_CHAINS_SQL = _RULE_MATCHES + """,
n AS (
  SELECT m.account_id, m.start_event_id AS a, arg_min(b.event_id, (b.event_ms, b.event_id)) AS b
  FROM m JOIN e b ON b.event_id = m.end_event_id GROUP BY ALL),
w AS (
  WITH RECURSIVE c AS (
    SELECT account_id, a AS first_id, b AS last_id, 1 AS links FROM n WHERE a NOT IN (SELECT b FROM n)
    UNION ALL
    SELECT c.account_id, first_id, n.b, links + 1 FROM c JOIN n ON n.a = c.last_id)
  SELECT account_id, first_id, arg_max(last_id, links) AS last_id, max(links) AS links FROM c GROUP BY ALL)
SELECT w.account_id, first_id AS first_event_id, last_id AS last_event_id, links, z.event_ms - s.event_ms AS elapsed_ms
FROM w JOIN e s ON s.event_id = first_id JOIN e z ON z.event_id = last_id
"""

ACCOUNT_MINUTE_SUMS_SQL = """
WITH e AS (SELECT DISTINCT event_id, account_id, value, event_ms FROM market_events)
SELECT account_id,
       make_timestamp(CAST(floor(event_ms / 60000) AS BIGINT) * 60000000) AS window_start,
       make_timestamp(CAST(floor(event_ms / 60000) AS BIGINT) * 60000000 + 60000000) AS window_end,
       count(*) AS events, CAST(sum(value) AS BIGINT) AS total
FROM e GROUP BY ALL
"""

LATE_AGAINST_ZERO_DELAY_WATERMARK_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_ms, ingest_ts FROM market_events),
w AS (SELECT *, max(event_ms) OVER (ORDER BY ingest_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM e)
SELECT event_id, make_timestamp(event_ms * 1000) AS event_time, coalesce(event_ms < wm, false) AS late FROM w
"""

ship_with_tasks(__name__)
