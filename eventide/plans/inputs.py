"""Inputs shared by several jobs, with delivered copies collapsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedup import distinct_rows, one_per_key
from eventide.operators.patterns import EventOrder
from eventide.operators.timecols import epoch_micros
from eventide.sources.tables import read_table

# Trades: one task handles one account's minute of event time.
TRADE_BUCKET_MS = 60_000
# Shared events: one task handles one user's hour.
EVENT_BUCKET_US = 3_600_000_000


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action feed; copies share ``action_id``."""
    return read_table(spark, data_dir, "user_actions")


def market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade events, one row per ``event_id``."""
    return one_per_key(read_table(spark, data_dir, "market_events"), ["event_id"])


def trade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade events as delivered, copies included; pattern operators collapse the
    copies (``trade_order().dedup_cols``) in the shuffle that groups the events."""
    return read_table(spark, data_dir, "market_events")


def trade_order(keys: tuple[str, ...] = ("account_id",), bucket_ms: int = TRADE_BUCKET_MS) -> EventOrder:
    """Trades keyed by ``keys`` and ordered by (event_ms, event_id); copies share
    ``event_id``."""
    return EventOrder(
        keys=keys,
        order_cols=("event_ms", "event_id"),
        time_col="event_ms",
        id_col="event_id",
        type_col="event_type",
        value_col="value",
        bucket_width=bucket_ms,
        dedup_cols=("event_id",),
    )


def shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared event table: identical rows once, rows without time or user left
    out, plus ``t_us`` (microseconds since the epoch) for ordering and bounds."""
    raw = read_table(spark, data_dir, "events")
    df = distinct_rows(raw, ["event_id", "ts", "user_id", "event_type", "value"])
    df = df.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return df.withColumn("t_us", epoch_micros(df, "ts"))


def shared_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared events as stored (identical rows included), rows without time or user
    left out, plus ``t_us``; pattern operators collapse identical rows."""
    raw = read_table(spark, data_dir, "events")
    df = raw.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return df.withColumn("t_us", epoch_micros(df, "ts"))


def event_order(bucket_us: int = EVENT_BUCKET_US) -> EventOrder:
    """Shared events keyed by user, ordered by (ts, event_id, event_type, value);
    identical rows are copies."""
    return EventOrder(
        keys=("user_id",),
        order_cols=("t_us", "event_id", "event_type", "value"),
        time_col="t_us",
        id_col="event_id",
        type_col="event_type",
        value_col="value",
        bucket_width=bucket_us,
        dedup_cols=("event_id", "ts", "user_id", "event_type", "value"),
    )
