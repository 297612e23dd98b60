"""Stored tables read with declared schemas.

Declaring the schema means no inference pass over the files, a stable column
order, and the same schema for a bounded read and a replayed stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import table_path

# Declared schemas of the tables the jobs read, in Spark DDL.
SCHEMAS: dict[str, str] = {
    "user_actions": (
        "action_id BIGINT, userid STRING, ip STRING, phone STRING, action STRING, "
        "ts TIMESTAMP, received_at TIMESTAMP"
    ),
    "market_events": (
        "event_id BIGINT, account_id BIGINT, event_type STRING, value INT, "
        "event_ms BIGINT, ingest_ts TIMESTAMP"
    ),
    "topic_messages": (
        "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
        "timestamp TIMESTAMP, timestampType INT"
    ),
    "text_lines": "line_id BIGINT, arrived_at TIMESTAMP, source STRING, line STRING",
    "keyed_values": "key BIGINT, seq BIGINT, value BIGINT",
    "payments": (
        "payment_id BIGINT, merchant_id BIGINT, price DECIMAL(18,2), discount DECIMAL(9,4), "
        "spend_limit DECIMAL(18,2), currency STRING, created_at TIMESTAMP"
    ),
    "book_feed": (
        "record_no BIGINT, batch_no BIGINT, id BIGINT, title STRING, authors STRING, "
        "year INT, sent_at TIMESTAMP"
    ),
    "book_deliveries": (
        "delivery_no BIGINT, delivered_at TIMESTAMP, record_no BIGINT, id BIGINT, title STRING, authors STRING, year INT"
    ),
    "pattern_rules": (
        "rule_id STRING, start_type STRING, end_type STRING, max_delta INT, within_ms BIGINT"
    ),
    "rule_exprs": "rule_id STRING, expr STRING, severity STRING, enabled BOOLEAN",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE"
    ),
    "documents": "doc_id BIGINT, text STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING",
    "lineitem": (
        "l_orderkey BIGINT, l_linenumber INT, l_extendedprice DOUBLE, l_discount DOUBLE"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a stored table as a bounded input.

    With a declared schema only the declared columns are read (the Parquet scan
    prunes the rest); tables without one are read with their stored schema.
    """
    ddl = schema if schema is not None else SCHEMAS.get(name)
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    schema: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay stored Parquet files as a stream.

    Files are taken oldest first; with ``max_files_per_trigger`` each micro-batch
    reads that many files, so a folder of time-ordered files replays in order.
    """
    ddl = schema if schema is not None else SCHEMAS[name]
    reader = spark.readStream.schema(ddl).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
