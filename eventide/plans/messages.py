"""Message bus records: decoding, parsing, redelivery audit and windowed sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import parse_name_value
from eventide.operators.windows import tumbling
from eventide.sources.bus import BUS_KEY, decode_bus_records
from eventide.sources.tables import read_table

DEFAULT_TOPIC = "input-topic"


def bus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bus records, as a topic reader delivers them (copies included)."""
    return read_table(spark, data_dir, "topic_messages")


def topic_source(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One topic's records, key and value decoded as UTF-8 text."""
    return decode_bus_records(bus_records(spark, data_dir), topic)


def parsed_records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Every record (of ``topic``, or all) parsed as ``name,value``, malformed flagged."""
    decoded = decode_bus_records(bus_records(spark, data_dir), topic)
    parsed = decoded.withColumn("_p", parse_name_value(F.col("value")))
    return parsed.select(
        *BUS_KEY,
        F.col("_p.name").alias("name"),
        F.col("_p.value").alias("value"),
        F.col("_p.malformed").alias("malformed"),
        "timestamp",
    )


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """All topics' records parsed into (name, 32-bit value), malformed ones flagged."""
    return parsed_records(spark, data_dir).drop("timestamp")


def replayed_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per record (distinct topic, partition, offset)."""
    return bus_records(spark, data_dir).groupBy(*BUS_KEY).agg(F.count(F.lit(1)).alias("deliveries"))


def message_value_windows(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, size: str = "5 seconds") -> DataFrame:
    """Well-formed records of ``topic`` summed per name per window of message time."""
    ok = parsed_records(spark, data_dir, topic).where(~F.col("malformed"))
    return tumbling(
        ok,
        "timestamp",
        size,
        ["name"],
        [F.count(F.lit(1)).alias("records"), F.sum(F.col("value").cast("long")).alias("total")],
    )


# DuckDB statements of the results above, over the stored tables as views.
_PARSED = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_messages),
d AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM r),
p AS (
  SELECT *, CASE WHEN v IS NOT NULL AND strpos(v, ',') > 0
                  AND regexp_full_match(split_part(v, ',', 2), '[+-]?[0-9]+')
                  AND TRY_CAST(split_part(v, ',', 2) AS INTEGER) IS NOT NULL
            THEN true ELSE false END AS ok
  FROM d)
"""

BUS_RECORD_PARSE_SQL = _PARSED + """
SELECT topic, "partition", "offset",
       CASE WHEN ok THEN split_part(v, ',', 1) END AS name,
       CASE WHEN ok THEN CAST(split_part(v, ',', 2) AS INTEGER) END AS value,
       NOT ok AS malformed
FROM p
"""

NAME_VALUE_WINDOW_SUMS_SQL = _PARSED + """
SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) * 5000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) * 5000000 + 5000000) AS window_end,
       split_part(v, ',', 1) AS name, count(*) AS records,
       CAST(sum(CAST(split_part(v, ',', 2) AS INTEGER)) AS BIGINT) AS total
FROM p WHERE ok AND topic = 'input-topic'
GROUP BY ALL
"""

DELIVERIES_PER_RECORD_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries FROM topic_messages GROUP BY ALL
"""

DECODED_TOPIC_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM topic_messages WHERE topic = 'input-topic'
"""
