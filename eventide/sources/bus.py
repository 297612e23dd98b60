"""Message bus records: topic, partition, offset, key and value bytes, timestamp.

``read_bus_topic`` reads a Kafka topic from the earliest offset (it needs the
Kafka connector on the classpath); ``decode_bus_records`` works on any DataFrame
with the bus columns, so stored copies of a topic go through the same code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUS_KEY = ["topic", "partition", "offset"]


def read_bus_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Read one topic from its earliest offset. Offsets live in the stream's
    checkpoint, so no consumer group is needed."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def utf8_text(column: str) -> Column:
    """Bytes as UTF-8 text. Invalid sequences read as U+FFFD, so that one broken record
    can't stop a job; null stays null and empty bytes give an empty string."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def decode_bus_records(records: DataFrame, topic: str | None = None, dedup: bool = True) -> DataFrame:
    """Keep one topic (all when None), one row per record, key and value as text.

    Copies of a record share (topic, partition, offset); on a bounded input they
    are collapsed. Bytes are decoded by :func:`utf8_text`.
    """
    df = records
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    if dedup:
        df = df.dropDuplicates(BUS_KEY)
    return df.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "timestamp",
    )
