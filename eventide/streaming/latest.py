"""A table of each name's latest value, kept up to date from a message topic by a running job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.parsing import parse_name_value
from eventide.sinks.targets import KeyedTarget, TableTarget
from eventide.sources.bus import BUS_KEY, utf8_text
from eventide.streaming.control import StreamPaths, ledger_id, run_job
from eventide.streaming.ingest import QUARANTINE

LATEST = "name STRING, value INT, timestamp TIMESTAMP, partition INT, offset BIGINT"


def _latest(spark: SparkSession, paths: StreamPaths) -> KeyedTarget:
    return KeyedTarget(spark, paths.output, LATEST, ["name"], ["timestamp", "partition", "offset"])


def latest_values_stream(
    spark: SparkSession, records: DataFrame, paths: StreamPaths, topic: str = "input-topic", trigger: dict | None = None
) -> StreamingQuery | None:
    """Take up ``name,value`` records of ``topic`` and keep the latest of each name until stopped.

    The latest has the highest timestamp, then partition, then offset, in whatever order records
    arrive. Malformed records go to ``paths.quarantine`` once. Progress is saved every 5 seconds
    unless ``trigger`` says otherwise.
    """
    quarantine, latest = TableTarget(spark, paths.quarantine, QUARANTINE), _latest(spark, paths)
    text = utf8_text("value")
    parsed = records.where(F.col("topic") == topic).select(*BUS_KEY, "timestamp", text.alias("raw"), parse_name_value(text).alias("p"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            quarantine.publish_new_once(batch.where("p.malformed").select(*BUS_KEY, "raw"), BUS_KEY, ledger_id(batch, batch_id), "offset", ["topic", "partition"])
            latest.merge(batch.where("not p.malformed").select("p.name", "p.value", "timestamp", "partition", "offset"))
        finally:
            batch.unpersist()

    return run_job(parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint), trigger or {"processingTime": "5 seconds"})


def read_latest(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest(spark, paths).read()
