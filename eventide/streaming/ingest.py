"""Restartable ingestion: bus records to a table.

Records are read from the earliest offset (a Kafka topic, or stored bus records
replayed as files), decoded, validated as ``name,value`` and written from
``foreachBatch``. Malformed records go to a quarantine table with their
coordinates. Each micro-batch is published by a single rename that also records
its batch id, so a batch replayed after a restart is skipped; copies of a record
(same topic, partition and offset) are written once, because rows whose key the
table already holds inside the batch's offset range are left out.

``mode='append'`` appends in batches with bounded retries instead: copies
already in the table are still left out, but a retried write can repeat rows
(at least once).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.parsing import parse_name_value
from eventide.sinks.targets import TableTarget
from eventide.sources.bus import BUS_KEY, utf8_text
from eventide.streaming.control import StreamPaths, ledger_id, run_job

ROWS = "topic STRING, partition INT, offset BIGINT, name STRING, value INT"
QUARANTINE = "topic STRING, partition INT, offset BIGINT, raw STRING"


def parse_records(records: DataFrame, topic: str | None) -> DataFrame:
    """Decode and validate; adds ``name``, ``value`` and ``malformed``."""
    df = records if topic is None else records.where(F.col("topic") == F.lit(topic))
    text = utf8_text("value")
    p = parse_name_value(text)
    return df.select(*BUS_KEY, text.alias("raw"), p["name"].alias("name"), p["value"].alias("value"), p["malformed"].alias("malformed"))


def ingest_topic(
    spark: SparkSession,
    records: DataFrame,
    paths: StreamPaths,
    topic: str = "input-topic",
    mode: str = "exactly_once",
    retries: int = 3,
    checkpoint_interval: str = "5 seconds",
    bounded: bool = True,
    merge_every: int | None = None,
    fail_after_publish: Callable[[int], bool] | None = None,
    fail_before_publish: Callable[[int], bool] | None = None,
) -> StreamingQuery | None:
    """Run the ingestion over the streaming ``records`` (bus schema).

    ``bounded`` runs until the available input is drained; otherwise the query
    keeps running with a ``checkpoint_interval`` trigger and is returned. With ``merge_every``,
    small files are merged after every so many micro-batches. ``fail_before_publish``
    and ``fail_after_publish`` are hooks for failure drills: when one returns true
    for a batch id, the batch fails before its rows are published, or after they
    are published and before Spark records its progress.
    """
    target = TableTarget(spark, paths.output, ROWS)
    quarantine = TableTarget(spark, paths.quarantine, QUARANTINE)
    parsed = parse_records(records, topic)
    row_cols = [c.split()[0] for c in ROWS.split(", ")]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if fail_before_publish is not None and fail_before_publish(batch_id):
            raise RuntimeError(f"failure drill before publishing batch {batch_id}")
        name = ledger_id(batch, batch_id)
        batch = batch.persist()
        try:
            good = batch.where(~F.col("malformed")).select(*row_cols)
            bad = batch.where(F.col("malformed")).select(*BUS_KEY, "raw")
            quarantine.publish_new_once(bad, BUS_KEY, name, "offset", ["topic", "partition"])
            if mode == "append":
                fresh = target.new_rows(good, BUS_KEY, "offset", ["topic", "partition"])
                target.append(fresh, retries)
            else:
                target.publish_new_once(good, BUS_KEY, name, "offset", ["topic", "partition"])
            if fail_after_publish is not None and fail_after_publish(batch_id):
                raise RuntimeError(f"failure drill after publishing batch {batch_id}")
            if merge_every and (batch_id + 1) % merge_every == 0:
                target.merge_parts()
                quarantine.merge_parts()
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
    return run_job(writer, None if bounded else {"processingTime": checkpoint_interval})


def merge_files(spark: SparkSession, paths: StreamPaths) -> None:
    """Merge the small files of the table and of its quarantine, whether the job is running or not."""
    TableTarget(spark, paths.output, ROWS).merge_parts()
    TableTarget(spark, paths.quarantine, QUARANTINE).merge_parts()


def read_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return TableTarget(spark, paths.output, ROWS).read()


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return TableTarget(spark, paths.quarantine, QUARANTINE).read()
