"""Exactly-once load of a book feed delivered in batches.

Records are conformed to the catalogue contract; rejects go to a quarantine
table once. Each micro-batch is staged and published together with its batch
record by one rename; a batch already published is skipped on replay, and
records already in the target (a delivery batch sent twice) are left out, so
the target holds each accepted record exactly once. The target itself is a
plain table with no key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.conform import check_lengths
from eventide.plans.books import CATALOGUE_SCHEMA, FEED_ROW_SCHEMA, book_versions, extend_history, load_first_wins
from eventide.sinks.targets import TableTarget
from eventide.streaming.control import StreamPaths, ledger_id, run_job

ROWS = "record_no BIGINT, id BIGINT, title STRING, authors STRING, year INT"
REJECTS = "record_no BIGINT, id BIGINT, reason STRING"
LIMITS = {"title": 100, "authors": 100}


def book_exactly_once_stream(
    spark: SparkSession,
    feed: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    fail_after_publish: Callable[[int], bool] | None = None,
) -> StreamingQuery | None:
    """Load the streaming ``feed``: what is available, or with a ``trigger`` until stopped."""
    target = TableTarget(spark, paths.output, ROWS)
    quarantine = TableTarget(spark, paths.quarantine, REJECTS)
    checked = check_lengths(feed, LIMITS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = ledger_id(batch, batch_id)
        batch = batch.persist()
        try:
            rejects = batch.where(~F.col("accepted")).select("record_no", "id", "reason")
            quarantine.publish_new_once(rejects, ["record_no"], name, "record_no")
            good = batch.where("accepted").select("record_no", "id", "title", "authors", "year")
            target.publish_new_once(good, ["record_no"], name, "record_no")
            if fail_after_publish is not None and fail_after_publish(batch_id):
                raise RuntimeError(f"failure drill after publishing batch {batch_id}")
        finally:
            batch.unpersist()

    return run_job(checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint), trigger)


def read_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return TableTarget(spark, paths.output, ROWS).read()


def _load_deliveries(
    load: Callable[..., TableTarget],
    deliveries: DataFrame,
    paths: StreamPaths,
    trigger: dict | None,
    fail_after_publish: Callable[[int], bool] | None,
) -> StreamingQuery | None:
    """Run an idempotent ``load`` on each batch, so one that runs again after a failure changes nothing."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            load(batch.sparkSession, batch, paths.output, order=("delivery_no", "record_no"))
            if fail_after_publish is not None and fail_after_publish(batch_id):
                raise RuntimeError(f"failure drill after publishing batch {batch_id}")
        finally:
            batch.unpersist()

    return run_job(deliveries.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint), trigger)


def book_first_wins_stream(
    spark: SparkSession,
    deliveries: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    fail_after_publish: Callable[[int], bool] | None = None,
) -> StreamingQuery | None:
    """Load book deliveries into a catalogue as they arrive; each id is inserted by its first record."""
    return _load_deliveries(load_first_wins, deliveries, paths, trigger, fail_after_publish)


def read_catalogue(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return TableTarget(spark, f"{paths.output}/catalogue", CATALOGUE_SCHEMA).read()


def book_history_stream(
    spark: SparkSession,
    deliveries: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    fail_after_publish: Callable[[int], bool] | None = None,
) -> StreamingQuery | None:
    """Extend the history of every book with each delivery; late records take their place in it."""
    return _load_deliveries(extend_history, deliveries, paths, trigger, fail_after_publish)


def read_versions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return book_versions(TableTarget(spark, f"{paths.output}/history", FEED_ROW_SCHEMA).read())
