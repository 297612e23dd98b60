"""Batch operators on a stream, run over one stretch of event time after another.

A record may arrive up to ``allowed_lateness`` behind the newest one. Each micro-batch adds its
own records to a table; nothing else is held or rewritten. Once no more records of a stretch
can come, the operator runs over the stretch and over what it reaches before and after it, so
its results equal those over the whole table, and a hot key is spread over tasks as it is there.
Records that no later stretch reaches are dropped when small files are merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.timecols import interval_micros
from eventide.sinks.targets import TableTarget
from eventide.streaming.control import EOI, StreamPaths, ledger_id, run_job, with_end_marker

MARKER_TIME = "_marker_time"
_PROGRESS = "batch BIGINT, newest BIGINT, settled BIGINT, dropped BIGINT"
_FILE_MB = 32  # of kept records, which every stretch reads: enough files for many tasks
_START, _END = -(2**61), 2**61  # before and after any event time, in microseconds

Stretch = Callable[[DataFrame, int, int], DataFrame]


def settled_stream(
    spark: SparkSession,
    records: DataFrame,
    paths: StreamPaths,
    time_us: Column,
    result: Stretch,
    out_schema: str,
    allowed_lateness: str,
    behind: int = 0,
    ahead: int = 0,
    step: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Append ``result(rows, since, until)`` to ``paths.output`` for stretches of at least ``step``.

    ``time_us`` is a record's event time in microseconds. ``result`` returns what belongs to event
    times from ``since`` up to ``until``; ``rows`` also holds the records up to ``behind`` before
    and ``ahead`` after it, repeated deliveries included. Records that arrive too late, or have no time, are
    dropped and counted (:func:`dropped_rows`). Close the input with
    ``close_input(spark, paths, MARKER_TIME)`` to get the results still held back. Micro-batches,
    stops and restarts change nothing in the output.
    """
    late, stride = interval_micros(allowed_lateness), interval_micros(step)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema.fields)
    kept = TableTarget(spark, f"{paths.root}/records", columns.replace("`", ""))
    progress = TableTarget(spark, f"{paths.root}/progress", _PROGRESS)
    closed = TableTarget(spark, f"{paths.root}/closed", f"{MARKER_TIME} TIMESTAMP")
    output = TableTarget(spark, paths.output, out_schema)
    marked = with_end_marker(spark, records.withColumn(MARKER_TIME, F.lit(None).cast("timestamp")), paths, MARKER_TIME)

    def reached(before: int | None = None) -> tuple[int, int]:
        """Newest event time, and the time up to which results are written, before a batch."""
        rows = progress.read() if before is None else progress.read().where(F.col("batch") < before)
        return tuple(rows.agg(F.coalesce(F.max("newest"), F.lit(_START)), F.coalesce(F.max("settled"), F.lit(_START))).first())

    def settle(since: int, until: int, name: str) -> None:
        rows = kept.read().where((time_us >= since - behind) & (time_us < until + ahead))
        output.publish_once(result(rows, since, until), name)

    def finish() -> None:
        if closed.parts() and not output.is_committed("end"):
            settle(reached()[1], _END, "end")
        if closed.parts():  # whatever comes from now on is late
            progress.publish_once(spark.createDataFrame([(-1, _END, _END, 0)], _PROGRESS), "end")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = ledger_id(batch, batch_id)
        newest, settled = reached(batch_id)
        batch = batch.persist()
        try:
            data = batch.where(~F.col(EOI))
            on_time = time_us >= newest - late
            rows, taken, last = data.agg(F.count(F.lit(1)), F.count_if(on_time), F.max(time_us)).first()
            kept.publish_once(data.where(on_time).select(records.columns), name)
            newest = max(newest, _START if last is None else last)
            until = (newest - late - ahead) // stride * stride
            if until > settled and newest < _END:
                settle(settled, until, name)
                # What this batch reads is kept until the next one, so that it can run again.
                kept.merge_parts(_FILE_MB, keep=time_us >= settled - behind)
                progress.merge_parts()
                settled = until
            progress.publish_once(spark.createDataFrame([(batch_id, newest, settled, rows - taken)], _PROGRESS), name)
            end = batch.where(EOI).select(MARKER_TIME)
            if not end.isEmpty():
                closed.publish_once(end, name)
                if trigger and "availableNow" not in trigger:
                    finish()
        finally:
            batch.unpersist()

    query = run_job(marked.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint), trigger)
    if query is None:  # everything available has been read, also what came after the marker
        finish()
    return query


def dropped_rows(spark: SparkSession, paths: StreamPaths) -> int:
    """Records that the job has dropped as too late so far, over all its runs."""
    return TableTarget(spark, f"{paths.root}/progress", _PROGRESS).read().agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0]
