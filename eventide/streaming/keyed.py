"""Order-dependent work on a stream whose records arrive out of order.

Where a feed sets no bound to its disorder, a record's place in its key's order is only known once
the input is complete. Until then each micro-batch adds its own records to a table and
nothing is held in memory or rewritten; when the input is closed, the batch operators run over
all records, so a hot key is spread over tasks as it is there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.dedup import one_per_key
from eventide.operators.keyed import State, Step, keyed_process
from eventide.sinks.targets import TableTarget
from eventide.streaming.control import EOI, StreamPaths, ledger_id, run_job, with_end_marker

_MARKER_TIME = "_marker_time"


def ordered_records_stream(
    spark: SparkSession,
    records: DataFrame,
    paths: StreamPaths,
    result: Callable[[DataFrame], DataFrame],
    out_schema: str,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Keep the streaming ``records`` as they arrive; once the input is closed, write ``result`` of all.

    Close the input with ``close_input(spark, paths, "_marker_time")``. Records and result are written
    once each, whatever the micro-batches and restarts.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema.fields)
    kept = TableTarget(spark, f"{paths.root}/records", columns)
    closed = TableTarget(spark, f"{paths.root}/closed", f"{_MARKER_TIME} TIMESTAMP")
    output = TableTarget(spark, paths.output, out_schema)
    marked = with_end_marker(spark, records.withColumn(_MARKER_TIME, F.lit(None).cast("timestamp")), paths, _MARKER_TIME)

    def finish() -> None:
        if closed.parts():
            output.publish_once(result(kept.read()), "all")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = ledger_id(batch, batch_id)
        kept.publish_once(batch.where(~F.col(EOI)).select(records.columns), name)
        end = batch.where(EOI).select(_MARKER_TIME)
        if not end.isEmpty():
            closed.publish_once(end, name)
            if trigger and "availableNow" not in trigger:
                finish()

    query = run_job(marked.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint), trigger)
    if query is None:  # everything available has been read, also what came after the marker
        finish()
    return query


def keyed_process_stream(
    spark: SparkSession,
    records: DataFrame,
    paths: StreamPaths,
    keys: Sequence[str],
    order_cols: Sequence[str],
    init: Callable[[], State],
    step: Step,
    out_schema: str,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """A user step over each key's records in order, as :func:`eventide.operators.keyed.keyed_process`.

    Records that are equal in ``keys`` and ``order_cols`` are copies."""

    def result(rows: DataFrame) -> DataFrame:
        return keyed_process(one_per_key(rows, [*keys, *order_cols]), keys, order_cols, init, step, out_schema)

    return ordered_records_stream(spark, records, paths, result, out_schema, trigger)
