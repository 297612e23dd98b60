"""Running a stream over a replayable input, and closing that input.

Append-mode windows and event-time state only emit once the watermark passes
them, and a finished input never moves the watermark further. Each job
therefore also reads a control folder it owns; ``close_input`` drops one marker
row there whose event time lies beyond any data, so the next run flushes every
open window and expires every open attempt. Data rows are never late relative
to the marker's watermark because the marker comes last.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

# Beyond any data time, and still within the range pandas timestamps can hold.
END_OF_INPUT = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
EOI = "_end_of_input"


@dataclass
class StreamPaths:
    """Folders one streaming job owns: its checkpoint, output and control input."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def with_end_marker(spark: SparkSession, data: DataFrame, paths: StreamPaths, time_col: str) -> DataFrame:
    """Union ``data`` with the job's control input; adds boolean column ``_end_of_input``.

    ``time_col`` must be a TIMESTAMP column of ``data``; other columns of a marker
    row are null.
    """
    _mkdirs(spark, paths.control)
    control = spark.readStream.schema(f"`{time_col}` TIMESTAMP").parquet(paths.control)
    cols = [F.col(c) for c in data.columns]
    marked = data.select(*cols, F.lit(False).alias(EOI))
    marker = control.select(
        *[
            F.col(time_col) if c == time_col else F.lit(None).cast(data.schema[c].dataType).alias(c)
            for c in data.columns
        ],
        F.lit(True).alias(EOI),
    )
    return marked.unionByName(marker)


def close_input(spark: SparkSession, paths: StreamPaths, time_col: str) -> None:
    """Mark the end of input for the job using ``paths``."""
    marker = spark.createDataFrame([(END_OF_INPUT,)], f"`{time_col}` TIMESTAMP")
    marker.coalesce(1).write.mode("append").parquet(paths.control)


def ledger_id(batch: DataFrame, batch_id: int) -> str:
    """Name under which a ``foreachBatch`` writer commits a batch: batch numbers start again
    with every new checkpoint, so the query that owns the checkpoint is part of it."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}-{batch_id}"


def keeping(lateness: str) -> str:
    """Watermark delay that keeps events up to ``lateness`` behind, that bound included.

    Spark drops rows at the watermark as well as those behind it."""
    return f"{lateness} 1 millisecond"


def drain(query: StreamingQuery) -> None:
    """Process everything available, including the batch that acts on the last
    watermark move, then stop."""
    try:
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


class LateRows(StreamingQueryListener):
    """Counts the rows that stateful operators drop as late, over every batch of every query."""

    def __init__(self) -> None:
        self.dropped: dict[str, int] = {}
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        run = str(p.runId)
        self.dropped[run] = self.dropped.get(run, 0) + sum(int(op.numRowsDroppedByWatermark) for op in p.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def of(self, query: StreamingQuery, wait_s: float = 10.0) -> int:
        """Rows that ``query`` dropped so far. A stopped query has reported all its batches
        once its end is reported."""
        run, until = str(query.runId), time.monotonic() + wait_s
        while not query.isActive and run not in self.ended and time.monotonic() < until:
            time.sleep(0.05)
        return self.dropped.get(run, 0)


def run_job(writer, trigger: dict | None) -> StreamingQuery | None:
    """Start ``writer``; finish the available input with the default trigger, keep running with
    any other and return the query, whose ``stop()`` ends it."""
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger and "availableNow" not in trigger:
        return query
    drain(query)
    return None


@dataclass
class RunningJob:
    """A stream that takes up new input until it is stopped."""

    query: StreamingQuery
    late: LateRows

    @property
    def dropped_late_rows(self) -> int:
        return self.late.of(self.query)

    def stop(self) -> None:
        self.query.stop()


def run_event_time_job(spark: SparkSession, writer, paths: StreamPaths, trigger: dict | None) -> dict | RunningJob:
    """Start ``writer``. With the default trigger, finish the available input, record the number
    of rows dropped as late and return it; any other trigger keeps running and returns the job."""
    late = LateRows()
    spark.streams.addListener(late)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger and "availableNow" not in trigger:
        return RunningJob(query, late)
    try:
        drain(query)
        metrics = {"dropped_late_rows": late.of(query)}
    finally:
        spark.streams.removeListener(late)
    record_metrics(spark, paths, metrics)
    return metrics


def record_metrics(spark: SparkSession, paths: StreamPaths, metrics: dict) -> None:
    """Append one row of run metrics (such as rows dropped as late) to the job's
    ``metrics`` table, so they can be reported after the run and across restarts."""
    row = {k: int(v) for k, v in metrics.items()}
    ddl = ", ".join(f"{k} BIGINT" for k in row) + ", recorded_at TIMESTAMP"
    df = spark.createDataFrame([(*row.values(), dt.datetime.now(dt.timezone.utc))], ddl)
    df.coalesce(1).write.mode("append").parquet(paths.metrics)


def read_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.metrics)
