"""The trailing-period rate alert on a stream of actions.

Actions arrive in delivery order with their event time ``ts``. An action's
trailing count is final once the watermark has passed its ``ts`` (later rows are
newer, or late and dropped and counted as dropped); final counts at or over the
threshold are emitted once. Actions at or before the watermark minus the period
can no longer fall in an open count and are purged, so state holds about
``period + allowed_lateness`` of actions. Copies of an action share its id.

State is kept per hash shard of the alert key: one state entry holds many keys,
and each call counts all of them at once by sorting on (key, time), so the
per-call cost of Python state is paid per shard instead of per key. ``shards``
must stay the same across restarts from one checkpoint. With ``bucket``, state
is further split by time: each action is owned by its bucket and copied, as
context, into the following buckets whose counts can still include it, so one
very hot key spreads over many state entries and tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.keys import composite_key
from eventide.operators.timecols import interval_micros
from eventide.shipping import ship_with_tasks
from eventide.streaming.control import EOI, RunningJob, StreamPaths, keeping, run_event_time_job, with_end_marker

ship_with_tasks(__name__)

DEFAULT_SHARDS = 512
_PACKED = (np.int64, np.int64, np.int64, bool, bool)  # key's position, ts, id, own, done


def _state_schema(keys: Sequence[str]) -> str:
    """The distinct keys of a shard, and its actions as packed arrays, each with its key's position."""
    cols = [f"k{i} ARRAY<STRING>" for i in range(len(keys))]
    return ", ".join(cols + ["code BINARY", "ts BINARY", "ids BINARY", "own BINARY", "done BINARY"])


def _key_codes(key_cols: list[np.ndarray]) -> np.ndarray:
    """Dense codes for key tuples; null equals null."""
    frame = pd.DataFrame({f"k{i}": c for i, c in enumerate(key_cols)})
    return frame.groupby(list(frame.columns), dropna=False, sort=False).ngroup().to_numpy(np.int64)


def _alert_fn(keys: Sequence[str], period_us: int, bucket_us: int | None, threshold: int):
    n_keys = len(keys)
    out_cols = [*keys, "action_id", "ts_us", "count"]

    def fn(group, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        bucket_end_us = None
        if bucket_us:
            if group[-1] is None:
                state.remove()
                return
            bucket_end_us = (int(group[-1]) + 1) * bucket_us
        if state.exists:
            st = state.get
            kcols = [np.array(st[i], dtype=object) for i in range(n_keys)]
            code, ts, ids, own, done = (np.frombuffer(v, t) for v, t in zip(st[n_keys:], _PACKED))
        else:
            kcols = [np.zeros(0, dtype=object) for _ in range(n_keys)]
            code, ts, ids, own, done = (np.zeros(0, t) for t in _PACKED)
        # A busy shard comes in many pieces; they are put together once.
        pieces = [] if state.hasTimedOut else [p[~p[EOI].to_numpy(dtype=bool)] for p in pdfs]
        if pieces := [p for p in pieces if len(p)]:
            new_ids = np.concatenate([p["action_id"].to_numpy(dtype=np.int64, na_value=0) for p in pieces])
            new_ts = np.concatenate([p["ts_us"].to_numpy(dtype=np.int64, na_value=0) for p in pieces])
            new_own = np.concatenate([p["_own"].to_numpy(dtype=bool) for p in pieces]) if bucket_us else np.ones(len(new_ids), bool)
            _, first = np.unique(new_ids, return_index=True)
            first = first[~np.isin(new_ids[first], ids)]
            known = len(kcols[0])
            for i, k in enumerate(keys):
                col = np.concatenate([p[k].to_numpy(dtype=object) for p in pieces])[first]
                kcols[i] = np.concatenate([kcols[i], np.where(pd.isna(col), None, col)])
            codes = _key_codes(kcols)
            code = np.concatenate([codes[:known][code], codes[known:]])
            _, at = np.unique(codes, return_index=True)
            kcols = [c[at] for c in kcols]
            ts, ids = np.concatenate([ts, new_ts[first]]), np.concatenate([ids, new_ids[first]])
            own = np.concatenate([own, new_own[first]])
            done = np.concatenate([done, np.zeros(len(first), bool)])
        if not len(ts):
            state.remove()
            return
        wm_ms = state.getCurrentWatermarkMs()
        wm_us = wm_ms * 1000
        order = np.lexsort((ids, ts, code))
        ts, ids, own, done, code = ts[order], ids[order], own[order], done[order], code[order]
        ready = own & ~done & (ts < wm_us)
        out = None
        if ready.any():
            t0 = int(ts.min())
            span = int(ts.max()) - t0 + period_us + 1
            if int(code.max()) + 1 > (2**62) // span:
                raise OverflowError("too many keys over too long a time in one shard; use more shards")
            comp = code * span + (ts - t0)
            q = comp[ready]
            counts = np.searchsorted(comp, q, side="right") - np.searchsorted(comp, q - period_us, side="right")
            hit = counts >= threshold
            if hit.any():
                rows = {k: kcols[i][code[ready][hit]] for i, k in enumerate(keys)}
                rows.update(action_id=ids[ready][hit], ts_us=ts[ready][hit], count=counts[hit])
                out = pd.DataFrame(rows, columns=out_cols)
            done = done | ready
        # Rows at or before watermark - period are outside every open count.
        keep = ts > wm_us - period_us
        used, code = np.unique(code[keep], return_inverse=True)
        ts, ids, own, done = ts[keep], ids[keep], own[keep], done[keep]
        if not len(ts) or (bucket_end_us is not None and wm_us >= bucket_end_us):
            state.remove()
        else:
            packed = (v.astype(t).tobytes() for v, t in zip((code, ts, ids, own, done), _PACKED))
            state.update((*(c[used].tolist() for c in kcols), *packed))
            # Come back when the watermark moves: pending actions may become
            # final and old ones purgeable.
            state.setTimeoutTimestamp(wm_ms + 1)
        if out is not None:
            yield out

    return fn


def action_alert_stream(
    spark: SparkSession,
    actions: DataFrame,
    paths: StreamPaths,
    keys: Sequence[str] = ("userid", "ip", "action"),
    threshold: int = 10_000,
    period: str = "1 hour",
    allowed_lateness: str = "7 hours",
    bucket: str | None = None,
    shards: int = DEFAULT_SHARDS,
    trigger: dict | None = None,
) -> dict | RunningJob:
    """Run the alert over the streaming ``actions`` until drained; appends
    (action_id, alert_key, ts, count) to ``paths.output``. ``shards`` and
    ``bucket`` set how state is split (see the module notes). Returns the number
    of rows dropped as late, or the running job where ``trigger`` keeps it running."""
    keys = list(keys)
    p = interval_micros(period)
    b = interval_micros(bucket) if bucket is not None else None
    base = actions.select("action_id", *[F.col(k).cast("string").alias(k) for k in keys], "ts")
    src = with_end_marker(spark, base, paths, "ts")
    src = src.withWatermark("ts", keeping(allowed_lateness)).withColumn("ts_us", F.unix_micros("ts"))
    src = src.withColumn("_shard", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(shards)))
    group = ["_shard"]
    if b is not None:
        own = F.floor(F.col("ts_us") / F.lit(b))
        last = F.floor((F.col("ts_us") + F.lit(p - 1)) / F.lit(b))
        src = src.withColumn("_bk", F.explode(F.sequence(own, last))).withColumn("_own", F.col("_bk") == own)
        group.append("_bk")
    schema = ", ".join([f"`{k}` STRING" for k in keys] + ["action_id LONG", "ts_us LONG", "count LONG"])
    fn = _alert_fn(keys, p, b, threshold)
    alerts = src.groupBy(*group).applyInPandasWithState(
        fn, schema, _state_schema(keys), "append", GroupStateTimeout.EventTimeTimeout
    )
    out = alerts.select(
        "action_id",
        composite_key(alerts, keys).alias("alert_key"),
        F.timestamp_micros("ts_us").alias("ts"),
        "count",
    )
    writer = (
        out.writeStream.outputMode("append").format("parquet")
        .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
    )
    return run_event_time_job(spark, writer, paths, trigger)


def read_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema("action_id BIGINT, alert_key STRING, ts TIMESTAMP, count BIGINT").parquet(paths.output)
