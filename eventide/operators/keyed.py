"""User step functions over each key's records in order (keyed process).

A step receives the key's state and one record and returns the new state and
zero or more output rows. On a bounded input Spark hash-partitions by key and
sorts each partition by (key, order); each task then streams through its keys
chunk by chunk, so no key has to fit in memory at once. A key's records are
inherently sequential here: a hot key is one task's sequential scan, which is
why the built-in count windows and running totals use parallel formulations
and this operator is kept for arbitrary user logic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from eventide.shipping import ship_with_tasks

ship_with_tasks(__name__)

State = Any
Step = Callable[[State, dict], tuple[State, list[tuple]]]


def run_steps(rows: pd.DataFrame, init: Callable[[], State], step: Step, state: State | None = None):
    """Apply ``step`` to consecutive rows of one key; returns (state, outputs)."""
    st = init() if state is None else state
    out: list[tuple] = []
    for rec in rows.to_dict("records"):
        st, emitted = step(st, rec)
        out.extend(emitted)
    return st, out


def keyed_process(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    init: Callable[[], State],
    step: Step,
    out_schema: str,
) -> DataFrame:
    """Run ``step`` over each key's rows in ``order_cols`` order, starting from
    ``init()``; returns the emitted rows with ``out_schema``."""
    keys = list(keys)
    out_cols = [f.strip().split()[0] for f in out_schema.split(",")]
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = None
        state = None
        for pdf in batches:
            out: list[tuple] = []
            if not len(pdf):
                continue
            key_frame = pdf[keys]
            change = key_frame.ne(key_frame.shift()).any(axis=1).to_numpy()
            starts = [i for i, c in enumerate(change) if c] + [len(pdf)]
            for a, b in zip(starts[:-1], starts[1:]):
                k = tuple(pdf.iloc[a][keys])
                if k != current_key:
                    current_key, state = k, None
                state, emitted = run_steps(pdf.iloc[a:b], init, step, state)
                out.extend(emitted)
            if out:
                yield pd.DataFrame(out, columns=out_cols)

    return ordered.mapInPandas(run, schema=out_schema)


def count_window_step(size: int = 2) -> tuple[Callable[[], State], Step]:
    """The count-window average as a step: state (count, sum, windows); after every
    ``size`` records emit (key, window_no, sum div size) and start over."""

    def init() -> State:
        return {"count": 0, "sum": 0, "windows": 0}

    def step(state: State, rec: dict) -> tuple[State, list[tuple]]:
        count, total = state["count"] + 1, state["sum"] + int(rec["value"])
        if count < size:
            return {"count": count, "sum": total, "windows": state["windows"]}, []
        windows = state["windows"] + 1
        avg = abs(total) // size * (1 if total >= 0 else -1)
        return {"count": 0, "sum": 0, "windows": windows}, [(rec["key"], windows, avg)]

    return init, step


def running_total_step() -> tuple[Callable[[], State], Step]:
    """Running count and sum per key as a step: after every record emit
    (key, seq, running_count, running_sum)."""

    def init() -> State:
        return {"count": 0, "sum": 0}

    def step(state: State, rec: dict) -> tuple[State, list[tuple]]:
        count, total = state["count"] + 1, state["sum"] + int(rec["value"])
        return {"count": count, "sum": total}, [(rec["key"], rec["seq"], count, total)]

    return init, step
