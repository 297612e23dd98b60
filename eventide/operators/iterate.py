"""Feedback iteration of a row-local step.

A record is stepped, tested, and fed back while the test holds; the step runs at
least once (a do-while loop), and never more than ``max_rounds`` times. Spark
plans have no cycles and a job per round would be slow, so the loop runs inside
each task: ``iterate_until`` folds built-in expressions in each row (the fold
runs first for ``first_rounds`` steps, and only records still looping continue);
``iterate_until_arrays`` loops numpy steps over the records of an Arrow batch
that are still active, which is much faster when steps are many. A step that needs other
rows, such as a join, takes the whole table: ``iterate_table`` runs one job a round and
stores each round.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.shipping import ship_with_tasks

ship_with_tasks(__name__)

Step = Callable[[Column], Column]


def _fold(state: Column, rounds: int, step: Step, keep_going: Step) -> Column:
    def body(acc: Column, _i: Column) -> Column:
        nxt = step(acc["value"])
        return F.when(acc["done"], acc).otherwise(
            F.struct(
                nxt.alias("value"),
                (acc["rounds"] + 1).alias("rounds"),
                (~F.coalesce(keep_going(nxt), F.lit(False))).alias("done"),
            )
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), state, body)


def iterate_until(
    value: Column,
    step: Step,
    keep_going: Step,
    max_rounds: int = 1000,
    first_rounds: int = 64,
) -> Column:
    """Struct ``(value, rounds INT, done BOOLEAN)`` after iterating ``step``.

    ``value`` is replaced by ``step(value)`` and fed back while ``keep_going`` holds,
    at most ``max_rounds`` times. ``done`` is false when the limit stopped it. A
    null value gives null.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    first = min(first_rounds, max_rounds)
    start = F.struct(value.alias("value"), F.lit(0).alias("rounds"), F.lit(False).alias("done"))
    after_first = _fold(start, first, step, keep_going)
    if first == max_rounds:
        result = after_first
    else:
        result = F.when(after_first["done"], after_first).otherwise(
            _fold(after_first, max_rounds - first, step, keep_going)
        )
    return F.when(value.isNull(), F.lit(None)).otherwise(result)


ArrayStep = Callable[[np.ndarray], np.ndarray]


def iterate_until_arrays(
    value: Column,
    step: ArrayStep,
    keep_going: ArrayStep,
    max_rounds: int = 1000,
) -> Column:
    """The same do-while iteration with ``step`` and ``keep_going`` written on numpy
    arrays, for integer values. Each Arrow batch is iterated round by round over
    the records still looping, so a record stops costing anything once it exits
    and no round is a Spark job. Returns ``(value LONG, rounds INT, done BOOLEAN)``;
    a null value gives null."""
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")

    @F.pandas_udf("value LONG, rounds INT, done BOOLEAN")
    def run(values: pd.Series) -> pd.DataFrame:
        present = values.notna().to_numpy()
        v = values.fillna(0).to_numpy(dtype=np.int64).copy()
        rounds = np.zeros(len(v), dtype=np.int32)
        active = present.copy()
        for _ in range(max_rounds):
            idx = np.flatnonzero(active)
            if not len(idx):
                break
            nv = step(v[idx])
            v[idx] = nv
            rounds[idx] += 1
            active[idx] = keep_going(nv)
        done = present & ~active
        out = pd.DataFrame({"value": v, "rounds": rounds, "done": done})
        out["value"] = out["value"].astype("Int64")
        out.loc[~present, "value"] = pd.NA
        out["rounds"] = out["rounds"].astype("Int32")
        out.loc[~present, "rounds"] = pd.NA
        out["done"] = out["done"].astype("boolean")
        out.loc[~present, "done"] = pd.NA
        return out

    return run(value)


TableStep = Callable[[DataFrame, DataFrame], DataFrame]


def iterate_table(rows: DataFrame, step: TableStep, keep_going: Column, folder: str, max_rounds: int = 1000) -> DataFrame:
    """The do-while iteration of a step over a whole table; adds ``rounds INT`` and ``done BOOLEAN``.

    ``step`` takes the rows still looping and the whole table, finished rows included, and returns
    the looping rows with their new values. Rows for which ``keep_going`` is not true then leave the
    loop. ``done`` is false where ``max_rounds`` stopped it. Every round is written to ``folder``, a
    new folder that all executors can reach, so plans stay short and a lost executor costs one round
    at most. The result reads from there.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    schema = T.StructType([*rows.schema.fields, T.StructField("rounds", T.IntegerType()), T.StructField("done", T.BooleanType())])
    leaves = ~F.coalesce(keep_going, F.lit(False))

    def after(n: int) -> tuple[DataFrame, DataFrame]:
        stored = rows.sparkSession.read.schema(schema).parquet(folder)
        return stored.where(~F.col("done") & (F.col("rounds") == n)), stored.where(F.col("done") | (F.col("rounds") == n))

    rows.write.parquet(f"{folder}/rounds=0/done=false")
    active, table = after(0)
    for n in range(1, max_rounds + 1):
        if active.isEmpty():
            break
        stepped = step(active.select(rows.columns), table.select(rows.columns)).select(rows.columns)
        stepped.withColumn("done", leaves).write.partitionBy("done").parquet(f"{folder}/rounds={n}")
        active, table = after(n)
    return table
