"""Keyed numeric records: count windows, running totals, feedback iteration,
row maps and routing. Records are (key, seq, value); ``seq`` is the record's
position in its key's stream and copies share (key, seq)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedup import one_per_key
from eventide.operators.iterate import iterate_until_arrays
from eventide.operators.ordered import count_windows, running_totals
from eventide.operators.setops import route
from eventide.sources.tables import read_table

# One task numbers at most this many consecutive positions of one key.
SEQ_BUCKET = 1 << 16


def keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_values")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (key, seq), null values left out."""
    return one_per_key(keyed_values(spark, data_dir).where(F.col("value").isNotNull()), ["key", "seq"])


def seq_bucket(bucket: int = SEQ_BUCKET):
    return F.floor(F.col("seq") / F.lit(bucket))


def average_windows(values: DataFrame, size: int = 2) -> DataFrame:
    """Per key, in seq order, the integer average of each complete group of ``size``; nulls and copies left out."""
    groups = count_windows(values.where("value is not null"), ["key"], ["seq"], seq_bucket(), F.col("value"), size, ["key", "seq"])
    return groups.select("key", "window_no", F.expr(f"total div {int(size)}").alias("avg"))


def totals_so_far(values: DataFrame) -> DataFrame:
    """Per key, in seq order, the running count and running sum after each record; nulls and copies left out."""
    ranked = running_totals(
        values.where("value is not null"), ["key"], ["seq"], seq_bucket(), {"running_sum": F.col("value")}, "running_count", ["key", "seq"]
    )
    return ranked.select("key", "seq", "running_count", "running_sum")


def count_window_average(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """Averages of the stored values in groups of ``size``."""
    return average_windows(keyed_values(spark, data_dir), size)


def running_total_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of the stored values."""
    return totals_so_far(keyed_values(spark, data_dir))


def countdown_values(spark: SparkSession, data_dir: str, max_rounds: int = 1000) -> DataFrame:
    """Each value stepped by ``v - 1`` and fed back while positive, at most
    ``max_rounds`` steps: the exit value, rounds taken and whether it finished."""
    it = iterate_until_arrays(F.col("value"), lambda v: v - 1, lambda v: v > 0, max_rounds=max_rounds)
    return records(spark, data_dir).select(
        "key",
        "seq",
        it["value"].alias("exit_value"),
        it["rounds"].cast("int").alias("rounds"),
        it["done"].alias("finished"),
    )


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``value + 1`` for every stored row; null stays null."""
    return keyed_values(spark, data_dir).select("key", "seq", (F.col("value") + 1).alias("next_value"))


def filter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row tagged 'positive' (value > 0) or 'non_positive' (the rest, null included)."""
    return route(keyed_values(spark, data_dir), F.col("value") > 0, "positive", "non_positive")


# DuckDB statements of the results above, over the stored tables as views.
_RECORDS = "WITH r AS (SELECT DISTINCT key, seq, value FROM keyed_values WHERE value IS NOT NULL)"

PAIR_AVERAGES_SQL = _RECORDS + """,
n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM r),
g AS (SELECT key, (rn - 1) // 2 + 1 AS window_no, count(*) AS c, sum(value) AS s FROM n GROUP BY ALL)
SELECT key, CAST(window_no AS BIGINT) AS window_no,
       CAST(CASE WHEN s >= 0 THEN s // 2 ELSE -((-s) // 2) END AS BIGINT) AS avg
FROM g WHERE c = 2
"""

RUNNING_COUNT_AND_SUM_SQL = _RECORDS + """
SELECT key, seq,
       count(*) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM r
"""

COUNTDOWN_EXITS_SQL = _RECORDS + """
SELECT key, seq,
       CASE WHEN value <= 1 THEN value - 1 WHEN value <= 1000 THEN 0 ELSE value - 1000 END AS exit_value,
       CAST(CASE WHEN value <= 1 THEN 1 WHEN value <= 1000 THEN value ELSE 1000 END AS INTEGER) AS rounds,
       value <= 1000 AS finished
FROM r
"""

INCREMENTED_VALUES_SQL = "SELECT key, seq, value + 1 AS next_value FROM keyed_values"

SIGN_BRANCHES_SQL = """
SELECT key, seq, value, CASE WHEN value > 0 THEN 'positive' ELSE 'non_positive' END AS branch FROM keyed_values
"""


def keyed_process_count_windows(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """The count-window average written as a user step function with per-key state
    (count, sum), run by the generic keyed process operator."""
    from eventide.operators.keyed import count_window_step, keyed_process

    init, step = count_window_step(size)
    return keyed_process(records(spark, data_dir), ["key"], ["seq"], init, step, "key LONG, window_no LONG, avg LONG")
