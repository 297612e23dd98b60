"""Word counts over text lines and documents.

Words are split on single spaces as described in ``eventide.functions.text``.
Counting groups by (window, word) with a partial aggregation before the shuffle,
so very frequent words cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import words
from eventide.operators.setops import repeat_like
from eventide.operators.windows import tumbling
from eventide.sources.tables import read_table


def _word_rows(df: DataFrame, text_col: str, *keep: str) -> DataFrame:
    return df.select(*keep, F.explode(words(F.col(text_col))).alias("word"))


def count_words_per_window(lines: DataFrame, text_col: str, time_col: str, size: str = "5 seconds") -> DataFrame:
    """Occurrences of each word per tumbling window of ``time_col``."""
    return tumbling(
        _word_rows(lines, text_col, time_col), time_col, size, ["word"], [F.count(F.lit(1)).alias("count")]
    )


def windowed_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Each word's count per 5-second window of line arrival time."""
    lines = read_table(spark, data_dir, "text_lines").select("arrived_at", "line")
    return count_words_per_window(lines, "line", "arrived_at", size)


def document_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Each word's count per 5-second window, a document arriving at the epoch plus
    ``doc_id`` seconds."""
    docs = read_table(spark, data_dir, "documents").select(
        F.timestamp_seconds("doc_id").alias("arrived_at"), "text"
    )
    return count_words_per_window(docs, "text", "arrived_at", size)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all documents."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return _word_rows(docs, "text").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence: line_id, 0-based position, word."""
    lines = read_table(spark, data_dir, "text_lines").select("line_id", "line")
    return lines.select("line_id", F.posexplode(words(F.col("line"))).alias("position", "word"))


def word_filter_union(spark: SparkSession, data_dir: str, pattern: str = "F%") -> DataFrame:
    """A (count, word) table of all lines, named by position, with the rows whose
    word matches ``LIKE pattern`` bag-unioned onto the whole table."""
    lines = read_table(spark, data_dir, "text_lines").select("line")
    counted = _word_rows(lines, "line").groupBy("word").agg(F.count(F.lit(1)))
    # Columns are named by position, as a tuple stream becomes a table.
    table = counted.toDF("word", "count").select("count", "word")
    return repeat_like(table, "word", pattern)


# DuckDB statements of the results above, over the stored tables as views.
LINE_WORDS_PER_WINDOW_SQL = """
WITH s AS (SELECT arrived_at AS t, line AS src FROM text_lines),
w AS (SELECT t, CASE WHEN rtrim(src, ' ') = '' AND src <> '' THEN [] ELSE string_split(rtrim(src, ' '), ' ') END AS ws FROM s),
u AS (SELECT t, unnest(ws) AS word FROM w)
SELECT make_timestamp(CAST(floor(epoch_us(t) / 5000000) AS BIGINT) * 5000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(t) / 5000000) AS BIGINT) * 5000000 + 5000000) AS window_end,
       word, count(*) AS count
FROM u GROUP BY ALL
"""

DOCUMENT_WORDS_PER_WINDOW_SQL = """
WITH w AS (
  SELECT doc_id, CASE WHEN text IS NULL THEN [] WHEN rtrim(text, ' ') = '' AND text <> '' THEN []
                      ELSE string_split(rtrim(text, ' '), ' ') END AS ws
  FROM documents),
u AS (SELECT doc_id, unnest(ws) AS word FROM w)
SELECT make_timestamp(CAST(floor(doc_id / 5) AS BIGINT) * 5000000) AS window_start,
       make_timestamp(CAST(floor(doc_id / 5) AS BIGINT) * 5000000 + 5000000) AS window_end,
       word, count(*) AS count
FROM u GROUP BY ALL
"""

DOCUMENT_WORD_TOTALS_SQL = """
WITH w AS (
  SELECT CASE WHEN text IS NULL THEN [] WHEN rtrim(text, ' ') = '' AND text <> '' THEN []
              ELSE string_split(rtrim(text, ' '), ' ') END AS ws
  FROM documents)
SELECT word, count(*) AS count FROM (SELECT unnest(ws) AS word FROM w) GROUP BY ALL
"""

LINE_WORD_POSITIONS_SQL = """
WITH w AS (
  SELECT line_id, CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []
                       ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM text_lines)
SELECT line_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word FROM w
"""

CAPITAL_F_WORD_UNION_SQL = """
WITH w AS (
  SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM text_lines),
c AS (SELECT count(*) AS count, word FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word)
SELECT count, word FROM c WHERE word LIKE 'F%'
UNION ALL
SELECT count, word FROM c
"""
