"""Line-oriented text input: one string record per line.

A directory of text files replaces a socket feed: it can be read in parallel and
replayed after a failure. Lines are split on ``\\n`` only; a carriage return
directly before the newline is part of the terminator and is removed, while any
other character, including a lone carriage return inside a line, is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _strip_cr(df: DataFrame) -> DataFrame:
    return df.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of a directory of UTF-8 text files: column ``value``."""
    return _strip_cr(spark.read.option("lineSep", "\n").text(path))


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a replayable stream over the directory."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _strip_cr(reader.text(path))
