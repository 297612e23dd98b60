"""Tables written once in the work folder and read by later steps of the same job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_work_dir


_made: list[list[str]] = []  # folders written since each open ``temporary_tables``


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`saved` wrote inside the block at its end.

    Operators return results that still read such tables, so write or collect a result inside the block.
    """
    made: list[str] = []
    _made.append(made)
    try:
        yield
    finally:
        _made.remove(made)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and return it read back.

    It cuts the lineage: a lost executor costs the reading tasks only, and steps that
    use the table twice don't compute it twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    if _made:
        _made[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that operators on texts read, as ``doc_id`` and ``text``.

    A row without an id can't be referred to and is left out.
    """
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
