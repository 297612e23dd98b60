"""Writes to a SQL database through Spark's JDBC data source.

Connection details come from the caller. Appends are batched (``batchsize``
rows per statement batch) and the whole write is retried a bounded number of
times, which makes it at-least-once: a retried write can repeat rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventide.sinks.retry import with_retries


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 100,
    retries: int = 3,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if column_types:
        props["createTableColumnTypes"] = column_types

    def write() -> None:
        df.write.mode("append").jdbc(url, table, properties=props)

    with_retries(write, retries)
