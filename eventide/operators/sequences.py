"""Event-sequence matching on bounded inputs.

Every event that satisfies a pattern's first stage starts its own attempt, and
attempts may share events. The building block is ``next_match``: for each event,
the nearest later event of the same key (in a total order) that satisfies a
predicate. With an always-true predicate it is the very next event (``next``);
with a stage condition it skips non-matching events (``followed by``).

``next_match`` scans each (key, bucket) of the key's order in reverse, carrying
the nearest matching event seen so far, so no frame runs to the end of the
partition. Events whose match lies beyond their bucket take the first match of
the nearest later bucket from a small per-bucket table. Hot keys therefore
spread over as many tasks as they have buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_match(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column | str,
    predicate: Column,
    payload: Sequence[str],
    out: str,
    dedup_cols: Sequence[str] | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add struct column ``out``: ``payload`` columns of the nearest later event of
    the same key satisfying ``predicate`` (null when there is none).

    ``keys`` must not be null, ``order_cols`` must be unique within a key, and
    ``bucket`` must not decrease along the order. A null predicate is false.
    With ``dedup_cols``, rows equal on them are copies and are collapsed inside
    the same shuffle that groups the buckets (copies share key and bucket).
    ``bucket`` may name a column already holding the bucket (kept by an earlier
    pass with ``keep_bucket``), so a second pass reuses the first one's grouping.
    """
    keys = list(keys)
    fields = list(dict.fromkeys(list(order_cols) + list(payload)))
    ev = F.struct(*[F.col(c) for c in fields])
    # Keys are never null; stating it keeps both branches below identical, so the
    # grouped input is computed once.
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    staged = df.where(not_null)
    if isinstance(bucket, str):
        staged = staged.withColumnRenamed(bucket, "_bk") if bucket != "_bk" else staged
    else:
        staged = staged.withColumn("_bk", bucket)
    if dedup_cols:
        staged = staged.repartition(*[F.col(k) for k in keys], F.col("_bk")).dropDuplicates(
            keys + ["_bk"] + [c for c in dedup_cols if c not in keys]
        )
    staged = staged.withColumn("_hit", F.coalesce(predicate, F.lit(False)))
    reverse = (
        Window.partitionBy(*keys, "_bk")
        .orderBy(*[F.col(c).desc() for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = staged.withColumn("_in", F.last(F.when(F.col("_hit"), ev), ignorenulls=True).over(reverse))
    # Earliest matching event of each bucket (struct min compares order columns
    # first), from the scanned rows so the bucket grouping is reused.
    per_bucket = scanned.groupBy(*keys, "_bk").agg(F.min(F.when(F.col("_hit"), ev)).alias("_first"))
    later = Window.partitionBy(*keys).orderBy(F.col("_bk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *keys, "_bk", F.last("_first", ignorenulls=True).over(later).alias("_after")
    )
    joined = scanned.join(carried, on=keys + ["_bk"], how="left")
    found = F.coalesce(F.col("_in"), F.col("_after"))
    result = joined.withColumn(out, found).drop("_hit", "_in", "_after")
    return result if keep_bucket else result.drop("_bk")


def next_event(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column, payload: Sequence[str], out: str
) -> DataFrame:
    """The very next event of the same key (pattern stage ``next``)."""
    return next_match(df, keys, order_cols, bucket, F.lit(True), payload, out)
