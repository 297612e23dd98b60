"""Order-dependent per-key computations that stay parallel on hot keys.

A position or a running total within a key needs every earlier row of the key.
Partitioning by key alone puts a hot key in one task, so the key's order is cut
into buckets (a monotone function of the order, such as ``seq div 65536`` or the
hour of a timestamp). Each bucket is numbered and summed on its own; a small
per-bucket table gives each bucket the count and sums of all earlier buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    sums: Mapping[str, Column] | None = None,
    position: str = "position",
    dedup_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``position`` (1-based rank within the key in ``order_cols`` order) and, for
    each ``name -> column`` of ``sums``, the running sum up to and including the row.

    ``keys`` must not be null and ``order_cols`` must be unique within a key.
    ``bucket`` must not decrease along the order. With ``dedup_cols``, rows equal on them
    are copies and are collapsed in the shuffle that groups the buckets.
    """
    keys = list(keys)
    sums = dict(sums or {})
    staged = df.withColumn("_bk", bucket)
    # Stated here, so that both uses below read the same grouped rows.
    staged = staged.where(" and ".join(f"`{c}` is not null" for c in [*keys, "_bk"]))
    staged = staged.repartition(*keys, "_bk")
    if dedup_cols:
        staged = staged.dropDuplicates([*keys, "_bk", *[c for c in dedup_cols if c not in keys]])
    for name, c in sums.items():
        staged = staged.withColumn(f"_v_{name}", c)
    inner = (
        Window.partitionBy(*keys, "_bk")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = staged.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_bk").orderBy(*order_cols)))
    for name in sums:
        local = local.withColumn(f"_s_{name}", F.sum(f"_v_{name}").over(inner))
    aggs = [F.count(F.lit(1)).alias("_c")] + [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
    # Summed from the numbered rows so the bucket grouping is reused.
    per_bucket = local.groupBy(*keys, "_bk").agg(*aggs)
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        "_bk",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_oc"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_os_{n}") for n in sums],
    )
    joined = local.join(offsets, on=keys + ["_bk"], how="inner")
    out = joined.withColumn(position, (F.col("_rn") + F.col("_oc")).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_s_{name}") + F.col(f"_os_{name}"))
    return out.select(*df.columns, position, *sums.keys())


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    value: Column,
    size: int = 2,
    dedup_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Cut each key's rows, in order, into consecutive groups of ``size``.

    Returns one row per complete group: the keys, ``window_no`` (1-based) and
    ``total`` (sum of ``value`` over the group). An incomplete last group is
    dropped. Groups are summed with a partial aggregation, so a hot key's groups
    spread over all reducers.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    keys = list(keys)
    ranked = running_totals(df.withColumn("_val", value), keys, order_cols, bucket, dedup_cols=dedup_cols)
    grouped = ranked.withColumn("window_no", F.floor((F.col("position") - 1) / F.lit(size)) + 1)
    agg = grouped.groupBy(*keys, "window_no").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_val").alias("total")
    )
    return agg.where(F.col("_n") == size).select(*keys, F.col("window_no").cast("long"), "total")
