"""Trailing-period counts per key: for each row, the rows of its key with time in
``(t - period, t]``, itself included; rows with equal time share a count.

A sliding range frame recomputes its aggregate for every row, which is quadratic
on exactly the busy keys a rate alert looks for. Instead each row enters the
count at ``t`` (+1) and leaves it at ``t + period`` (-1); the count at ``t`` is the
sum of all steps at or before ``t``, a prefix sum.

A prefix sum splits freely: the time axis of each key is cut into buckets, each
summed in its own task. In buckets as long as the period, only rows of the bucket
before can still count, so every row also goes there, without its other columns, and
one shuffle does it all. For a hot key the buckets can be finer; then a small table
with one row per (key, bucket) adds the total of all earlier buckets. Copies of a
record fall into the same bucket and are collapsed in the same shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.timecols import epoch_micros, interval_micros


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[list, list[str]]:
    """(value or default, is-null) column pairs that group nulls together and can
    be joined on with plain equality."""
    exprs, names = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
        exprs += [F.coalesce(F.col(k), default).alias(f"_k{i}"), F.col(k).isNull().alias(f"_n{i}")]
        names += [f"_k{i}", f"_n{i}"]
    return exprs, names


def trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_cols: Sequence[str],
    period: str | int = "1 hour",
    bucket: str | int | None = None,
    out: str = "n",
) -> DataFrame:
    """Add ``out``, the trailing-period count of each row's key.

    ``keys`` may hold nulls; null equals null. Rows sharing ``id_cols`` are copies
    of one record and count once (one of them is returned); without ``id_cols`` every row
    counts, which saves sorting rows that hold no copies. ``bucket`` is how much
    of a key's time axis one task sums, by default the period; set it to a shorter
    time to spread a hot key over more tasks, at the cost of a join.
    """
    keys = list(keys)
    p = interval_micros(period)
    b = interval_micros(bucket) if bucket is not None else p
    ids = [c for c in id_cols if c not in keys]
    if p <= 0 or b <= 0:
        raise ValueError("period and bucket must be positive")
    cols = df.columns
    key_exprs, key_names = _non_null_keys(df, keys)
    staged = df.select("*", *key_exprs, epoch_micros(df, time_col).alias("_t")).where(F.col("_t").isNotNull())
    if bucket is None:
        return _counted_by_period(staged, cols, key_names, ids if id_cols else None, p, out)
    steps = F.array(
        F.struct(F.col("_t").alias("et"), F.lit(1).alias("d")),
        F.struct((F.col("_t") + F.lit(p)).alias("et"), F.lit(-1).alias("d")),
    )
    ev = staged.select("*", F.explode(steps).alias("_e")).select(
        *cols, *key_names, F.col("_e.et").alias("_et"), F.col("_e.d").alias("_d")
    )
    ev = ev.withColumn("_bk", F.floor(F.col("_et") / F.lit(b)))
    part = key_names + ["_bk"]
    ev = ev.repartition(*part)
    ev = ev.dropDuplicates(part + ["_d"] + ids) if id_cols else ev
    within = Window.partitionBy(*part).orderBy("_et").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = ev.withColumn("_s", F.sum("_d").over(within))
    per_bucket = local.groupBy(*part).agg(F.sum("_d").alias("_tot"))
    earlier = Window.partitionBy(*key_names).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*part, F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    counted = local.where(F.col("_d") == 1).join(offsets, on=part, how="inner")
    return counted.select(*cols, (F.col("_s") + F.col("_off")).cast("long").alias(out))


def _counted_by_period(
    staged: DataFrame, cols: Sequence[str], key_names: Sequence[str], ids: Sequence[str] | None, period: int, out: str
) -> DataFrame:
    """The count with buckets as long as the period. A row leaves the count in the next bucket."""
    own = F.floor(F.col("_t") / F.lit(period))
    places = F.array(
        F.struct(own.alias("bk"), F.lit(True).alias("own")), F.struct((own + 1).alias("bk"), F.lit(False).alias("own"))
    )
    here = F.col("_p.own")
    rows = staged.select("*", F.explode(places).alias("_p")).select(
        *[F.col(c) if c in (ids or ()) else F.when(here, F.col(c)).alias(c) for c in cols],
        *key_names, F.col("_p.bk").alias("_bk"), here.alias("_own"),
        F.when(here, F.col("_t")).otherwise(F.col("_t") + F.lit(period)).alias("_et"),
    )
    part = [*key_names, "_bk"]
    rows = rows.repartition(*part)
    rows = rows if ids is None else rows.dropDuplicates([*part, "_own", *ids])
    # Both sums have one order, so one pass over the bucket makes them.
    bucket = Window.partitionBy(*part).orderBy("_et")
    so_far = bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = F.sum(F.when(F.col("_own"), 0).otherwise(1)).over(whole)
    steps = F.sum(F.when(F.col("_own"), 1).otherwise(-1)).over(so_far)
    return rows.withColumn("_n", (carried + steps).cast("long")).where("_own").select(*cols, F.col("_n").alias(out))
