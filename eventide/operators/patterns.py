"""Pattern operators over a keyed, totally ordered event table.

``EventOrder`` says how events are keyed and ordered and how the order is cut
into buckets. The operators return one row per match (or per timed-out attempt)
with the start event's columns and the matched events as struct columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequences import next_match
from eventide.operators.successor import first_successors


@dataclass(frozen=True)
class EventOrder:
    """How events are grouped and ordered.

    ``keys``: the grouping columns (not null). ``order_cols``: a total order within a
    key, its first column the event time as an integer (``time_col``).
    ``bucket_width``: how much of ``time_col`` one task handles for one key.
    ``payload``: columns carried for matched events. ``dedup_cols``: when set,
    rows equal on these columns are copies, collapsed during the first shuffle.
    """

    keys: Sequence[str]
    order_cols: Sequence[str]
    time_col: str
    id_col: str
    type_col: str
    value_col: str
    bucket_width: int
    payload: Sequence[str] = field(default_factory=tuple)
    dedup_cols: Sequence[str] | None = None

    def bucket(self, width: int | None = None) -> Column:
        return F.floor(F.col(self.time_col) / F.lit(width or self.bucket_width))

    def carried(self) -> list[str]:
        return list(dict.fromkeys([self.id_col, self.type_col, self.value_col, self.time_col, *self.payload]))


def is_type(spec: EventOrder, name: str | None) -> Column:
    """Exact type comparison; null never matches. ``None`` matches any event."""
    if name is None:
        return F.lit(True)
    return F.coalesce(F.col(spec.type_col) == F.lit(name), F.lit(False))


def with_next(df: DataFrame, spec: EventOrder, out: str = "nxt") -> DataFrame:
    """Add the very next event of the key."""
    return next_match(
        df, spec.keys, spec.order_cols, spec.bucket(), F.lit(True), spec.carried(), out, spec.dedup_cols
    )


def with_followed_by(df: DataFrame, spec: EventOrder, end_type: str | None, out: str = "fol") -> DataFrame:
    """Add the first later event of type ``end_type`` (any type when None)."""
    return next_match(
        df, spec.keys, spec.order_cols, spec.bucket(), is_type(spec, end_type), spec.carried(), out, spec.dedup_cols
    )


def match_next(df: DataFrame, spec: EventOrder, start: str, end: str) -> DataFrame:
    """Starts whose very next event is ``end``; column ``nxt`` holds it."""
    d = with_next(df, spec)
    return d.where(is_type(spec, start) & F.coalesce(F.col("nxt." + spec.type_col) == F.lit(end), F.lit(False)))


def match_followed_by(df: DataFrame, spec: EventOrder, start: str, end: str | None) -> DataFrame:
    """Starts with a later ``end`` event; column ``fol`` holds the first one."""
    d = with_followed_by(df, spec, end)
    return d.where(is_type(spec, start) & F.col("fol").isNotNull())


def followed_within(df: DataFrame, spec: EventOrder, start: str, end: str, bound: int) -> DataFrame:
    """Every ``start`` event with ``fol`` (first later ``end``) and ``matched``:
    whether that end is strictly within ``bound`` of the start's time."""
    d = with_followed_by(df, spec, end).where(is_type(spec, start))
    within = F.col("fol." + spec.time_col) < F.col(spec.time_col) + F.lit(bound)
    return d.withColumn("matched", F.coalesce(within, F.lit(False)))


def match_composed(df: DataFrame, spec: EventOrder, first: str, middle: str, last: str) -> DataFrame:
    """``first``, followed by the first later ``middle``, then immediately ``last``.

    A failed attempt is not retried from a later middle event. Columns ``mid``
    (the middle event) and ``mid.nxt`` (the event right after it) are added.
    """
    with_nxt = next_match(
        df, spec.keys, spec.order_cols, spec.bucket(), F.lit(True), spec.carried(), "nxt", spec.dedup_cols, keep_bucket=True
    )
    carried = spec.carried() + ["nxt"]
    # Copies were collapsed by the first pass, whose bucket grouping is reused.
    d = next_match(with_nxt, spec.keys, spec.order_cols, "_bk", is_type(spec, middle), carried, "mid")
    return d.where(
        is_type(spec, first) & F.coalesce(F.col("mid.nxt." + spec.type_col) == F.lit(last), F.lit(False))
    )


def match_with_rules(
    df: DataFrame,
    spec: EventOrder,
    rules: Sequence[dict],
    tie_cols: Sequence[str],
    key_ddl: str,
) -> DataFrame:
    """Run start/end rules with a time bound and an optional value condition.

    Each rule is a dict with ``rule_id``, ``start_type``, ``end_type``, ``max_delta``
    (None for no value condition) and ``within`` (in units of ``spec.time_col``).
    The rules are few and known at job start, so they become a literal array and
    each event is expanded only into the rules it takes part in. Returns one row
    per start event and rule: ``rule_id``, the keys, ``start_id``, ``start_t``,
    ``start_v``, ``end_id``, ``end_t`` and ``end_v`` (nulls when no end qualified).
    """
    if not rules:
        raise ValueError("no rules")
    keys = list(spec.keys)
    lit_rules = F.array(
        *[
            F.struct(
                F.lit(r["rule_id"]).cast("string").alias("rule_id"),
                F.lit(r["start_type"]).cast("string").alias("start_type"),
                F.lit(r["end_type"]).cast("string").alias("end_type"),
                F.lit(r["max_delta"]).cast("double").alias("max_delta"),
                F.lit(int(r["within"])).cast("long").alias("within"),
                F.lit(max(int(r["within"]), spec.bucket_width)).cast("long").alias("width"),
            )
            for r in rules
        ]
    )
    typ = F.col(spec.type_col)
    staged = df.select(
        *keys,
        *tie_cols,
        F.col(spec.id_col).alias("_id"),
        F.col(spec.time_col).cast("long").alias("_t"),
        F.col(spec.value_col).cast("double").alias("_v"),
        typ.alias("_type"),
        F.explode(F.filter(lit_rules, lambda r: (r["start_type"] == typ) | (r["end_type"] == typ))).alias("_r"),
    )
    staged = staged.select(
        "*",
        F.col("_r.rule_id").alias("rule_id"),
        (F.col("_r.start_type") == F.col("_type")).alias("_is_start"),
        (F.col("_r.end_type") == F.col("_type")).alias("_is_end"),
        F.col("_r.max_delta").alias("_maxd"),
        F.col("_r.within").alias("_bound"),
        F.floor(F.col("_t") / F.col("_r.width")).alias("_own_part"),
    )
    copies = F.when(
        F.col("_is_end"),
        F.array(
            F.struct(F.col("_own_part").alias("p"), F.lit(True).alias("own")),
            F.struct((F.col("_own_part") - 1).alias("p"), F.lit(False).alias("own")),
        ),
    ).otherwise(F.array(F.struct(F.col("_own_part").alias("p"), F.lit(True).alias("own"))))
    staged = staged.withColumn("_c", F.explode(copies)).select(
        "*", F.col("_c.p").alias("_part"), F.col("_c.own").alias("_own")
    )
    staged = staged.withColumn("_is_start", F.col("_is_start") & F.col("_own")).drop("_r", "_c", "_own_part", "_type")
    start_cols = ["rule_id", *keys, "_id", "_t", "_v"]
    schema = (
        f"rule_id STRING, {key_ddl}, _id BIGINT, _t BIGINT, _v DOUBLE, "
        "_end_id BIGINT, _end_t BIGINT, _end_v DOUBLE"
    )
    found = first_successors(staged, ["rule_id", *keys], tie_cols, start_cols, schema)
    return found.select(
        "rule_id",
        *keys,
        F.col("_id").alias("start_id"),
        F.col("_t").alias("start_t"),
        F.col("_v").alias("start_v"),
        F.col("_end_id").alias("end_id"),
        F.col("_end_t").alias("end_t"),
        F.col("_end_v").alias("end_v"),
    )



def matched_events(
    matches: DataFrame, spec: EventOrder, stages: Sequence[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per matched event: ``keep`` columns, ``match_id`` (the first stage's
    event id), ``stage`` (its name) and the event's ``id``, ``type``, ``time`` and
    ``value``. ``stages`` maps each stage name to the struct column holding its
    event, or to ``""`` for the row's own event (the first stage)."""

    def struct_of(col: str) -> Column:
        prefix = f"{col}." if col else ""
        return F.struct(
            F.col(prefix + spec.id_col).alias("id"),
            F.col(prefix + spec.type_col).alias("type"),
            F.col(prefix + spec.time_col).alias("time"),
            F.col(prefix + spec.value_col).alias("value"),
        )

    rows = F.array(*[F.struct(F.lit(name).alias("stage"), struct_of(col).alias("e")) for name, col in stages])
    out = matches.select(*keep, F.col(spec.id_col).alias("match_id"), F.inline(rows))
    return out.select(*keep, "match_id", "stage", "e.*")
