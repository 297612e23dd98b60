"""Rule texts evaluated as Spark SQL expressions.

Rules are boolean SQL expressions over a table's columns. They are compiled into
one projection, so every rule is evaluated in a single pass over the data with
whole-stage code generation, and SQL null rules apply. Rule text is trusted
code; it runs with the session's functions, including registered rule functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES_PER_PASS = 500


def load_rules(rules: DataFrame, enabled_col: str | None = "enabled") -> list[dict]:
    """Read a rules table once, at job start. Rule texts become part of the plan."""
    if enabled_col is not None:
        rules = rules.where(F.col(enabled_col))
    return [r.asDict() for r in rules.collect()]


def evaluate_rules(
    df: DataFrame,
    rules: Sequence[dict],
    id_cols: Sequence[str],
    id_field: str = "rule_id",
    expr_field: str = "expr",
) -> DataFrame:
    """One row per input row and rule: ``id_cols``, ``rule_id`` and ``fired`` (true only
    when the expression is true; false and null do not fire)."""
    if not rules:
        return df.select(*id_cols, F.lit(None).cast("string").alias("rule_id"), F.lit(None).cast("boolean").alias("fired")).limit(0)
    if len(rules) > RULES_PER_PASS:  # one pass over the data for every so many rules
        first, rest = rules[:RULES_PER_PASS], rules[RULES_PER_PASS:]
        return evaluate_rules(df, first, id_cols, id_field, expr_field).union(evaluate_rules(df, rest, id_cols, id_field, expr_field))
    # Each rule is a column of one projection; the rows are then unpivoted.
    fired = [F.coalesce(F.expr(r[expr_field]).cast("boolean"), F.lit(False)).alias(f"_rule{i}") for i, r in enumerate(rules)]
    wide = df.select(*id_cols, *fired)
    results = F.array(
        *[F.struct(F.lit(r[id_field]).alias("rule_id"), F.col(f"_rule{i}").alias("fired")) for i, r in enumerate(rules)]
    )
    return wide.select(*id_cols, F.inline(results))
