"""The discount rule and its registration as a SQL function for rule texts.

``is_discount(discount, price, limit)`` is true when ``price * discount < limit``,
computed in exact decimal arithmetic; equality is not eligible and any null
gives null. The argument types leave room for every digit of the product within
Spark's 38, so the comparison is exact for rates of up to 12 decimals, prices of up
to 4 and limits of up to 16.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession

PRICE_TYPE = "decimal(20,4)"
RATE_TYPE = "decimal(16,12)"
LIMIT_TYPE = "decimal(38,16)"


def discount_eligible(discount: Column, price: Column, limit: Column) -> Column:
    """``price * discount < limit`` on exact decimals."""
    return (price.cast(PRICE_TYPE) * discount.cast(RATE_TYPE)) < limit.cast(LIMIT_TYPE)


def register_rule_function(
    spark: SparkSession, name: str, params: Sequence[tuple[str, str]], returns: str, body: str
) -> None:
    """Make ``name(params...)`` callable from rule texts and SQL in this session.

    ``params`` are (name, SQL type) pairs and ``body`` a SQL expression over them.
    It is a SQL function, so it is inlined into the plan and compiled with the
    rest of the query rather than called row by row.
    """
    if not name.isidentifier() or any(not p.isidentifier() for p, _ in params):
        raise ValueError("function and parameter names must be identifiers")
    signature = ", ".join(f"{p} {t}" for p, t in params)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS {returns} RETURN {body}"
    )


def register_rule_functions(spark: SparkSession) -> None:
    """Register the rule functions rule texts may call: ``is_discount``."""
    register_rule_function(
        spark,
        "is_discount",
        [("discount", RATE_TYPE), ("price", PRICE_TYPE), ("lim", LIMIT_TYPE)],
        "BOOLEAN",
        "price * discount < lim",
    )
