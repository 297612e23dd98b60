"""Discount rules and rule texts over payments and line items."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.decimal_rules import discount_eligible, register_rule_functions
from eventide.operators.dedup import one_per_key
from eventide.operators.rules import evaluate_rules, load_rules
from eventide.sources.tables import read_table


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_key(read_table(spark, data_dir, "payments"), ["payment_id"])


def discount_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """``is_discount(discount, price, spend_limit)`` for every payment, evaluated
    through the registered rule function."""
    register_rule_functions(spark)
    return payments(spark, data_dir).select(
        "payment_id", F.expr("is_discount(discount, price, spend_limit)").alias("eligible")
    )


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled rule text against every payment, in one pass: which rules fire."""
    register_rule_functions(spark)
    rules = load_rules(read_table(spark, data_dir, "rule_exprs"))
    return evaluate_rules(payments(spark, data_dir), rules, ["payment_id"])


def payment_rule_report(spark: SparkSession, data_dir: str, functions: Mapping[str, Callable] | None = None) -> DataFrame:
    """Per merchant, rule and currency: the payments for which the rule fires, and their amount.

    ``functions`` are further functions that rule texts may call by name, best made with
    ``pandas_udf``; a null argument reaches them as a null. Currencies are reported in upper case without
    outer spaces."""
    register_rule_functions(spark)
    for name, function in (functions or {}).items():
        spark.udf.register(name, function)
    rules = load_rules(read_table(spark, data_dir, "rule_exprs"))
    fired = evaluate_rules(payments(spark, data_dir), rules, ["merchant_id", "currency", "price"]).where("fired")
    currency = F.upper(F.trim("currency")).alias("currency")
    sums = fired.groupBy("merchant_id", "rule_id", currency).agg(F.count(F.lit(1)).alias("payments"), F.sum("price").alias("amount"))
    severity = F.broadcast(spark.createDataFrame([(r["rule_id"], r["severity"]) for r in rules], "rule_id STRING, severity STRING"))
    return sums.join(severity, "rule_id").select("merchant_id", "rule_id", "currency", "severity", "payments", "amount")


def lineitem_discount_rule(spark: SparkSession, data_dir: str, limit: str = "100") -> DataFrame:
    """Line items whose price (2 places) times discount (4 places) is strictly below ``limit``."""
    li = read_table(spark, data_dir, "lineitem")
    price = F.round(F.col("l_extendedprice").cast("decimal(38,10)"), 2)
    rate = F.round(F.col("l_discount").cast("decimal(38,10)"), 4)
    keep = discount_eligible(rate, price, F.lit(Decimal(limit)))
    return li.where(F.coalesce(keep, F.lit(False))).select("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount")


# DuckDB statements of the results above, over the stored tables as views.
PAYMENT_DISCOUNT_ELIGIBILITY_SQL = """
SELECT DISTINCT payment_id, price * discount < spend_limit AS eligible FROM payments
"""

LINEITEMS_UNDER_DISCOUNT_LIMIT_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount FROM lineitem
WHERE round(CAST(l_extendedprice AS DECIMAL(38,10)), 2) * round(CAST(l_discount AS DECIMAL(38,10)), 4) < 100
"""
