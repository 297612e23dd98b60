"""Filter and bag union on orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.setops import filter_like_union
from eventide.sources.tables import read_table


def status_filter_union(spark: SparkSession, data_dir: str, pattern: str = "F%") -> DataFrame:
    """Orders whose status matches ``LIKE pattern``, bag-unioned with all orders."""
    orders = read_table(spark, data_dir, "orders")
    return filter_like_union(orders, "o_orderstatus", pattern)


# DuckDB statement of the result above, over the stored tables as views.
F_STATUS_UNION_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus FROM orders WHERE o_orderstatus LIKE 'F%'
UNION ALL
SELECT o_orderkey, o_custkey, o_orderstatus FROM orders
"""
