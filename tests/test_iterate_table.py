"""Loops whose step joins the whole table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators.iterate import iterate_table
from eventide.session import new_work_dir


def _to_parent(active, table):
    parents = table.select(F.col("id").alias("at"), F.col("up").alias("next"))
    return active.join(parents, "at", "left").select("id", "up", F.col("next").alias("at"))


@pytest.fixture(scope="module")
def tree(spark):
    """A path 5 -> 4 -> ... -> 1, a branch 6 -> 3, and a row without a parent."""
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 3), (7, None)]
    return spark.createDataFrame([(i, up, i) for i, up in rows], "id int, up int, at int")


def test_rows_leave_when_the_condition_ends(spark, tree):
    found = iterate_table(tree, _to_parent, F.col("at").isNotNull(), new_work_dir(spark, "t"))
    assert {r["id"]: (r["rounds"], r["done"]) for r in found.collect()} == {
        1: (1, True), 2: (2, True), 3: (3, True), 4: (4, True), 5: (5, True), 6: (4, True), 7: (1, True)}


def test_limit_keeps_unfinished_rows(spark, tree):
    found = iterate_table(tree, _to_parent, F.col("at").isNotNull(), new_work_dir(spark, "t"), max_rounds=2)
    assert {r["id"]: (r["at"], r["rounds"], r["done"]) for r in found.collect()} == {
        1: (None, 1, True), 7: (None, 1, True), 2: (None, 2, True),
        3: (1, 2, False), 4: (2, 2, False), 5: (3, 2, False), 6: (2, 2, False)}


def test_empty_table(spark, tree):
    found = iterate_table(tree.where("id > 99"), _to_parent, F.col("at").isNotNull(), new_work_dir(spark, "t"))
    assert found.collect() == [] and found.columns == ["id", "up", "at", "rounds", "done"]
