"""Jobs whose results SQL states only in part: rule texts, checked against DuckDB
SQL built from the rules table, and catalogue loads, checked against a
brute-force reading of the feed."""

from __future__ import annotations

import pytest

from eventide.plans import books, payments
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_rules_against_duckdb(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    con = duck(data_dir)
    con.execute("CREATE MACRO is_discount(d, p, l) AS p * d < l")
    rules = con.execute("SELECT rule_id, expr FROM rule_exprs WHERE enabled").fetchall()
    parts = [
        f"SELECT payment_id, '{rid}' AS rule_id, coalesce(CAST(({expr}) AS BOOLEAN), false) AS fired FROM p"
        for rid, expr in rules
    ]
    sql = "WITH p AS (SELECT DISTINCT * FROM payments) " + " UNION ALL ".join(parts)
    assert_same(rows_of_spark(payments.apply_rules(spark, data_dir)), rows_of_duck(con, sql))


def _accepted(con):
    return """
      WITH r AS (SELECT DISTINCT record_no, id, title, authors, year FROM book_feed)
      SELECT * FROM r WHERE coalesce(length(title), 0) <= 100 AND coalesce(length(authors), 0) <= 100
    """


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_loads(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    con = duck(data_dir)
    acc = _accepted(con)
    # The whole inserting (first) or latest record per id, nulls included.
    pick = """
      SELECT id, title, authors, year FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_no {order}) AS rk
        FROM ({acc}) WHERE id IS NOT NULL) WHERE rk = 1"""
    first = rows_of_duck(con, pick.format(order="ASC", acc=acc))
    last = rows_of_duck(con, pick.format(order="DESC", acc=acc))
    null_ids = con.execute(f"SELECT count(*) FROM ({acc}) WHERE id IS NULL").fetchone()[0]
    for job, want in ((books.book_idempotent_load, first), (books.book_upsert_latest, last)):
        got = job(spark, data_dir).select("id", "title", "authors", "year").collect()
        given = [r for r in got if r["id"] >= 0]
        generated = [r["id"] for r in got if r["id"] < 0]
        assert_same(rows_of_spark_rows(given), want)
        assert len(generated) == len(set(generated)) == null_ids


def rows_of_spark_rows(rows):
    from collections import Counter

    from tests.compare import _norm

    return Counter(tuple(_norm(x) for x in r) for r in rows)
