"""The history of catalogue books, loaded delivery by delivery."""

from __future__ import annotations

import pytest

from eventide.plans.books import BOOK_VERSIONS_SQL, book_versions, extend_history
from eventide.session import new_work_dir
from eventide.sources.tables import read_table
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck

SCHEMA = "delivery_no BIGINT, record_no BIGINT, id BIGINT, title STRING, authors STRING, year INT"


def _versions(df):
    return [(r["id"], r["version"], r["title"], r["from_record"], r["to_record"]) for r in df.orderBy("id", "version").collect()]


def test_late_records_split_and_join_versions(spark):
    root = new_work_dir(spark, "history")

    def load(*rows):
        return extend_history(spark, spark.createDataFrame([(*r, None, 2000) for r in rows], SCHEMA), root).read()

    records = load((1, 10, 1, "a"), (1, 30, 1, "a"), (1, 200_000, 1, "b"), (1, 5, None, "no book"), (1, 7, 2, None))
    assert _versions(book_versions(records)) == [(1, 1, "a", 10, 200_000), (1, 2, "b", 200_000, None), (2, 1, None, 7, None)]
    late = [(2, 20, 1, "b"), (2, 8, 2, None), (2, 40, 1, "x" * 101), (2, 30, 1, "comes again")]
    for _ in range(2):  # loading a delivery again changes nothing
        records = load(*late)
        assert _versions(book_versions(records)) == [
            (1, 1, "a", 10, 20), (1, 2, "b", 20, 30), (1, 3, "a", 30, 200_000), (1, 4, "b", 200_000, None), (2, 1, None, 7, None)]
    # A rejected number stays rejected.
    assert load((3, 40, 1, "short")).count() == 6
    rejects = spark.read.parquet(f"{root}/quarantine/data/*").collect()
    assert [(r["record_no"], r["reason"]) for r in rejects] == [(40, "title_too_long")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_loads_match_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    deliveries, root = read_table(spark, data_dir, "book_deliveries"), new_work_dir(spark, "history")
    for part in ("delivery_no <= 12", "delivery_no > 12"):
        history = extend_history(spark, deliveries.where(part), root)
    assert_same(rows_of_spark(book_versions(history.read())), rows_of_duck(duck(data_dir), BOOK_VERSIONS_SQL))
