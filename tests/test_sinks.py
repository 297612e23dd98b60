"""Table targets and catalogue loads: replays, retries and reruns."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventide.plans.books import CATALOGUE_SCHEMA, load_first_wins, load_last_wins, append_load
from eventide.sinks.targets import KeyedTarget, TableTarget

FEED = "record_no BIGINT, batch_no BIGINT, id BIGINT, title STRING, authors STRING, year INT, sent_at TIMESTAMP"


def _feed(spark):
    # Sample book records: ids 101..104, one repeated id with a new title, one
    # record without an id, one title over the limit and one delivered twice.
    rows = [
        (1, 1, 101, "Alpha, first", "Ann", 2019),
        (2, 1, 102, "Beta", "Bo, Cy", 2018),
        (3, 1, 103, "Gamma ü", "Di", 2017),
        (4, 2, 104, "Delta", "Ed", 2017),
        (5, 2, 101, "Alpha, second", "Ann", 2020),
        (6, 2, None, "No id", None, None),
        (7, 3, 105, "x" * 101, "Fa", 2001),
        (4, 2, 104, "Delta", "Ed", 2017),
    ]
    return spark.createDataFrame([r + (None,) for r in rows], FEED)


def test_publish_once_skips_replays(spark):
    root = tempfile.mkdtemp()
    t = TableTarget(spark, root + "/t", "k BIGINT, v STRING")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k BIGINT, v STRING")
    assert t.publish_once(df, "7")
    assert not t.publish_once(df, "7")
    assert t.read().count() == 2
    again = spark.createDataFrame([(2, "b"), (3, "c"), (3, "c")], "k BIGINT, v STRING")
    t.publish_new_once(again, ["k"], "8", "k")
    assert sorted(r[0] for r in t.read().collect()) == [1, 2, 3]
    t.append(df)
    t.append(df)
    assert t.read().count() == 7


def test_first_wins_load_is_idempotent(spark):
    root = tempfile.mkdtemp()
    feed = _feed(spark)
    t = load_first_wins(spark, feed, root)
    first = sorted((r["id"], r["title"]) for r in t.read().collect())
    ids = [i for i, _ in first]
    assert (101, "Alpha, first") in first and len(ids) == len(set(ids)) == 5
    generated = [i for i in ids if i not in (101, 102, 103, 104)]
    assert len(generated) == 1 and generated[0] < 0
    load_first_wins(spark, feed, root)
    assert sorted((r["id"], r["title"]) for r in t.read().collect()) == first
    q = TableTarget(spark, root + "/quarantine", "record_no BIGINT, id BIGINT, reason STRING").read()
    assert [(r["record_no"], r["reason"]) for r in q.collect()] == [(7, "title_too_long")]


def test_last_wins_load(spark):
    root = tempfile.mkdtemp()
    feed = _feed(spark)
    t = load_last_wins(spark, feed, root)
    got = {r["id"]: r["title"] for r in t.read().collect()}
    assert got[101] == "Alpha, second" and len(got) == 5
    # An older record replayed later never overwrites the newer one.
    load_last_wins(spark, feed.where(F.col("record_no") == 1), root)
    assert {r["id"]: r["title"] for r in t.read().collect()} == got


def test_later_deliveries_keep_every_book_and_reject(spark):
    """Record 2 has no id; a later delivery brings books whose ids follow the first ones. Made-up rows."""
    schema = "record_no BIGINT, id BIGINT, title STRING, authors STRING, year INT"
    first = spark.createDataFrame([(1, 11, "A", "x", 1), (2, None, "B", "x", 2), (3, 5, "C" * 101, "x", 3)], schema)
    later = spark.createDataFrame([(4, 12, "D", "x", 4), (5, 13, "E" * 101, "x", 5), (2, None, "B", "x", 2)], schema)
    for load in (load_first_wins, load_last_wins):
        root = tempfile.mkdtemp()
        load(spark, first, root)
        books = load(spark, later, root).read()
        assert sorted(r["title"] for r in books.collect()) == ["A", "B", "D"]
        rejects = TableTarget(spark, root + "/quarantine", "record_no BIGINT, id BIGINT, reason STRING").read()
        assert sorted(r["record_no"] for r in rejects.collect()) == [3, 5]


def test_append_load_repeats(spark):
    root = tempfile.mkdtemp()
    feed = _feed(spark)
    t = append_load(spark, feed, root)
    assert t.read().count() == 7
    append_load(spark, feed, root)
    assert t.read().count() == 14
    assert CATALOGUE_SCHEMA.startswith("id BIGINT")


def test_a_second_writer_loses_no_rows_unnoticed(spark):
    root = tempfile.mkdtemp()
    t = TableTarget(spark, root + "/t", "k BIGINT")
    first, second = (t._stage(spark.createDataFrame([(k,)], "k BIGINT")) for k in (1, 2))
    assert t._publish(first, f"{t.path}/data/v1")
    assert not t._publish(second, f"{t.path}/data/v1")
    assert [r["k"] for r in t.read().collect()] == [1]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    t = KeyedTarget(spark, tempfile.mkdtemp() + "/t", "k BIGINT, at BIGINT, v STRING", ["k"], ["at"], buckets=8)
    rows = spark.range(100).selectExpr("id AS k", "5 AS at", "'first' AS v")
    t.merge(rows)
    before = t._newest()
    for at, v in ((4, "older"), (6, "newer"), (7, "newest")):
        t.merge(spark.createDataFrame([(3, at, v)], "k BIGINT, at BIGINT, v STRING"))
    after = KeyedTarget(spark, t.path, t.schema, ["k"], ["at"])._newest()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert {r["k"]: r["v"] for r in t.read().collect()} == {k: "newest" if k == 3 else "first" for k in range(100)}


def _numbered(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "k BIGINT")


def _values(target):
    return sorted(r[0] for r in target.read().collect())


def test_merged_parts_keep_rows_and_skip_replays(spark):
    t = TableTarget(spark, tempfile.mkdtemp() + "/t", "k BIGINT")
    for n in range(4):
        t.publish_once(_numbered(spark, n), f"query-{n}")
    t.publish_once(_numbered(spark, 10), "all")
    before = t.read()
    assert t.merge_parts() and len(t.parts()) == 1
    assert _values(t) == sorted(r[0] for r in before.collect()) == [0, 1, 2, 3, 10]  # an open reader still works
    other = TableTarget(spark, t.path, t.schema)
    for batch in ("query-0", "query-3", "all"):
        assert not t.publish_once(_numbered(spark, 99), batch) and not other.publish_once(_numbered(spark, 99), batch)
    assert other.publish_once(_numbered(spark, 4), "query-4")
    assert t.merge_parts() and not t.merge_parts()
    assert len(other.parts()) == 1 and _values(other) == [0, 1, 2, 3, 4, 10]
    assert not other.publish_once(_numbered(spark, 99), "query-2")


def test_only_one_of_two_merges_counts(spark, monkeypatch):
    t = TableTarget(spark, tempfile.mkdtemp() + "/t", "k BIGINT")
    for n in range(3):
        t.publish_once(_numbered(spark, n), f"query-{n}")
    slow, stage = TableTarget(spark, t.path, t.schema), TableTarget._stage

    def staged_late(self, df):
        folder = stage(self, df)
        if self is slow:  # another merge ends while this one has written its rows
            assert t.merge_parts()
        return folder

    monkeypatch.setattr(TableTarget, "_stage", staged_late)
    assert not slow.merge_parts()
    assert _values(t) == _values(slow) == [0, 1, 2]


def test_merge_that_breaks_off_changes_nothing(spark, monkeypatch):
    t = TableTarget(spark, tempfile.mkdtemp() + "/t", "k BIGINT")
    for n in range(3):
        t.publish_once(_numbered(spark, n), f"query-{n}")

    def broken(self, staged, final):
        raise OSError("lost")

    with monkeypatch.context() as m:
        m.setattr(TableTarget, "_publish", broken)
        try:
            t.merge_parts()
        except OSError:
            pass
    assert _values(t) == [0, 1, 2] and len(t.parts()) == 3
    assert t.merge_parts(keep=F.col("k") > 0) and _values(t) == [1, 2]
