"""Loading the book feed into a keyed catalogue.

The catalogue contract: ``title`` and ``authors`` at most 100 characters (null
allowed), ``id`` generated when absent, ``create_at`` set when a row is written.
Records breaking the contract are quarantined with their reason. Copies of a
record share ``record_no``.

Generated ids come from ``record_no`` and lie at the low end of the number range, where no
sender's ids are, so a replayed load recognises the records it has already written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.conform import check_lengths
from eventide.operators.dedup import one_per_key
from eventide.operators.ordered import running_totals
from eventide.operators.sequences import next_event
from eventide.session import new_work_dir
from eventide.sinks.targets import KeyedTarget, TableTarget
from eventide.sources.tables import read_table

LIMITS = {"title": 100, "authors": 100}
BOOK_COLS = ["id", "title", "authors", "year"]
CATALOGUE_SCHEMA = "id BIGINT, title STRING, authors STRING, year INT, create_at TIMESTAMP, record_no BIGINT"
QUARANTINE_SCHEMA = "record_no BIGINT, id BIGINT, reason STRING"
LOWEST_ID = -(2**63)
VERSION_BUCKET = 65_536  # one task orders a book's records within this many record numbers
FEED_ROW_SCHEMA = "record_no BIGINT, id BIGINT, title STRING, authors STRING, year INT"


def book_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_feed")


def conform(records: DataFrame) -> DataFrame:
    """Records with ``accepted`` and ``reason`` against the catalogue contract."""
    return check_lengths(records, LIMITS)


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: accepted, and why not."""
    checked = conform(one_per_key(book_feed(spark, data_dir), ["record_no"]))
    return checked.select("record_no", "id", "accepted", "reason")


def _quarantine(spark: SparkSession, root: str, checked: DataFrame) -> TableTarget:
    q = TableTarget(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    rejected = checked.where(~F.col("accepted")).select("record_no", "id", "reason")
    q.publish_new_once(rejected, ["record_no"], uuid.uuid4().hex, "record_no")
    return q


def _accepted_with_ids(checked: DataFrame, order: Sequence[str] = ("record_no",)) -> DataFrame:
    """Accepted records; one without an id gets an id of its own from its ``record_no``,
    the same whenever it is delivered."""
    generated = F.lit(LOWEST_ID) + F.abs("record_no")
    accepted = checked.where("accepted").select("record_no", *BOOK_COLS, F.struct(*order).alias("place"))
    return accepted.withColumn("id", F.coalesce("id", generated))


def _first_arrivals(spark: SparkSession, feed: DataFrame, root: str, order: Sequence[str]) -> tuple[TableTarget, DataFrame]:
    """The numbers of all records seen so far, and the new records of ``feed``, checked.

    Of records with one number the first to arrive counts; rejected ones go to the quarantine."""
    seen = TableTarget(spark, f"{root}/records", "record_no BIGINT")
    record = F.struct(*[c for c in feed.columns if c != "record_no"])
    arrived = feed.groupBy("record_no").agg(F.min_by(record, F.struct(*order)).alias("r")).select("record_no", "r.*")
    checked = conform(seen.new_rows(arrived, ["record_no"], "record_no"))
    _quarantine(spark, root, checked)
    return seen, checked


def load_first_wins(
    spark: SparkSession, feed: DataFrame, root: str, retries: int = 5, order: Sequence[str] = ("record_no",)
) -> TableTarget:
    """Idempotent load: each id is inserted once, by its first accepted record in ``order``;
    later records of an id change nothing. Loading again changes nothing.

    Of all records with one number, in this load or earlier ones, the first to arrive counts."""
    target = TableTarget(spark, f"{root}/catalogue", CATALOGUE_SCHEMA)
    seen, checked = _first_arrivals(spark, feed, root, order)
    first = _accepted_with_ids(checked, order).groupBy("id").agg(
        F.min_by(F.struct("record_no", "title", "authors", "year"), "place").alias("r")
    ).select("id", "r.*")
    rows = first.join(target.read().select("id"), on="id", how="left_anti")
    target.append(rows.withColumn("create_at", F.current_timestamp()), retries)
    # Last, so that a load that fails before is done again in full.
    seen.append(checked.select("record_no"), retries)
    return target


def extend_history(
    spark: SparkSession, feed: DataFrame, root: str, retries: int = 5, order: Sequence[str] = ("delivery_no", "record_no")
) -> TableTarget:
    """Add a delivery's accepted records that name a book to its history; :func:`book_versions` reads it.

    All of them are kept, since a late record can split a version or join two. Loading again
    changes nothing."""
    history = TableTarget(spark, f"{root}/history", FEED_ROW_SCHEMA)
    seen, checked = _first_arrivals(spark, feed, root, order)
    # After a load that failed halfway, some may be there already.
    history.append(history.new_rows(checked.where("accepted and id is not null"), ["record_no"], "record_no"), retries)
    seen.append(checked.select("record_no"), retries)
    return history


def book_versions(records: DataFrame) -> DataFrame:
    """Versions of every book: ``id, version, title, authors, year, from_record, to_record``.

    A book's records count in the order of ``record_no``. One that differs from the record before
    it starts a version, which lasts until ``to_record``, null for the current one.
    """
    said = ["title", "authors", "year"]
    # The next record in falling order is the one before.
    falling = records.select("id", "record_no", *said, (-F.col("record_no")).alias("place"))
    told = next_event(falling, ["id"], ["place"], F.floor(F.col("place") / VERSION_BUCKET), said, "before")
    differs = F.col("before").isNull()
    for c in said:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"before.{c}"))
    bucket = F.floor(F.col("record_no") / VERSION_BUCKET)
    numbered = running_totals(told.where(differs).select("id", "record_no", *said), ["id"], ["record_no"], bucket, position="version")
    return next_event(numbered, ["id"], ["record_no"], bucket, [], "after").select(
        "id", F.col("version").cast("int").alias("version"), *said,
        F.col("record_no").alias("from_record"), F.col("after.record_no").alias("to_record"),
    )


def load_last_wins(spark: SparkSession, feed: DataFrame, root: str, retries: int = 5) -> KeyedTarget:
    """Upsert: each id holds its accepted record with the highest ``record_no``; an
    older record never overwrites a newer one, so the result depends only on the
    set of records."""
    target = KeyedTarget(spark, f"{root}/catalogue", CATALOGUE_SCHEMA, ["id"], ["record_no"])
    checked = conform(one_per_key(feed, ["record_no"]))
    _quarantine(spark, root, checked)
    target.merge(_accepted_with_ids(checked).drop("place").withColumn("create_at", F.current_timestamp()), retries)
    return target


def append_load(spark: SparkSession, feed: DataFrame, root: str, retries: int = 3) -> TableTarget:
    """At-least-once append: every accepted stored row is written as delivered."""
    target = TableTarget(spark, f"{root}/appended", FEED_ROW_SCHEMA)
    checked = conform(feed)
    _quarantine(spark, root, one_per_key(checked, ["record_no"]))
    target.append(checked.where("accepted").select("record_no", *BOOK_COLS), retries)
    return target


def book_idempotent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed loaded first-wins into a new catalogue; returns the catalogue."""
    target = load_first_wins(spark, book_feed(spark, data_dir), new_work_dir(spark, "books"))
    return target.read().drop("record_no")


def book_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed merged last-wins into a new catalogue; returns the catalogue."""
    target = load_last_wins(spark, book_feed(spark, data_dir), new_work_dir(spark, "books"))
    return target.read().drop("record_no")


def book_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted stored row appended to a new target; returns the target."""
    return append_load(spark, book_feed(spark, data_dir), new_work_dir(spark, "books")).read()


def book_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivery's records: inserted, already known, repeated or rejected."""
    rows = conform(one_per_key(read_table(spark, data_dir, "book_deliveries"), ["delivery_no", "record_no"]))
    first = rows.groupBy("record_no").agg(F.min("delivery_no").alias("first_delivery"))
    rows = rows.join(first, "record_no").withColumn("repeated", F.col("delivery_no") > F.col("first_delivery"))
    fresh = rows.where("accepted and not repeated")
    place = F.struct("delivery_no", "record_no")
    inserting = fresh.where("id is not null").groupBy("id").agg(F.min(place).alias("inserted_by"))
    # A row without an id has no match here and is a new book.
    rows = rows.join(inserting, "id", "left").withColumn("known", F.coalesce(F.col("inserted_by") != place, F.lit(False)))
    outcome = (
        F.when(F.col("repeated"), "repeated").when(~F.col("accepted"), "rejected").when(F.col("known"), "known").otherwise("inserted")
    )
    return rows.groupBy("delivery_no").agg(
        F.count(F.lit(1)).alias("received"), *[F.count_if(outcome == o).alias(o) for o in ("repeated", "rejected", "known", "inserted")]
    )


# DuckDB statement of conform_to_table, over the stored tables as views.
BOOK_CONTRACT_CHECK_SQL = """
WITH r AS (SELECT DISTINCT record_no, id, title, authors FROM book_feed),
c AS (
  SELECT record_no, id,
         concat_ws(',', CASE WHEN length(title) > 100 THEN 'title_too_long' END,
                        CASE WHEN length(authors) > 100 THEN 'authors_too_long' END) AS why
  FROM r)
SELECT record_no, id, why = '' AS accepted, CASE WHEN why = '' THEN NULL ELSE why END AS reason FROM c
"""

DELIVERY_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT delivery_no, record_no, id, title, authors FROM book_deliveries),
o AS (SELECT *, delivery_no > min(delivery_no) OVER (PARTITION BY record_no) AS repeated,
             coalesce(length(title) > 100, false) OR coalesce(length(authors) > 100, false) AS rejected FROM r),
k AS (SELECT *, NOT repeated AND NOT rejected AND id IS NOT NULL
                AND row_number() OVER (PARTITION BY id, repeated OR rejected ORDER BY delivery_no, record_no) > 1 AS known FROM o)
SELECT delivery_no, count(*) AS received, count(*) FILTER (repeated) AS repeated,
       count(*) FILTER (NOT repeated AND rejected) AS rejected, count(*) FILTER (known) AS known,
       count(*) FILTER (NOT repeated AND NOT rejected AND NOT known) AS inserted
FROM k GROUP BY 1
"""

BOOK_VERSIONS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY record_no ORDER BY delivery_no) AS arrival FROM book_deliveries),
r AS (SELECT * FROM f WHERE arrival = 1 AND id IS NOT NULL AND NOT coalesce(length(title) > 100, false) AND NOT coalesce(length(authors) > 100, false)),
d AS (SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w OR authors IS DISTINCT FROM lag(authors) OVER w
                OR year IS DISTINCT FROM lag(year) OVER w AS starts
      FROM r WINDOW w AS (PARTITION BY id ORDER BY record_no))
SELECT id, row_number() OVER v AS version, title, authors, year, record_no AS from_record, lead(record_no) OVER v AS to_record
FROM d WHERE starts WINDOW v AS (PARTITION BY id ORDER BY record_no)
"""
