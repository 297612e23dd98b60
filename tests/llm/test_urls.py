"""URL parsing, policy rules and mined rules; hosts and labels are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.llm.jobs import URL_POLICY
from eventide.llm import jobs
from eventide.llm.url_rules import judge_urls

EXPECTED = {
    "https://WWW.Example.NET/en/7?x=/y#z": ("www.example.net", "/en/7", "example.net/en/", "allow"),
    "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
    "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://a.b.org/fr/x": ("a.b.org", "/fr/x", "org/fr/", "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.com?u=http://x.net/": ("example.com", "", None, "allow"),
    "http://example.com#/de/": ("example.com", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://casino.example.com/win/big": ("casino.example.com", "/win/big", None, "block"),
    "http://casino.example.com/news": ("casino.example.com", "/news", None, "allow"),
    "http://casino.net/win/1": ("casino.net", "/win/1", "net/", "block"),
}
from tests.conftest import data_root


def test_verdicts(spark):
    urls = list(EXPECTED)
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    # Only the host word and the path word together go with unwanted pages.
    for k in range(60):
        rows += [(1000 + k, f"http://casino.example.com/win/{k}", "x"), (2000 + k, f"http://casino.example.com/news/{k}", "x"), (3000 + k, f"http://shop.example.com/win/{k}", "x")]
    pages = spark.createDataFrame(rows + [(None, "http://example.net/en/", "x")], "page_id bigint, url string, tokens string")
    labels = spark.createDataFrame([(i, i < 2000) for i, _, _ in rows if i >= 1000] + [(1, None), (None, True)], "page_id bigint, unwanted boolean")
    found = judge_urls(pages, labels, URL_POLICY).collect()
    assert len(found) == len(rows) + 1
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert {u: got[i] for i, u in enumerate(urls)} == EXPECTED
    assert {got[i][3] for i in got if i and 1000 <= i < 2000} == {"block"}
    assert {got[i][3] for i in got if i and i >= 2000} == {"allow"}


def test_small_host_among_many_urls(spark):
    url = F.when(F.col("id") < 20, F.concat(F.lit("http://casino.example.com/"), "id")).otherwise(F.concat(F.lit("http://h"), F.col("id") % 500, F.lit(".example.com/"), "id"))
    pages = spark.range(15_000).select(F.col("id").alias("page_id"), url.alias("url"))
    labels = pages.select("page_id", (F.col("page_id") < 20).alias("unwanted"))
    blocked = judge_urls(pages, labels, []).where("verdict = 'block'")
    assert sorted(r["page_id"] for r in blocked.collect()) == list(range(20))


def test_no_labels_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://example.com/x")], "page_id bigint, url string")
    labels = spark.createDataFrame([], "page_id bigint, unwanted boolean")
    assert [r["verdict"] for r in judge_urls(pages, labels, URL_POLICY).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), labels, URL_POLICY).count() == 0


def test_long_paths_that_urls_share(spark):
    """30 unwanted URLs of one made-up site with 25 words in common, among harmless ones."""
    path = "/".join(f"word{chr(97 + k)}" for k in range(25))
    rows = [(i, f"http://bad.example/{path}/page-{chr(97 + i)}x") for i in range(26)] + [(100 + i, f"http://good.example/{path}") for i in range(40)]
    rows += [(200, f"http://bad.example/{path}/new"), (201, None), (202, "http://other.example/no-number")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    labels = spark.createDataFrame([(i, i < 100) for i, _ in rows if i < 200], "page_id bigint, unwanted boolean")
    blocked = {r["page_id"] for r in judge_urls(pages, labels, []).where("verdict = 'block'").collect()}
    assert blocked == {*range(26), 200}


def test_stored_pages(spark):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root()}/{folder}"
        pages = spark.read.parquet(f"{tables}/pages.parquet")
        verdicts = jobs.url_verdicts(spark, tables)
        assert verdicts.count() == pages.count() and verdicts.where("verdict is null").isEmpty()
