"""Jobs over the stored tables of documents and pages: each is ``job(spark, tables_folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    collocations, decontaminate, exact_dedup, jaccard_join, language_id, licences, line_dedup, main_text, near_dedup, packing,
    term_audit, token_shards, url_rules,
)
from eventide.llm.tokens import default_tokenizer
from eventide.session import new_work_dir
from eventide.sources.tables import read_table

# Hosts and paths whose pages are blocked or allowed whatever the mined rules say.
URL_POLICY = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents", "doc_id BIGINT, text STRING")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group of equal texts of every document; the newest document of a group stays."""
    return exact_dedup.copy_groups(_documents(spark, tables))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licences.find_licences(_documents(spark, tables), licences.known_licences(spark))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near copies of every document; the first document of a group is kept."""
    return near_dedup.near_copy_groups(_documents(spark, tables))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document once lines that many documents share are dropped."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, tables))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read_table(spark, tables, "pages", "page_id BIGINT, url STRING, html STRING"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL, with rules mined from the labelled documents.

    A page's URL names the document it shows by number; a document of low quality or with
    toxic text counts as unwanted.
    """
    pages = read_table(spark, tables, "pages", "page_id BIGINT, url STRING")
    labels = read_table(spark, tables, "labels", "doc_id BIGINT, quality INT, toxic INT")
    shown = pages.select(
        "page_id", F.regexp_extract(url_rules.url_path(F.col("url")), r"/(\d{1,18})\b", 1).try_cast("long").alias("doc_id")
    )
    unwanted = shown.join(labels, "doc_id").select(
        "page_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    )
    return url_rules.judge_urls(pages, unwanted, URL_POLICY)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, whole or edited."""
    items = read_table(spark, tables, "benchmark", "item_id BIGINT, text STRING")
    return decontaminate.find_leaks(_documents(spark, tables), items)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, tables), default_tokenizer())


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, for a quarter of them."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, tables, "documents", "doc_id BIGINT, text STRING, lang STRING")
    model = language_id.train(docs.where(~is_held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def training_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token shards in a shuffled training order; one row a sequence."""
    folder = new_work_dir(spark, "token-shards")
    return token_shards.materialise(_documents(spark, tables), default_tokenizer(), folder)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of documents that share nearly all runs of three words."""
    return jaccard_join.similar_sets(_documents(spark, tables)).select("doc_id", "n_shingles", "component_id")


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which."""
    return term_audit.audit_sources(read_table(spark, tables, "documents", "text STRING, lang STRING, source STRING"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The leading collocations of each language."""
    return collocations.find_collocations(read_table(spark, tables, "documents", "text STRING, lang STRING"))
