"""Prepares the documents table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns those it keeps, with
their columns; the last one returns the packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from eventide.llm.jobs import is_held_out
from eventide.llm.tokens import default_tokenizer
from eventide.llm.work import saved, temporary_tables
from eventide.session import new_work_dir
from eventide.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.

    Texts without a letter go, and so do texts whose best language is less likely than
    ``LEAST_LANGUAGE_SCORE``. Short and mixed texts score low too, so the bound is low.
    """
    model = language_id.train(docs.where(~is_held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    rejected = found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return docs.join(saved(rejected.select("doc_id"), "rejected-languages"), "doc_id", "left_anti").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The newest document of every group of equal texts."""
    groups = saved(exact_dedup.copy_groups(docs).where("not kept").select("doc_id"), "exact-copies")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    groups = saved(near_dedup.near_copy_groups(docs, percent=80).where("not kept").select("doc_id"), "near-copies")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited copies of items included."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark", "item_id BIGINT, text STRING"))
    leaking = saved(leaks.select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048 tokens."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", dissimilar_texts),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back.

    The tables that a stage needs in between are deleted once its result is written. Rows without a
    ``doc_id`` pass the first four stages unchecked and are left out by the last.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
