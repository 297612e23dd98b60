"""Exact copies of texts, found by comparing lists of chunk identifiers.

A text is cut into chunks where its content says so: after the first line end past
``CHUNK_MIN`` characters, or at ``CHUNK_MAX`` characters. A chunk's identifier is its 64-bit
hash. Identifiers are verified by grouping the distinct chunk texts, so each of them is
moved once, however many documents hold it; from there on a document is its short list of
identifiers, and equal lists mean equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.work import saved, texts_of

CHUNK_MIN = 512
CHUNK_MAX = 8192


def chunks(text: Column) -> Column:
    """The chunks of a text, in order; joined they give the text again. Empty text: no chunk."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?s).{{{CHUNK_MIN},{CHUNK_MAX}}}?\n|.{{1,{CHUNK_MAX}}}"), F.lit(0)
    )


def chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identify=chunk_hash
) -> DataFrame:
    """One row per document: its group of equal texts and whether it is the one that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; ``keep_id`` is the largest
    id of the group. A null text equals an empty one. Rows without an id are left out, rows that
    share an id share its verdict, and other columns of ``docs`` are ignored.
    ``identify`` maps a chunk to its identifier; chunks that share one by accident are found,
    and the documents that hold them are compared by their whole texts.
    """
    texts = texts_of(docs, id_col, text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    recipe = F.transform(chunks(F.col("text")), identify).alias("recipe")
    recipes = saved(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), recipe), "recipes")
    recipes = recipes.withColumn("whole", F.lit(None).cast("string"))
    shared = saved(_shared_identifiers(texts, identify), "shared-identifiers")
    if not shared.isEmpty():
        recipes = _with_whole_texts(recipes, texts, shared)

    # Only groups of two or more are joined back; both sides are read afresh, so that the
    # planner can split the rows of a very large group.
    same = ["recipe", "whole"]
    groups = saved(
        recipes.groupBy(*same)
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "copy-groups",
    )
    r, g = recipes.alias("r"), groups.alias("g")
    joined = r.join(
        g, (F.col("r.recipe") == F.col("g.recipe")) & F.col("r.whole").eqNullSafe(F.col("g.whole")), "left"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _shared_identifiers(texts: DataFrame, identify) -> DataFrame:
    """Identifiers that two different chunks have."""
    distinct = (
        texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
        .select(identify(F.col("chunk")).alias("chunk_id"), "chunk")
        .distinct()
    )
    return distinct.groupBy("chunk_id").count().where("count > 1").select("chunk_id")


def _with_whole_texts(recipes: DataFrame, texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Recipes with the whole text beside them where an identifier is not enough."""
    unsure = (
        recipes.select("doc_id", F.explode("recipe").alias("chunk_id"))
        .join(shared, "chunk_id", "left_semi")
        .select("doc_id")
        .distinct()
    )
    whole = texts.join(unsure, "doc_id", "left_semi").select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.array().cast("array<bigint>").alias("recipe"), F.col("text").alias("whole")
    )
    return recipes.join(unsure, "doc_id", "left_anti").unionByName(whole)
