"""The corpus pipeline: every stage works on what the one before it kept, and its decisions hold."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.conftest import data_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_on_planted_cases(spark, tmp_path):
    """Texts and items are made up for the test."""
    rng = random.Random(6)
    forms = {"en": "the house and garden of this old town were ", "de": "das haus und der garten dieser alten stadt waren "}

    def text(lang, n=60):
        return " ".join(rng.choice(forms[lang].split()) + rng.choice(["", "ly", "s", "e", "n"]) for _ in range(n))

    clean = {i: text("en" if i % 3 else "de") for i in range(80)}
    item = text("en", 30)
    near = clean[10].split()
    near[20] = "other"
    planted = {100: "123 456", 101: None, 102: "", 110: clean[5], 120: " ".join(near), 130: f"{text('en')} {item} {text('en')}"}
    rows = [(i, t, "en" if i % 3 else "de", None, None) for i, t in (clean | planted).items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.columns == COLUMNS
        kept.append({r["doc_id"] for r in docs.collect()})
    everything = set(clean) | set(planted)
    assert kept[0] == everything - {100, 101, 102}
    assert kept[1] == kept[0] - {5}
    assert kept[2] == kept[1] - {120}
    assert kept[3] == kept[2] - {130}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == kept[3]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_run_on_stored_tables(spark, folder):
    packed = corpus_pipeline.run(spark, f"{data_root()}/{folder}")
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages_on_empty_documents(spark):
    tables = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
