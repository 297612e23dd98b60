"""Passages that are cut out of texts for a comparison with benchmark items. All texts are made up for the test."""

from __future__ import annotations

import random

from eventide.llm import decontaminate
from eventide.llm.work import saved


def test_few_passages_are_cut_without_a_seed(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join(f"item{rng.randrange(10**6)}" for _ in range(100))) for i in range(100)]
    docs = [(i, " ".join(f"word{rng.randrange(10**6)}" for _ in range(100))) for i in range(1000)]
    docs[5] = (5, "before " + items[3][1] + " after")
    stored = {}

    def keep(df, purpose):
        stored[purpose] = saved(df, purpose)
        return stored[purpose]

    monkeypatch.setattr(decontaminate, "saved", keep)
    leaks = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert [(r["doc_id"], r["item_id"], r["score"]) for r in leaks.collect()] == [(5, 3, 1.0)]
    assert stored["passages"].count() < 20
