"""Divergence of sources against a brute-force version; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm.term_audit import audit_sources
from tests.llm.conftest import WORDS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, source string, digest string, part string, n bigint"


def expected(rows, min_docs, top):
    count, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        count[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, r) for r, (v, _, item) in enumerate(items, 1)}
    return out


def sample_rows():
    rng = random.Random(6)
    rows = [(None, None, None), ("", "xx", "quiet"), ("12 !? 34", "en", "quiet"), ("One-off", "yy", None), ("One-off", "yy", "b")]
    for i in range(160):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "c", "Ünï", None])
        favoured = WORDS[: 4 + len(source or "")] if source else WORDS
        words = [rng.choice(favoured + ["été", "日本", "ab1cd", "Ab's"]) for _ in range(rng.choice([0, 3, 30]))]
        rows.append((rng.choice([" ", "-", "\n"]).join(words).title() if i % 3 else " ".join(words), lang, source))
    return rows + [(" ".join(WORDS) + " " + "x" * 1_500_000 + " fjord", "en", "a")]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda t: F.length(t).cast("bigint")], ids=["distinct", "shared"])
def test_audit_equals_brute_force(spark, digest):
    rows = sample_rows()
    docs = spark.createDataFrame([(*r, "x", "y", 5) for r in rows], SCHEMA)
    got = audit_sources(docs, min_docs=5, top_terms=6, digest=digest).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == expected(rows, 5, 6)


def test_audit_of_nothing(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
