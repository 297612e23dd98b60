"""Collocations against a brute-force version; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm.collocations import CountAutomaton, find_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, phrase string, n bigint, rank string"


def expected(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", clause)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = Counter()
        for p, a in chosen.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        found = []
        for p, a in chosen.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    common = ["of", "the", "in", "A", "été", "日本", "x\x01", "(b)", "rare"]
    rows = [(None, None), ("", "en"), (" \t.\n", None), ("to be or not to be " * 300, "en"), ("of the\rIN the", "")]
    for i in range(300):
        words = [rng.choice(common[: rng.choice([3, 9])]) if rng.random() < 0.9 else f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 20, 90]))]
        words = [w + rng.choice(["", "", "", ",", "."]) for w in words]
        rows.append((rng.choice([" ", "  ", "\t"]).join(words), rng.choice(["en", "en", "fr", None, "und"])))
    return rows + rows[-40:]


@pytest.mark.parametrize("top", [25, 2000])
def test_collocations_equal_brute_force(spark, rows, top):
    docs = spark.createDataFrame([(*r, "p", 1, "r") for r in rows], SCHEMA).repartition(7)
    want = expected(rows, 6, top)
    assert len(want) > 60
    assert sorted(map(tuple, find_collocations(docs, min_count=6, top=top).collect())) == want


def test_collocations_of_nothing(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ranges_of_one_automaton_add_up():
    rng = random.Random(9)
    runs = sorted((lang, " ".join(rng.choices("abc", k=rng.randint(2, 4))).encode()) for lang in ("x", "y") for _ in range(300))
    want = Counter()
    for lang, run in runs:
        words = run.split(b" ")
        want.update((lang, b" ".join(words[:k])) for k in range(2, len(words) + 1))
    for cut in range(0, len(runs), 37):
        got = Counter()
        for part in (runs[:cut], runs[cut:]):
            automaton = CountAutomaton(20)
            for lang, run in part:
                automaton.add(lang, run, 1)
            automaton.close()
            got.update({(lang, phrase): n for lang, phrase, n in automaton.done})
        assert {p: n for p, n in got.items() if n >= 20} == {p: n for p, n in want.items() if n >= 20}
