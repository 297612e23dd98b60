"""Exact copies, near copies and repeated lines against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import set_links
from eventide.llm.components import components
from eventide.llm.exact_dedup import chunks, copy_groups
from eventide.llm.jaccard_join import SizeBands, similar_sets
from eventide.llm.line_dedup import drop_repeated_lines
from eventide.llm.near_dedup import near_copy_groups
from eventide.llm.slots import KeyFilter
from eventide.llm.work import saved
from tests.llm.conftest import frame, words

MANY_PARTITIONS = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def copies(rows):
    groups = defaultdict(list)
    for i, t in rows:
        if i is not None:
            groups[t or ""].append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)


def test_copy_groups(spark, odd_rows, odd_docs, no_docs):
    assert sorted(map(tuple, copy_groups(odd_docs).collect())) == copies(odd_rows)
    assert copy_groups(no_docs).count() == 0


def test_copy_groups_when_different_chunks_share_an_identifier(odd_rows, odd_docs):
    got = copy_groups(odd_docs, identify=lambda c: F.length(c).cast("bigint") * 0)
    assert sorted(map(tuple, got.collect())) == copies(odd_rows)


def test_chunks_join_to_the_text(spark, odd_docs):
    text = F.coalesce("text", F.lit(""))
    assert odd_docs.where(F.array_join(chunks(text), "") != text).count() == 0


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(500 + i, 501 + i) for i in range(40)] + [(900, i) for i in range(901, 950)]
    want = components_of({n for link in links for n in link if link[0] != link[1]}, links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == want
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_components_of_stars_write_no_tables(spark, monkeypatch):
    written = []
    monkeypatch.setattr("eventide.llm.components.saved", lambda df, purpose: written.append(purpose) or saved(df, purpose))
    stars = spark.createDataFrame([(1, 5), (6, 1), (7, 9)], "a bigint, b bigint")
    assert sorted(map(tuple, components(stars).collect())) == [(1, 1), (5, 1), (6, 1), (7, 7), (9, 7)]
    assert not written


def test_filter_of_keys_takes_few_jobs_with_many_partitions(spark):
    keys, before = saved(spark.range(1, 100), "keys"), {k: spark.conf.get(k) for k in MANY_PARTITIONS}
    context = spark.sparkContext
    try:
        for k, v in MANY_PARTITIONS.items():
            spark.conf.set(k, v)
        context.setJobGroup("key-filter", "")
        assert KeyFilter(keys).may_hold(np.arange(1, 100)).all()
        assert len(context.statusTracker().getJobIdsForGroup("key-filter")) < 10
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)


def shingles(text, run):
    w = [x.translate(ASCII_LOWER) for x in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
    return {tuple(w[i : i + run]) for i in range(len(w) - run + 1)} or ({tuple(w)} if w else set())


@pytest.mark.parametrize(
    ("groups_of", "percent", "run"), [(near_copy_groups, 85, 5), (near_copy_groups, 50, 5), (similar_sets, 90, 3), (similar_sets, 75, 3)]
)
def test_groups_of_similar_sets(spark, odd_rows, groups_of, percent, run):
    rng = random.Random(2)
    rows = [r for r in odd_rows if r[0] is not None]
    for group in range(12):
        base = words(rng, rng.choice([4, 12, 30, 120, 400])).split()
        for k in range(rng.choice([2, 5, 15])):
            edited = list(base)
            for _ in range(rng.randrange(1 + len(base) // 30)):
                edited[rng.randrange(len(base))] = f"new{rng.randrange(999)}"
            rows.append((100 + 20 * group + k, " ".join(edited).upper() if k == 1 else "  ".join(edited)))
    rng.shuffle(rows)
    sets = {i: shingles(t, run) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert links
    want = components_of(sets, links)
    got = groups_of(frame(spark, rows), percent=percent).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()
    }


def test_groups_of_nothing(no_docs):
    assert near_copy_groups(no_docs).count() == 0
    assert similar_sets(no_docs).count() == 0


def test_buckets_of_texts_without_copies_are_not_shuffled(spark):
    rows = [(i, 9, bytes([max(i, 3)]), [i, i + 1]) for i in range(1, 9)] + [(9, 0, None, None)]
    features = spark.createDataFrame(rows, "doc_id bigint, n_shingles int, digest binary, buckets array<bigint>")
    equal = spark.createDataFrame([(bytes([3]), 1)], "digest binary, first_id bigint")
    first = set_links._first_of_equal_sets(features, equal)
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["doc_id"], r["buckets"]) for r in first.collect()) == [(i, [i, i + 1]) for i in (1, 4, 5, 6, 7, 8)]


def python_steps(plan):
    """Most Python steps that a row goes through."""
    below = plan.children()
    return (plan.nodeName() == "MapInArrow") + max((python_steps(below.apply(i)) for i in range(below.size())), default=0)


def test_shared_buckets_take_one_python_worker_for_each_task(spark, monkeypatch):
    steps = {}

    def stored(df, purpose):
        steps[purpose] = python_steps(df._jdf.queryExecution().sparkPlan())
        return saved(df, purpose)

    monkeypatch.setattr(set_links, "saved", stored)
    rng = random.Random(8)
    same, near = words(rng, 60), words(rng, 60)
    rows = [(1, same), (2, same), (3, near), (4, near + " end"), (5, words(rng, 60))]
    assert {r["doc_id"]: r["component_id"] for r in near_copy_groups(frame(spark, rows)).collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    assert steps["shared-buckets"] == 1


def test_members_of_a_large_bucket_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK", 4)
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**63, 200, dtype=np.uint64)
    sets = {i: np.r_[base[rng.integers(0, 16) :], rng.integers(0, 2**63, rng.integers(0, 9), dtype=np.uint64)] for i in range(1, 31)}
    component = {i: 1 if i < 10 else i for i in sets}
    sketch = {i: set_links.parity_sketch(s) for i, s in sets.items()}
    want = {
        (a, b) for a, b in combinations(sets, 2)
        if component[a] != component[b] and 100 * min(len(sets[a]), len(sets[b])) >= 90 * max(len(sets[a]), len(sets[b]))
        and 190 * int(np.bitwise_count(sketch[a] ^ sketch[b]).sum()) <= 10 * (len(sets[a]) + len(sets[b]))
    }
    assert 20 < len(want) < 390
    shared = spark.createDataFrame([(7, 30, i, len(s), 1) for i, s in sets.items()], "bucket bigint, size bigint, doc_id bigint, n int, hub bigint")
    groups = spark.createDataFrame([(i, 1) for i in range(1, 10)], "node bigint, component bigint")
    sketches = spark.createDataFrame([(i, s.tolist()) for i, s in sketch.items()], "doc_id bigint, sketch array<bigint>")
    got = set_links._unconnected_pairs(shared, groups, sketches, 90).collect()
    assert len(got) == len(want)
    assert {(r["a"], r["b"]) for r in got} == want


@pytest.mark.parametrize("percent", [75, 90, 97])
def test_sets_at_the_threshold_share_a_bucket(percent):
    rng = np.random.default_rng(5)
    bands = SizeBands(percent, 10**6)
    for size in [*range(2, 60), 200, 777, 5000] * 3:
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
        for dropped in range(size // 2):  # as many runs dropped and added as the threshold allows
            for added in (0, dropped):
                if (size - dropped) * 100 >= percent * (size + added) > (size - dropped - 1) * 100:
                    b = np.unique(np.r_[rng.permutation(a)[dropped:], rng.integers(0, 2**63, added, dtype=np.uint64)])
                    assert np.intersect1d(bands.buckets(a), bands.buckets(b)).size or not dropped


def test_drop_repeated_lines(spark, no_docs):
    rng = random.Random(4)
    shared = [words(rng, n) for n in (3, 8, 9, 12)] + ["é" * 40, "E" * 39, ""]
    rows = [(1, None), (2, ""), (3, "\n\n")]
    for i in range(4, 60):
        lines = [rng.choice(["", " ", "\t"]) + (x.upper() if i % 3 and x.isascii() else x) + rng.choice(["", "\r"]) for x in rng.sample(shared, 3)]
        rows.append((i * 10, "\n".join(lines + [words(rng, 12)] + lines[:1])))

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = set()
    for i, t in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want.add((i, len(lines), len(lines) - len(left), "\n".join(left)))
    docs = frame(spark, rows)
    assert any(n for _, _, n, _ in want)
    assert set(map(tuple, drop_repeated_lines(docs).collect())) == want
    assert set(map(tuple, drop_repeated_lines(docs, deliveries=1).collect())) == want
    assert drop_repeated_lines(no_docs).count() == 0
