"""How far the sources of a language differ in their vocabulary, and by which terms.

Terms are counted by source and travel as fixed-width digests. Their spelling is read again
only to find digests that two terms share, which are then told apart by spelling, and to name
the few terms that are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.counting import blocks, letters_only
from eventide.llm.work import saved
from eventide.shipping import ship_with_tasks

COUNTS = "lang string, source string, term string, n bigint, docs bigint"
MOST_COUNTERS = 400_000  # counters that a task holds before it hands them on
SCALE = 1_000_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                    pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                    pa.array([docs[t] for t in n], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )
        found.clear()

    for batch in batches:
        langs, sources = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        held = sum(len(n) for n, _ in found.values())
        for text, lang, source in zip(batch.column(0), langs, sources):
            n, docs = found[lang, source]
            before, terms = len(n), set()
            for block in blocks(letters_only(text.as_buffer().to_pybytes())):
                words = block.split()
                n.update(words)
                terms.update(words)
            docs.update(terms)
            held += len(n) - before
            if held > MOST_COUNTERS:
                yield from rows()
                held = 0
    yield from rows()


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the divergence of every pair of a language's sources over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for lang in set(langs):
            shares = batch.column(1).filter(pa.array(langs == lang))
            p = shares.flatten().to_numpy().reshape(len(shares), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), dtype=np.int64))
            for k in range(p.shape[1]):
                gap = p - p[:, k : k + 1]
                total[k] += (gap * gap // (p + p[:, k : k + 1])).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total.ravel())],
            ["lang", "a", "b", "value"],
        )


def _share(n: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term in ``SCALE`` parts, from 1; exact for counts of any size."""
    wide = "decimal(20,0)"
    return F.call_function("div", (n + 2).cast(wide) * F.lit(SCALE).cast("decimal(10,0)"), (total + 2 * vocabulary).cast(wide)) + 1


def audit_sources(
    docs: DataFrame,
    min_docs: int = 10,
    top_terms: int = 10,
    digest: Callable[[str], Column] = F.xxhash64,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Divergence of the sources of each language: ``lang, source, part, item, value, rank``.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in lower case; a
    language keeps those that ``min_docs`` of its documents hold. Part ``pair`` compares a source
    with every other one of its language over all kept terms. Part ``term`` lists the
    ``top_terms`` terms that a source uses more than its language does. ``rank`` runs from 1,
    largest value first, equal values by item.

    Null texts, languages and sources count as empty; sources without a kept term take part.
    Repeated rows count as further documents, other columns are ignored. The result has a row for each
    pair of sources of a language, so sources should be collections and not single hosts.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    shards = saved(rows.mapInArrow(_count_terms, COUNTS).withColumn("digest", digest("term")), "term-counts")

    # A digest of two terms has a lowest and a highest spelling that differ.
    shared = saved(
        shards.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")).where("low != high").select("digest", F.lit(True).alias("shared")),
        "shared-digests",
    )
    counts = (
        shards.join(shared, "digest", "left")
        .groupBy("lang", "source", "digest", F.when(F.col("shared"), F.col("term")).alias("spelling"))
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    kept = saved(
        counts.groupBy("lang", "digest", "spelling")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
        .where(F.col("docs") >= min_docs).drop("docs"),
        "kept-terms",
    )
    totals = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    vocabularies = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_total"))
    langs = saved(
        groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
        .join(vocabularies, "lang", "left"),
        "languages",
    )

    def share_in(source: Column) -> Column:
        return _share(F.coalesce(F.col("by_source")[source["source"]], F.lit(0)), source["total"], F.col("vocabulary"))

    shares = kept.join(langs, "lang").withColumn("p", F.transform("sources", share_in))
    return _pairs(shares, langs).unionByName(_terms(shares, shards, top_terms)).select("lang", "source", "part", "item", "value", "rank")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(shares: DataFrame, langs: DataFrame) -> DataFrame:
    values = shares.select("lang", "p").mapInArrow(_distances, "lang string, a int, b int, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = langs.select("lang", "sources", F.posexplode("sources").alias("a", "x")).select("lang", "a", F.col("x.source").alias("source"), F.posexplode("sources").alias("b", "y"))
    pairs = names.where("a != b").join(values, ["lang", "a", "b"], "left")
    return _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("y.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))


def _terms(shares: DataFrame, shards: DataFrame, top: int) -> DataFrame:
    """The terms a source uses most above its language; spelled out only once they are chosen."""
    q = _share(F.col("n"), F.col("lang_total"), F.col("vocabulary"))
    used = (
        shares.select("lang", "digest", "spelling", "by_source", q.alias("q"), F.explode(F.arrays_zip("sources", "p")).alias("s"))
        .select("lang", "digest", "spelling", "q", F.col("s.sources.source").alias("source"), F.col("s.p").alias("p"), "by_source")
        .where(F.col("by_source")[F.col("source")].isNotNull() & (F.col("p") > F.col("q")))
    )
    gap = F.col("p") - F.col("q")
    valued = used.select("lang", "source", "digest", "spelling", F.call_function("div", gap * gap, F.col("p") + F.col("q")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Equal values share a rank, so no term is lost before the spelling can decide.
    best = saved(valued.withColumn("r", F.rank().over(by_value)).where(F.col("r") <= top).drop("r"), "leading-terms")
    spelled = shards.join(best.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("term"))
    named = best.join(spelled, "digest").select("lang", "source", F.lit("term").alias("part"), F.coalesce("spelling", "term").alias("item"), "value")
    return _ranked(named).where(F.col("rank") <= top)


ship_with_tasks(__name__)
