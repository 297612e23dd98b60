"""Phrases whose words occur together more often than apart, mined by weighted acyclic automata.

An automaton has a path for each counted run of words and a weight for its occurrences, so the
count of a phrase is the weight of everything below its path. Words and pairs are counted first, since
a run can only be frequent if all its pairs are. Every task counts the runs of its shard and
hands them on sorted. Spark deals the runs of all shards out by prefix range, and
each range is joined to one automaton while it is read: a state is final, and its sum known, as
soon as a run leaves its path. Only the open path is in memory, so a range may have any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.counting import blocks, clauses
from eventide.llm.slots import KeyFilter
from eventide.llm.words import run_hashes, text_blocks, word_bounds, word_hashes
from eventide.llm.work import saved
from eventide.shipping import ship_with_tasks

COUNTS = "lang string, phrase string, n bigint"
MOST_COUNTERS = 600_000  # counters that a task holds before it hands them on
SPREAD = 256  # parts of a language that are ranked on their own first
_MARKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BREAKS = _MARKS | np.isin(np.arange(256), list(b" \t"))


def _batch(langs: Sequence[str], phrases: Sequence[bytes], numbers: Sequence[int]) -> pa.RecordBatch:
    columns = [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _sorted_counts(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang in sorted(counts):
        found = counts.pop(lang)
        phrases = sorted(found)
        yield _batch([lang] * len(phrases), phrases, [found[p] for p in phrases])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            found = counts.setdefault(lang, Counter())
            for block in blocks(clauses(text.as_buffer().to_pybytes()), b"\n"):
                found.update(block.split())
            if sum(map(len, counts.values())) > MOST_COUNTERS:
                yield from _sorted_counts(counts)
    yield from _sorted_counts(counts)


def _clause_words(column: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: number of the first, bytes, begin, end and hash of every word, first words
    of the texts, and which words have a neighbour to the right in their clause."""
    for first, data, offsets in text_blocks(column):
        begin, end, first_word = word_bounds(data, offsets, _BREAKS)
        clause = np.searchsorted(np.flatnonzero(_MARKS[data]), begin)
        joined = np.zeros(len(begin), dtype=bool)
        joined[:-1] = clause[:-1] == clause[1:]
        last = first_word[1:] - 1
        joined[last[last >= 0]] = False
        yield first, data.tobytes(), begin, end, word_hashes(data, begin, end), first_word, joined


def _first_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, _, _, words, _, _ in _clause_words(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64))], ["h"])


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of every word and its neighbour to the right; the last word has none and gets 0."""
    return np.append(run_hashes(words, 2), np.uint64(0))[: len(words)]


def _pair_counts(frequent: KeyFilter):
    """Occurrences of neighbouring words that may both be frequent, by their common hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for _, _, _, _, words, _, joined in _clause_words(batch.column(0)):
                may = frequent.may_hold(words)
                joined[:-1] &= may[:-1] & may[1:]
                found.append(_pairs(words)[joined])
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["h", "n"])

    return count


def _run_counts(pairs: KeyFilter, longest: int):
    """Counts the run of 2 to ``longest`` words that starts at each word.

    A rare pair ends a run, since no phrase with it is frequent; most words start none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, text, begin, end, words, first_word, joined in _clause_words(batch.column(0)):
                joined &= pairs.may_hold(_pairs(words))
                starts = np.flatnonzero(joined)
                stops, open_runs = starts + 1, np.ones(len(starts), dtype=bool)
                for _ in range(longest - 2):
                    open_runs &= joined[stops]
                    stops = stops + open_runs
                cuts = np.searchsorted(starts, first_word)
                from_, to = begin[starts].tolist(), end[stops].tolist()
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    a, z = cuts[k], cuts[k + 1]
                    found = counts.setdefault(langs[first + k], Counter())
                    found.update(b" ".join(text[i:j].split()) for i, j in zip(from_[a:z], to[a:z]))
                if sum(map(len, counts.values())) > MOST_COUNTERS:
                    yield from _sorted_counts(counts)
        yield from _sorted_counts(counts)

    return count


class CountAutomaton:
    """Sums the weights of sorted runs of words; states off the open path are done and leave it."""

    def __init__(self, min_count: int) -> None:
        self.min_count = min_count
        self.lang: str | None = None
        self.path: list[bytes] = []
        self.weights: list[int] = []
        self.shared = 0  # states of the open path that an earlier range may have met too
        self.done: list[tuple[str, bytes, int]] = []

    def add(self, lang: str, run: bytes, n: int) -> None:
        """Add a run that sorts after all earlier ones, or equals the last."""
        words, first = run.split(b" "), self.lang is None
        depth = 0
        if lang == self.lang:
            while depth < min(len(words), len(self.path)) and words[depth] == self.path[depth]:
                depth += 1
        self._leave(depth)
        self.lang = lang
        self.path.extend(words[depth:])
        self.weights.extend([0] * (len(words) - depth))
        self.weights[-1] += n
        if first:
            self.shared = len(words)

    def _leave(self, depth: int, last: bool = False) -> None:
        """Close the states below ``depth``. Their weight counts for the state above too."""
        while len(self.path) > depth:
            n, size = self.weights.pop(), len(self.path)
            if size > 1 and (n >= self.min_count or size <= self.shared or last):
                self.done.append((self.lang, b" ".join(self.path), n))
            self.path.pop()
            if self.weights:
                self.weights[-1] += n
        self.shared = min(self.shared, depth)

    def close(self) -> None:
        """End the range. The next one may go on with the open path, so its sums are kept whatever they are."""
        self._leave(0, last=True)

    def take_done(self) -> tuple[Sequence[str], Sequence[bytes], Sequence[int]]:
        """Languages, phrases and sums of the states done since the last call."""
        done, self.done = self.done, []
        return tuple(zip(*done)) or ((), (), ())


def _union(min_count: int):
    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = CountAutomaton(min_count)
        for batch in batches:
            for lang, run, n in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                automaton.add(lang, run, n)
            yield _batch(*automaton.take_done())
        automaton.close()
        yield _batch(*automaton.take_done())

    return union


def count_phrases(texts: DataFrame, min_count: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words with at least ``min_count`` occurrences, and all words of each language.

    ``texts`` has ``text`` and ``lang`` without nulls. Returns ``lang, phrase, n`` and ``lang, total``.
    """
    def summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))

    words = saved(summed(texts.mapInArrow(_word_counts, COUNTS)), "word-counts")
    frequent = words.where(F.col("n") >= min_count)
    # What is rare in all languages together is ruled out by hash before any run is spelled out.
    known = KeyFilter(saved(frequent.select("phrase").mapInArrow(_first_word_hashes, "h bigint"), "word-hashes"))
    pairs = texts.mapInArrow(_pair_counts(known), "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n"))
    known = KeyFilter(saved(pairs.where(F.col("n") >= min_count).select("h"), "pair-hashes"))
    runs = saved(texts.mapInArrow(_run_counts(known, longest), COUNTS), "shard-runs")
    ranges = runs.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    # Paths that run over from one range to the next have a sum in each.
    phrases = summed(ranges.mapInArrow(_union(min_count), COUNTS)).where(F.col("n") >= min_count)
    return saved(phrases.unionByName(frequent), "phrase-counts"), words.groupBy("lang").agg(F.sum("n").alias("total"))


def _exact_ratio(factor: int, n: Column, total: Column) -> Column:
    """``factor * n / total`` without its fraction; the product may be wider than 64 bits."""
    return F.call_function("div", n.cast("decimal(20,0)") * F.lit(factor).cast("decimal(10,0)"), total.cast("decimal(20,0)"))


def find_collocations(
    docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000, covered_percent: int = 80,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Marks that end a clause and line ends divide a text, blanks and tabs divide words, and A-Z counts as
    lower case. A phrase of 2 to ``longest`` words with ``a`` occurrences, ``min_count`` at least, is
    cut in two parts that occur ``l`` and ``r`` times; its score is 2,000,000 a / (l + r) for the
    cut that makes it lowest, the first of equal ones. Phrases go when a longer one accounts for
    ``covered_percent`` of their occurrences. ``n`` counts all words of the language. Equal scores
    rank by ``a``, then by phrase.

    A null text is empty, a null language is ``und``. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    counts, totals = count_phrases(texts, min_count, longest)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")

    # The parts of a phrase are at least as frequent as the phrase, so all their counts are there.
    k = F.col("k")
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), k), " ").alias("first"), F.array_join(F.slice("words", k + 1, F.col("size") - k), " ").alias("rest"),
    )
    scored = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = _exact_ratio(2_000_000, F.col("a"), F.col("l") + F.col("r")).alias("score")
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    def parts_of(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))

    inside = phrases.where("size > 2").select("lang", "a", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), parts_of))).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = lowest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    rows = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    for keys in (["lang", part], ["lang"]):  # so that no task ranks a whole language
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return rows.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


ship_with_tasks(__name__)
