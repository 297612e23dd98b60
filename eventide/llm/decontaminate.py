"""Benchmark items inside training texts, edited copies included.

Every run of three words of an item is a seed, so that a copy is met wherever three words in a
row are intact. A document with a seed gives the passage around it, and the passage is aligned
with the seed's items by Smith-Waterman over words, so that inserted, dropped and replaced words
lower the score but do not hide the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.slots import KeyFilter
from eventide.llm.words import NO_WORD, run_hashes, text_blocks, word_bounds, word_hashes
from eventide.llm.work import saved, texts_of
from eventide.shipping import ship_with_tasks

RUN = 3  # words in a seed
MATCH, MISMATCH, GAP = 2, -1, -1


def _runs_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts with their bytes, word bounds, first words and run hashes.

    A run that reaches into the next text has the value 0.
    """
    for first, data, offsets in text_blocks(pc.utf8_lower(texts)):
        begin, end, first_word = word_bounds(data, offsets, NO_WORD)
        runs = np.zeros(len(begin), dtype=np.uint64)
        found = run_hashes(word_hashes(data, begin, end), RUN)
        runs[: len(found)] = found
        for k in range(1, RUN):
            last = first_word[1:] - k
            runs[last[last >= first_word[:-1]]] = 0
        yield first, data, begin, end, first_word, runs


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, _, _, first_word, runs in _runs_of(batch.column(1)):
            n = np.diff(first_word)
            rows = [np.repeat(batch.column(0).to_numpy()[first : first + len(n)], n), np.arange(len(runs)) - np.repeat(first_word[:-1], n), runs.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x[runs != 0]) for x in rows], ["item_id", "position", "run"])


def _turned(runs: np.ndarray) -> np.ndarray:
    """Run hashes turned by 16 bits, so that a second filter marks other slots for them."""
    return (runs << np.uint64(16)) | (runs >> np.uint64(48))


def _passages(seeds: KeyFilter, turned_seeds: KeyFilter, reach: int):
    """Stretches of text around runs that may be seeds; those closer than ``reach`` words share one.

    A stretch is left out if the second filter knows none of its runs.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), []
            for first, data, begin, end, first_word, runs in _runs_of(batch.column(1)):
                at = np.flatnonzero(seeds.may_hold(runs) & (runs != 0))
                if not len(at):
                    continue
                doc = np.searchsorted(first_word, at, side="right") - 1
                breaks = np.flatnonzero((np.diff(at) > reach) | (np.diff(doc) > 0)) + 1
                text = data.tobytes()
                for hits, d in zip(np.split(at, breaks), doc[np.r_[0, breaks]]):
                    likely = np.unique(runs[hits][turned_seeds.may_hold(_turned(runs[hits]))])
                    if not len(likely):
                        continue
                    a, z = max(first_word[d], hits[0] - reach), min(first_word[d + 1], hits[-1] + RUN + reach)
                    rows.append((ids[first + d], int(a - first_word[d]), text[begin[a] : end[z - 1]].decode(), likely.view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "position", "passage", "runs"])

    return find


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of a full match of ``item``."""
    places = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, dtype=np.int64), 0
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # Words left out of the item: the best value to the left, less one gap for each word between.
        row = np.maximum.accumulate(step - GAP * places) + GAP * places
        best = max(best, int(row.max()))
    return best / (MATCH * len(item)) if len(item) else 0.0


def _words(texts: pa.Array) -> list[np.ndarray]:
    found = []
    for _, data, offsets in text_blocks(pc.utf8_lower(texts)):
        begin, end, first_word = word_bounds(data, offsets, NO_WORD)
        found.extend(np.split(word_hashes(data, begin, end), first_word[1:-1]))
    return found


def _scores(min_score: float):
    """Alignments that reach ``min_score``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A score is at most the share of the item's words that the passage holds.
            scores = [
                alignment_score(i, p) if np.isin(i, p).mean() >= min_score else -1.0
                for i, p in zip(_words(batch.column(4)), _words(batch.column(3)))
            ]
            found = pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(scores, pa.float64())], ["doc_id", "item_id", "position", "passage", "score"])
            yield found.filter(pc.greater_equal(found.column(4), min_score))

    return align


def find_leaks(
    docs: DataFrame, items: DataFrame, min_score: float = 0.6,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, score, position, passage``.

    One row for each document and item, with the best alignment's share of a full match,
    ``min_score`` at least, and the passage, in lower case, with the number of its first word. Case and
    punctuation don't count. A copy is found if three words in a row are intact somewhere. Texts
    without words match nothing, and so do items of fewer than three words. Rows without an id are
    left out, other columns are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    tests = texts_of(items, item_col, item_text_col).toDF("item_id", "item")
    runs = saved(tests.mapInArrow(_item_runs, "item_id bigint, position bigint, run bigint"), "item-runs")
    reach = (runs.agg(F.max("position")).first()[0] or 0) + RUN

    seeds = saved(runs.select("item_id", "run").distinct(), "seeds")
    turned = F.shiftleft("run", 16).bitwiseOR(F.shiftrightunsigned("run", 48))
    find = _passages(KeyFilter(seeds.select("run")), KeyFilter(seeds.select(turned)), reach)
    passages = saved(texts.mapInArrow(find, "doc_id bigint, position int, passage string, runs array<bigint>"), "passages")
    pairs = saved(
        passages.select("doc_id", "position", F.explode("runs").alias("run")).join(seeds, "run").select("doc_id", "position", "item_id").distinct(),
        "passage-items",
    )
    both = pairs.join(passages.drop("runs"), ["doc_id", "position"]).join(tests, "item_id")
    scored = both.select("doc_id", "item_id", "position", "passage", "item").mapInArrow(
        _scores(min_score), "doc_id bigint, item_id bigint, position int, passage string, score double"
    )
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "position", "passage")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", "best.position", "best.passage")


ship_with_tasks(__name__)
