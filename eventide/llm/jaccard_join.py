"""Groups of texts that share nearly all their word runs, joined by partitions of the universe of runs.

The hash range of the runs is cut into segments, so a set falls into one subset for each segment.
Two sets that differ in few runs must agree on a segment's subset, or differ by one run there:
with more segments than differences, some segment has none. An exact segment gives one bucket,
its subset; a one-deletion segment also gives one for each run left out, so that subsets which differ
by one run meet, and counts for two exact ones. How many segments of each kind a size band has is
chosen by their cost: buckets to store against documents that meet by chance. Every pair that
meets is compared in full.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.set_links import groups_from_buckets, parity_sketch, set_digest, shingle_sets, sketches_allow
from eventide.llm.words import mix
from eventide.llm.work import saved, texts_of
from eventide.shipping import ship_with_tasks

LARGEST = 1 << 31  # runs in a set
BAND = 1.5  # largest size of a band over its smallest
MOST_DELETION = 8  # large sets have enough runs in every subset without
COMPARISON = 0.1  # cost of two documents that meet, in buckets stored
FEATURES = "doc_id bigint, n_shingles int, digest binary, buckets array<bigint>, sketch array<bigint>"
_OTHER = np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class Segments:
    """How the sets of one size band are cut: one-deletion segments first, then exact ones."""

    deletion: int
    exact: int
    spare: int  # exact segments with the smallest subsets that a set leaves out

    @classmethod
    def cheapest(cls, size: int, differences: int, documents: int) -> Segments:
        """The cheapest cut under which sets with up to ``differences`` differences must meet.

        Subsets of one or two runs say little, so documents meet by chance in them. A set may leave out
        ``spare`` of its subsets if there are as many more segments than needed, since all sets
        leave out the smallest ones first.
        """
        best = None
        for spare in range(9):
            for deletion in range(min((differences + 1 + spare) // 2, MOST_DELETION) + 1):
                exact = differences + 1 + spare - 2 * deletion
                if exact and exact <= spare or deletion + exact == 0 or (not exact and spare):
                    continue
                mean = size / (deletion + exact)
                weak = math.exp(-mean) * (1 + mean)
                expected, left = exact * weak, 1.0
                for k in range(spare + 1):  # more weak subsets than may be left out
                    left -= math.exp(-expected) * expected**k / math.factorial(k)
                by_chance = max(left, 0) ** 2 / max(exact, 1) + deletion * (weak + math.exp(-mean) * mean**2 / 2) ** 2
                cost = exact - spare + deletion * (mean + 1) + COMPARISON * documents * by_chance
                if best is None or cost < best[0]:
                    best = cost, cls(deletion, exact, spare)
        return best[1]


class SizeBands:
    """Size bands and their segments, for sets with ``percent`` per cent of their union in common."""

    def __init__(self, percent: int, documents: int) -> None:
        self.percent = percent
        self.starts, self.cuts = [1], []
        self.edges: dict[int, np.ndarray] = {}
        while self.starts[-1] < LARGEST:
            low = self.starts[-1]
            # The partners of a band's largest sets are in the next band at most.
            high = max(100 * low // percent, int(BAND * low))
            differences = (high + 100 * high // percent) * (100 - percent) // (100 + percent)
            self.starts.append(high + 1)
            # Equal sets are found by their digests.
            self.cuts.append(Segments.cheapest(low, differences, documents) if differences else None)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """The buckets of a set: those of its own band, and of the band before if partners can lie there."""
        band = bisect_right(self.starts, len(shingles)) - 1
        bands = [band]
        if band and 100 * (self.starts[band] - 1) >= self.percent * len(shingles):
            bands.append(band - 1)
        values = mix(shingles ^ _OTHER)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        found = [self._in_band(b, shingles, values, sums) for b in bands if self.cuts[b] is not None]
        return np.unique(np.concatenate(found)) if found else values[:0]

    def _in_band(self, band: int, shingles: np.ndarray, values: np.ndarray, sums: np.ndarray) -> np.ndarray:
        cut = self.cuts[band]
        if band not in self.edges:
            n = cut.deletion + cut.exact
            self.edges[band] = np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n if n > 1 else 0)
        bounds = np.r_[0, np.searchsorted(shingles, self.edges[band]), len(shingles)]
        names = mix(np.arange(len(bounds) - 1, dtype=np.uint64) + np.uint64(band << 32))
        subsets, sizes = sums[bounds[1:]] - sums[bounds[:-1]] + names, np.diff(bounds)
        keys = mix(subsets)
        d = cut.deletion
        exact = keys[d:]
        if cut.spare:
            exact = exact[np.lexsort((exact, sizes[d:]))[cut.spare :]]
        if not d:
            return exact
        without_one = mix(np.repeat(subsets[:d], sizes[:d]) - values[: bounds[d]])
        return np.concatenate([exact, keys[:d], without_one])


def _features(bands: SizeBands, run: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.list_(pa.int64())
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), run):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first : first + len(sets)], pa.array([len(s) for s in sets], pa.int32()),
                        pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array([bands.buckets(s).view(np.int64) if len(s) else None for s in sets], numbers),
                        pa.array([parity_sketch(s) if len(s) else None for s in sets], numbers),
                    ],
                    ["doc_id", "n_shingles", "digest", "buckets", "sketch"],
                )

    return features


def similar_sets(docs: DataFrame, percent: int = 90, run: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    A document is the set of its runs of ``run`` words, A-Z in lower case; with fewer words, all of
    them are one run. Documents are linked when their sets have at least ``percent`` per cent of
    their union in common; no link is missed. ``component_id`` is the smallest id reachable over
    links, and that document is kept. Null and empty texts have no runs and no links. Rows without
    an id are left out, other columns of ``docs`` are ignored.
    """
    if not 70 <= percent < 100:
        raise ValueError("the threshold must lie between 70 and 99 per cent")
    texts = texts_of(docs, id_col, text_col)
    bands = SizeBands(percent, texts.count())
    features = saved(texts.mapInArrow(_features(bands, run), FEATURES), "segment-features")
    sketches = features.select("doc_id", "n_shingles", "sketch")

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sketches.toDF("a", "a_n", "a_sketch"), "a").join(sketches.toDF("b", "b_n", "b_sketch"), "b")
        return both.where(sketches_allow(percent)).select("a", "b")

    return groups_from_buckets(features, likely, texts, percent, run)


ship_with_tasks(__name__)
