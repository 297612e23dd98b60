"""Near copies of texts: MinHash bands propose pairs, signatures and full shingle sets confirm them.

A document is the set of its runs of five words. Each of some 300 universal hash functions
gives the set's minimum; documents that agree on all rows of a band share a bucket. The
bands are chosen so that a pair at the threshold shares no bucket with a probability of
``MISSED``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.set_links import groups_from_buckets, parity_sketch, set_digest, shingle_sets
from eventide.llm.words import mix
from eventide.llm.work import saved, texts_of
from eventide.shipping import ship_with_tasks

RUN = 5
MISSED = 3e-6
SIGNATURE = 128  # minima kept for the estimate, one byte of each
# Five standard deviations below the estimate of a pair at the threshold.
ESTIMATE_MARGIN = 5 / np.sqrt(SIGNATURE)
_rng = np.random.default_rng(85)
_MOST_FUNCTIONS = 4096
_A = _rng.integers(0, 2**32, _MOST_FUNCTIONS, dtype=np.uint32) | np.uint32(1)
_B = _rng.integers(0, 2**32, _MOST_FUNCTIONS, dtype=np.uint32)
_ROW_FACTORS = _rng.integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)
FEATURES = "doc_id bigint, n_shingles int, digest binary, signature binary, buckets array<bigint>, sketch array<bigint>"


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and of rows in each for a threshold between 50 and 95 per cent.

    A band is met by about a quarter of the pairs at the threshold."""
    if not 50 <= percent <= 95:
        raise ValueError("the threshold must lie between 50 and 95 per cent")
    rows = round(-1.35 / math.log(percent / 100))
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** rows)), rows


def _minima(sets: list[np.ndarray], functions: int) -> np.ndarray:
    """Minimum of every set under each of the first ``functions`` hash functions; no set may be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out, hashed = np.empty((functions, len(sets)), dtype=np.uint32), np.empty_like(values)
    for k, (a, b) in enumerate(zip(_A[:functions], _B)):
        np.multiply(values, a, out=hashed)
        np.add(hashed, b, out=hashed)
        out[k] = np.minimum.reduceat(hashed, starts)
    return out.T


def _features(n_bands: int, n_rows: int):
    """Everything that is kept of a text's shingle set."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, sets in shingle_sets(batch.column(1), RUN):
                n, full = len(sets), [i for i, s in enumerate(sets) if len(s)]
                digests, signatures, bands, sketches = ([None] * n for _ in range(4))
                if full:
                    minima = _minima([sets[i] for i in full], max(n_bands * n_rows, SIGNATURE))
                    banded = minima[:, : n_bands * n_rows].reshape(len(full), n_bands, n_rows) * _ROW_FACTORS[:n_rows]
                    keys = mix(banded.sum(axis=2, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
                    short = (minima[:, :SIGNATURE] & np.uint32(255)).astype(np.uint8)
                    for i, signature, key in zip(full, short, keys):
                        s = sets[i]
                        digests[i] = set_digest(s)
                        signatures[i], bands[i], sketches[i] = signature.tobytes(), key, parity_sketch(s)
                numbers = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[first : first + n], pa.array([len(s) for s in sets], pa.int32()), pa.array(digests, pa.binary()),
                        pa.array(signatures, pa.binary()), pa.array(bands, numbers), pa.array(sketches, numbers),
                    ],
                    ["doc_id", "n_shingles", "digest", "signature", "buckets", "sketch"],
                )

    return features


def _estimated(least: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SIGNATURE) for c in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((a == b).mean(axis=1) >= least))

    return keep


def near_copy_groups(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets have at least ``percent`` per cent of their
    union in common. ``component_id`` is the smallest id reachable over links, and that
    document is kept. Null and empty texts have no shingles and no links. Rows without an id are
    left out, other columns of ``docs`` are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    features = saved(texts.mapInArrow(_features(*banding(percent)), FEATURES), "shingle-features")
    signatures = features.select("doc_id", "signature")
    share = percent / 100

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.join(signatures.toDF("a", "a_signature"), "a").join(signatures.toDF("b", "b_signature"), "b")
        least = share - ESTIMATE_MARGIN * np.sqrt(share * (1 - share))
        return both.select("a", "b", "a_signature", "b_signature").mapInArrow(_estimated(least), "a bigint, b bigint")

    return groups_from_buckets(features, likely, texts, percent, RUN)


ship_with_tasks(__name__)
