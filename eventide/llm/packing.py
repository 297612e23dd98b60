"""Best-fit packing of documents into token sequences by matching of large items.

Texts become token ids with a closing id; longer ones are cut into full sequences. At most
two pieces above a third of a sequence fit in one, so each is matched greedily with the
largest partner that fits. Smaller pieces then go, longest first, into the tightest gap.
Pieces of one length are alike, so the plan is made for the counts by length: its size
depends on the capacity and not on the number of documents. Every piece then finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.tokens import encoder
from eventide.llm.work import saved, texts_of
from eventide.shipping import ship_with_tasks

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
LEAST_PARTS = 64  # parts in which the pieces of one length are ranked
PIECES_IN_PART = 200_000  # at most, about


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, closing_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty and consists of the closing id.
    The checksum is over the piece's ids as little-endian 32-bit numbers.
    """
    closing = np.array([closing_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, ids, at in encode(batch.column(1)):
                raw, at, rows = ids.astype("<u4").tobytes(), at.tolist(), []
                for k in range(len(at) - 1):
                    text = raw[4 * at[k] : 4 * at[k + 1]] + closing
                    for piece, start in enumerate(range(0, len(text) // 4, capacity)):
                        part = text[4 * start : 4 * (start + capacity)]
                        rows.append((doc_ids[first + k], piece, start, len(part) // 4, zlib.crc32(part)))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class PackingPlan:
    """Places for pieces by length and rank, for given counts by length."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.n_sequences = 0
        self.left = {length: n for length, n in counts.items() if n}
        self.ranked = dict.fromkeys(self.left, 0)
        # Runs of places: length, first rank, first sequence, offset in it, pieces in each sequence.
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # gap: ranges of sequences (first, number)
        self.open: list[int] = []  # gaps in use, in order
        self._match_large()
        for length in sorted((x for x in self.left if 3 * x <= capacity), reverse=True):
            self._fill(length)

    def _place(self, length: int, n: int, sequence: int, offset: int, each: int = 1) -> None:
        self.runs.append((length, self.ranked[length], sequence, offset, each))
        self.ranked[length] += n
        self.left[length] -= n

    def _add_gap(self, gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in self.gaps:
                insort(self.open, gap)
            self.gaps.setdefault(gap, []).append((sequence, n))

    def _match_large(self) -> None:
        large = sorted(x for x in self.left if 3 * x > self.capacity)
        while large:
            length = large[-1]
            k = min(bisect_left(large, self.capacity - length + 1), len(large)) - 1
            partner = large[k] if k >= 0 else None
            if partner == length and self.left[length] == 1:
                partner = large[k - 1] if k else None
            if partner == length:
                n = self.left[length] // 2
            else:
                n = self.left[length] if partner is None else min(self.left[length], self.left[partner])
            self._place(length, n, self.n_sequences, 0)
            if partner is not None:
                self._place(partner, n, self.n_sequences, length)
            self._add_gap(self.capacity - length - (partner or 0), self.n_sequences, n)
            self.n_sequences += n
            large = [x for x in large if self.left[x]]

    def _fill(self, length: int) -> None:
        """Put all pieces of a small length into the tightest gaps, then into new sequences."""
        while self.left[length]:
            n, k = self.left[length], bisect_left(self.open, length)
            if k == len(self.open):
                each = self.capacity // length
                self._add_gap(self.capacity, self.n_sequences, -(-n // each))
                self.n_sequences += -(-n // each)
                continue
            gap = self.open[k]
            sequence, number = self.gaps[gap].pop()
            if not self.gaps[gap]:
                del self.gaps[gap], self.open[k]
            each = gap // length
            full = min(number, n // each)
            if full:
                self._place(length, full * each, sequence, self.capacity - gap, each)
                self._add_gap(gap - each * length, sequence, full)
            elif n < each:  # one sequence takes all that are left
                self._place(length, n, sequence, self.capacity - gap, n)
                self._add_gap(gap - n * length, sequence, 1)
                full = 1
            self._add_gap(gap, sequence + full, number - full)

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and their ranks from 0 within a length."""
        runs = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 5)
        span = int(runs[:, 1].max(initial=0)) + 1
        span = max(span, int(rank.max(initial=0)) + 1)
        run = np.searchsorted(runs[:, 0] * span + runs[:, 1], length * span + rank, side="right") - 1
        _, first, sequence, offset, each = runs[run].T
        nth = rank - first
        return sequence + nth // each, offset + nth % each * length


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with a ``sequence_id``, dense from 0, and an ``offset`` in the sequence.

    ``pieces`` has ``doc_id, piece`` and a ``length`` of 1 to ``capacity``, and is read twice, so
    it should be a stored table. The pieces of a sequence follow each other without gaps.
    """
    n_parts = max(LEAST_PARTS, pieces.count() // PIECES_IN_PART)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_parts)).cast("int")
    parts = saved(pieces.groupBy("length", part.alias("part")).agg(F.count(F.lit(1)).alias("n")), "length-counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = PackingPlan(counts, capacity)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("part", part)
        .withColumn("nth", F.row_number().over(within) - 1)
        .join(bases, ["length", "part"])
        .select(*pieces.columns, (F.col("base") + F.col("nth")).alias("rank"))
    )
    names = [*pieces.columns, "sequence_id", "offset"]
    length_at = names.index("length")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch.column(length_at).to_numpy(), batch.columns[-1].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names)

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(placed, StructType([*pieces.schema.fields, *added]))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise documents and pack them: the columns of :func:`token_pieces` and :func:`pack`.

    Rows without an id are left out, other columns of ``docs`` are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    return pack(saved(token_pieces(texts, tokenizer, capacity), "token-pieces"), capacity)


ship_with_tasks(__name__)
