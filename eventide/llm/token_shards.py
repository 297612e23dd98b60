"""Token ids of a corpus in training order, as binary shards of fixed stride.

Documents are tokenised and joined into sequences of one length. A keyed Feistel permutation
of the sequence numbers gives every sequence its slot in the training order; where the
network leaves the range it is applied again until it is back inside. The order needs no
sort and no stored list: any slot can be computed from the key. A shard holds a range of
slots, and a sequence starts at its slot times the stride, so training reads forward and can
resume at any slot.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tokens import encoder
from eventide.llm.work import saved, texts_of
from eventide.shipping import ship_with_tasks

ROUNDS = 6
LEAST_PER_SHARD = 512
MOST_SHARDS = 100_000
SEQUENCES = "part int, nth bigint, n_tokens int, doc_ids array<bigint>, ids binary"
SHARD_ROWS = "slot bigint, shard int, byte_offset bigint, n_tokens int, doc_ids array<bigint>, ids_crc32 bigint"


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Slot of each number below ``n``: a permutation of 0 to ``n - 1`` that ``key`` selects."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    slots = np.asarray(numbers).astype(np.uint64)
    left = np.arange(len(slots))
    while len(left):
        a, b = slots[left] >> half, slots[left] & low
        for k in keys:
            mixed = (b + k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            a, b = b, a ^ (mixed >> np.uint64(32) & low)
        slots[left] = a << half | b
        left = left[slots[left] >= n]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int, closing_id: int = 0) -> DataFrame:
    """Sequences of ``length`` ids: ``part, nth, n_tokens, doc_ids, ids``.

    ``docs`` has ``doc_id`` and ``text``. The ids of a task's documents, each with a closing
    id, follow each other without gaps; its last sequence is filled up with the closing id,
    which ``n_tokens`` doesn't count. ``part`` and ``nth`` name the task and the place in it,
    ``doc_ids`` the documents in the sequence, and ``ids`` is compressed.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, nth = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        ids, ends, doc_ids = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal ids, ends, doc_ids, nth
            rows = []
            while len(ids) - len(rows) * length >= (1 if last else length):
                at = len(rows) * length
                some = ids[at : at + length]
                inside = slice(np.searchsorted(ends, at, side="right"), np.searchsorted(ends, at + len(some)) + 1)
                filled = np.full(length, closing_id, dtype="<u4")
                filled[: len(some)] = some
                rows.append((part, nth, len(some), doc_ids[inside], zlib.compress(_stored(filled), 1)))
                nth += 1
            used = min(len(rows) * length, len(ids))
            done = np.searchsorted(ends, used, side="right")
            ids, ends, doc_ids = ids[used:], ends[done:] - used, doc_ids[done:]
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["part", "nth", "n_tokens", "doc_ids", "ids"])

        for batch in batches:
            batch_ids = batch.column(0).to_numpy()
            for first, found, at in encode(batch.column(1)):
                n = len(at) - 1
                ends = np.concatenate([ends, len(ids) + at[1:] + np.arange(1, n + 1)])
                doc_ids = np.concatenate([doc_ids, batch_ids[first : first + n]])
                ids = np.concatenate([ids, np.insert(found, at[1:], closing_id)])
                yield cut(last=False)
        yield cut(last=True)

    return docs.select("doc_id", "text").mapInArrow(sequences, SEQUENCES)


def _stored(ids: np.ndarray) -> bytes:
    """Ids as little-endian 16-bit numbers; a larger vocabulary doesn't fit."""
    if len(ids) and ids.max() > 0xFFFF:
        raise ValueError("token ids above 65535 don't fit in two bytes")
    return ids.astype("<u2").tobytes()


def write_shards(sequences: DataFrame, folder: str, length: int, key: int) -> DataFrame:
    """Write sequences to ``folder`` in the order of ``key`` and return one row for each slot.

    ``sequences`` comes from :func:`token_sequences` and is read twice, so it should be a
    stored table. Returns ``slot, shard, byte_offset, n_tokens, doc_ids, ids_crc32``. A shard
    appears under its name when it is complete; a task that runs again writes it again alike.
    """
    counts = {r["part"]: r["n"] for r in sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    base, total = {}, 0
    for part in sorted(counts):
        base[part], total = total, total + counts[part]
    per_shard = max(LEAST_PER_SHARD, -(-total // MOST_SHARDS))
    stride = 2 * length

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.array([base[p] for p in batch.column(0).to_pylist()], np.int64) + batch.column(1).to_numpy()
            slots = permuted(numbers, total, key)
            columns = [pa.array(slots), pa.array((slots // per_shard).astype(np.int32)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "n_tokens", "doc_ids", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard, out, draft = None, None, ""

        def close() -> None:
            if out is not None:
                out.close()
                store.move(draft, shard_path(root, shard))

        for batch in batches:
            checks, offsets = [], []
            for number, slot, ids in zip(*(batch.column(c).to_pylist() for c in (1, 0, 4))):
                if number != shard:
                    close()
                    shard, draft = number, f"{root}/draft-{uuid.uuid4().hex}"
                    out = store.open_output_stream(draft)
                raw = zlib.decompress(ids)
                out.write(raw)
                checks.append(zlib.crc32(raw))
                offsets.append((slot - shard * per_shard) * stride)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(offsets, pa.int64()), *batch.columns[2:4], pa.array(checks, pa.int64())],
                ["slot", "shard", "byte_offset", "n_tokens", "doc_ids", "ids_crc32"],
            )
        close()

    placed = sequences.mapInArrow(place, "slot bigint, shard int, n_tokens int, doc_ids array<bigint>, ids binary")
    n_shards = max(1, -(-total // per_shard))
    ordered = placed.repartition(n_shards, "shard").sortWithinPartitions("slot")
    return saved(ordered.mapInArrow(write, SHARD_ROWS), "shard-rows")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder.rstrip('/')}/shard-{shard:05d}.bin"


def read_sequences(folder: str, shard: int, length: int, first: int = 0, n: int = -1) -> np.ndarray:
    """``n`` sequences of a shard from its ``first`` one on, one a row; all that follow by default."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(shard_path(root, shard)) as f:
        f.seek(first * 2 * length)
        raw = f.read(n * 2 * length if n >= 0 else None)
    return np.frombuffer(raw, dtype="<u2").reshape(-1, length)


def materialise(
    docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, key: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and write them to ``folder``; returns the rows of :func:`write_shards`.

    A null or empty text is its closing id alone. Without documents there is no shard. Rows
    without an id are left out, other columns of ``docs`` are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    return write_shards(saved(token_sequences(texts, tokenizer, length), "token-sequences"), folder, length, key)


ship_with_tasks(__name__)
