"""Token ids, packed sequences and binary shards, checked by exact round trips."""

from __future__ import annotations

import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from eventide.llm.packing import PackingPlan, pack_documents
from eventide.llm.token_shards import materialise, permuted, read_sequences
from eventide.llm.tokens import PieceEncoder, default_tokenizer, encoder


def test_tasks_of_a_worker_share_the_encoder():
    tasks = [cloudpickle.loads(cloudpickle.dumps(encoder)) for _ in range(2)]
    assert tasks[0](default_tokenizer()) is tasks[1](default_tokenizer())


def test_table_of_pieces_grows_with_them():
    own = PieceEncoder(default_tokenizer())
    small = len(own.keys)
    assert small < 1 << 20
    texts = pa.array([" ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676 % 26)}{chr(97 + k // 17576)}" for k in range(120_000))])
    for _ in range(2):
        (_, ids, _), = own.encode(texts)
        assert ids.tolist() == own.whole.encode(texts[0].as_py(), add_special_tokens=False).ids
    assert len(own.keys) > small


def ids_of(text: str | None) -> list[int]:
    return encoder(default_tokenizer()).whole.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(), st.text(alphabet="aB'sé×!1 \n<|endoftext|>")), min_size=1, max_size=6))
def test_ids_are_the_tokenizers(texts):
    for first, ids, at in encoder(default_tokenizer()).encode(pa.array(texts, pa.string())):
        for k in range(len(at) - 1):
            assert ids[at[k] : at[k + 1]].tolist() == ids_of(texts[first + k])


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=60))))
def test_plan_places_every_piece_once_and_without_gaps(case):
    capacity, lengths = case
    number, count = np.unique(np.array(lengths, dtype=int), return_counts=True)
    plan = PackingPlan(dict(zip(number.tolist(), count.tolist())), capacity)
    length = np.repeat(number, count)
    rank = np.concatenate([np.arange(n) for n in count]) if len(count) else length
    filled = defaultdict(list)
    for s, o, n in zip(*plan.places(length, rank), length):
        filled[s].append((o, n))
    assert sorted(filled) == list(range(plan.n_sequences))
    for places in filled.values():
        at = 0
        for o, n in sorted(places):
            assert o == at
            at += n
        assert at <= capacity
    # Best fit leaves no two sequences that are both half empty.
    assert plan.n_sequences <= max(1, 2 * sum(lengths) / capacity) or not lengths


def test_packed_documents(odd_docs, odd_rows, no_docs):
    rows = pack_documents(odd_docs, default_tokenizer(), capacity=64).collect()
    assert pack_documents(no_docs, default_tokenizer()).count() == 0
    want = sorted(
        (i, k, 64 * k, len(part), zlib.crc32(part.tobytes()))
        for i, t in odd_rows if i is not None
        for ids in [np.array([*ids_of(t), 0], "<u4")]
        for k, part in enumerate(ids[a : a + 64] for a in range(0, len(ids), 64))
    )
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64


@pytest.mark.parametrize("n", [1, 2, 3, 100, 4097])
def test_permutation(n):
    slots = permuted(np.arange(n), n, key=9)
    assert sorted(slots.tolist()) == list(range(n))
    assert n < 100 or slots.tolist() != permuted(np.arange(n), n, key=10).tolist()


def test_shards_hold_every_token_once(odd_docs, odd_rows, no_docs):
    folder = tempfile.mkdtemp(prefix="eventide-shards-")
    rows = sorted(materialise(odd_docs, default_tokenizer(), folder, length=32, key=5).collect(), key=lambda r: r["slot"])
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    shards = {s: read_sequences(folder, s, 32) for s in {r["shard"] for r in rows}}
    tokens = defaultdict(int)
    for r in rows:
        sequence = shards[r["shard"]][r["byte_offset"] // 64]
        assert zlib.crc32(sequence.tobytes()) == r["ids_crc32"]
        for t in sequence[: r["n_tokens"]]:
            tokens[t] += 1
    want = defaultdict(int)
    for i, t in odd_rows:
        for token in [*ids_of(t), 0] if i is not None else []:
            want[token] += 1
    assert tokens == want
    assert {i for r in rows for i in r["doc_ids"]} == {i for i, _ in odd_rows} - {None}
    first = min(shards)
    assert (read_sequences(folder, first, 32, first=3, n=2) == shards[first][3:5]).all()
    assert materialise(no_docs, default_tokenizer(), tempfile.mkdtemp(prefix="eventide-shards-")).count() == 0
