"""Token ids of texts by a tokenizer file, many texts at a time.

For a tokenizer that drops white space, a text's ids are the ids of its pieces in order: runs
of letters, single digits and runs of other characters. Pieces are found and looked up with
numpy for a whole block of texts; the tokenizer itself sees each new piece once per worker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventide.llm.words import text_blocks, word_bounds, word_hashes
from eventide.shipping import kept_by_worker, ship_with_tasks

LEAST_PLACES = 1 << 17  # of the table of pieces; it doubles when it fills
MOST_PIECES = 1 << 20
LETTER, DIGIT, OTHER = 1, 2, 3
# Class of every byte of a lower-cased text, where a word has only ASCII and the letters À to ÿ.
CLASSES = np.full(256, OTHER, dtype=np.uint8)
CLASSES[ord("0") : ord("9") + 1] = DIGIT
CLASSES[ord("a") : ord("z") + 1] = LETTER
CLASSES[0x80:] = LETTER
# Bytes whose word is left to the tokenizer as a whole: contractions, controls, signs, other scripts.
RARE = np.zeros(256, dtype=bool)
RARE[[*range(9), *range(14, 32), ord("'"), 127, 0x97, 0xB7, *range(0xC0, 0xC3), *range(0xC4, 256)]] = True


def default_tokenizer() -> str:
    """Path of the word-level byte-pair tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoder(path: str) -> "PieceEncoder":
    """The worker's encoder for a tokenizer file, loaded once."""
    encoders = kept_by_worker().setdefault("encoders", {})
    if path not in encoders:
        encoders[path] = PieceEncoder(path)
    return encoders[path]


class PieceEncoder:
    """Encodes columns of texts; remembers the ids of up to a million pieces."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        suffix = config["model"].get("end_of_word_suffix")
        steps = config["pre_tokenizer"].get("pretokenizers", [])
        if not suffix or not any(x["type"] == "Split" and x["behavior"] == "Removed" for x in steps):
            raise ValueError(f"{path}: the tokenizer must drop white space and mark word ends")
        self.whole = Tokenizer.from_str(json.dumps(config))
        # For pieces that are cut and in lower case already.
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        cut = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}
        self.cut = Tokenizer.from_str(json.dumps(config | {"normalizer": None, "added_tokens": [], "pre_tokenizer": cut}))
        self.special = [x["content"].encode() for x in config["added_tokens"]]
        vocabulary = config["model"]["vocab"]
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_piece[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(LEAST_PLACES, dtype=np.uint64)
        self.start = np.zeros(LEAST_PLACES, dtype=np.int32)
        self.length = np.zeros(LEAST_PLACES, dtype=np.int32)
        self.ids = np.zeros(LEAST_PLACES, dtype=np.uint32)
        self.n_keys = self.n_ids = 0

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks of texts: number of the first text, ids of all texts, and where each text's ids begin."""
        for first, data, offsets in text_blocks(column):
            if any(s in data.tobytes() for s in self.special):
                some = column[first : first + len(offsets) - 1].to_pylist()
                ids = [np.array(self.whole.encode(t or "", add_special_tokens=False).ids, np.uint32) for t in some]
                yield first, np.concatenate(ids), np.cumsum([0, *map(len, ids)])
                continue
            begin, end, first_piece, rare = self._pieces(data, offsets)
            at = self._look_up(data, begin, end, word_hashes(data, begin, end), rare)
            length = self.length[at].astype(np.int64)
            ends = np.cumsum(length)
            total = int(ends[-1]) if len(ends) else 0
            where = np.repeat(self.start[at] - (ends - length), length) + np.arange(total)
            yield first, self.ids[where], np.concatenate([[0], ends])[first_piece]

    @staticmethod
    def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        begin, end, _ = word_bounds(data, offsets)
        kind, inside = CLASSES[data], np.zeros(len(data) + 1, dtype=np.int8)
        inside[begin] += 1
        inside[end] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        cut[:-1] &= inside
        cut[begin] = False
        seen = np.concatenate([[0], np.cumsum(RARE[data], dtype=np.int32)])
        whole = seen[end] > seen[begin]
        for a, z in zip(begin[whole], end[whole]):
            cut[a:z] = False
        starts, stops = cut.copy(), cut
        starts[begin] = True
        stops[end] = True
        starts, stops = np.flatnonzero(starts), np.flatnonzero(stops)
        return starts, stops, np.searchsorted(starts, offsets), seen[stops] > seen[starts]

    def _look_up(self, data, begin, end, hashes, rare) -> np.ndarray:
        hashes = hashes | np.uint64(1)  # zero marks an empty place
        at = self._places(hashes)
        new = np.flatnonzero(self.keys[at] != hashes)
        if len(new):
            if self.n_keys > MOST_PIECES:
                self._forget()
                new = np.arange(len(hashes))
            fresh, which = np.unique(hashes[new], return_index=True)
            which = new[which]
            text = data.tobytes()
            pieces = [text[a:z] for a, z in zip(begin[which].tolist(), end[which].tolist())]
            self._learn(fresh, pieces, np.flatnonzero(~rare[which]), np.flatnonzero(rare[which]))
            at = self._places(hashes)
        return at

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of every hash in the table, or the empty place where it belongs."""
        mask = np.uint64(len(self.keys) - 1)
        at = ((hashes >> np.uint64(20)) & mask).astype(np.int64)
        held = self.keys[at]
        left = np.flatnonzero((held != hashes) & (held != 0))
        while len(left):
            at[left] = (at[left] + 1) & int(mask)
            held = self.keys[at[left]]
            left = left[(held != hashes[left]) & (held != 0)]
        return at

    def _learn(self, hashes: np.ndarray, pieces: list[bytes], plain: np.ndarray, rare: np.ndarray) -> None:
        found, lengths = [], np.zeros(len(pieces), dtype=np.int64)
        for k in range(0, len(plain), 200):
            some = plain[k : k + 200]
            text = b" ".join([pieces[i] for i in some]).decode().lower()
            ids = np.array(self.cut.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            lengths[some] = np.diff(np.flatnonzero(self.ends_piece[ids]), prepend=-1)
            found.append(ids)
        for i in rare:
            ids = self.whole.encode(pieces[i].decode(), add_special_tokens=False).ids
            lengths[i] = len(ids)
            found.append(np.array(ids, np.uint32))
        order, starts = np.concatenate([plain, rare]), np.zeros(len(pieces), dtype=np.int64)
        starts[order] = self.n_ids + np.cumsum(lengths[order]) - lengths[order]
        n_ids = self.n_ids + int(lengths.sum())
        if n_ids > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(n_ids, np.uint32)])
        self.ids[self.n_ids : n_ids] = np.concatenate(found)
        self.n_ids = n_ids
        while self.n_keys + len(hashes) > 0.7 * len(self.keys):
            self._grow()
        self._insert(hashes, starts, lengths)

    def _grow(self) -> None:
        used = np.flatnonzero(self.keys)
        old = self.keys[used], self.start[used], self.length[used]
        size, self.n_keys = 2 * len(self.keys), 0
        self.keys, self.start, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int32), np.zeros(size, np.int32)
        self._insert(*old)

    def _insert(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        left = np.arange(len(hashes))
        while len(left):  # of those that want the same empty place, one gets it in each turn
            at, one = np.unique(self._places(hashes[left]), return_index=True)
            now = left[one]
            self.keys[at], self.start[at], self.length[at] = hashes[now], starts[now], lengths[now]
            left = np.delete(left, one)
        self.n_keys += len(hashes)


ship_with_tasks(__name__)
