"""Hashes of words and word runs, computed for a whole Arrow column at once with numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventide.shipping import ship_with_tasks

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
# White space, and the ASCII characters that are neither letters nor digits.
NO_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
BLOCK_BYTES = 1 << 18  # a block's arrays take some 50 times as much, in each Python worker
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_RUN_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit of the input counts."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            t = np.full(size, base, dtype=np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers[:] = tables
    return _powers


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: number of the first text, lower-cased bytes, offsets of the texts.

    A null text counts as empty. A block holds about ``BLOCK_BYTES``, or one longer text.
    """
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = memoryview(data) if data is not None else memoryview(b"")
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, n)
        block = bytes(raw[offsets[first] : offsets[last]]).lower()
        yield first, np.frombuffer(block, dtype=np.uint8), offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and for every text the number of its first word (plus the total).

    ``between`` tells for every byte value whether it separates words.
    """
    inside = ~between[data]
    joined = np.zeros(len(data) + 1, dtype=bool)  # whether a byte continues the word before it
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[offsets] = False
    begin = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    return begin, end, np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` words, in order; shorter input gives none."""
    if len(words) < n:
        return words[:0]
    total = words[: len(words) - n + 1] * _RUN_FACTORS[0]
    for k in range(1, n):
        total += words[k : len(words) - n + 1 + k] * _RUN_FACTORS[k]
    return mix(total)


ship_with_tasks(__name__)
