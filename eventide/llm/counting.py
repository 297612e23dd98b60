"""Byte-wise splitting of whole texts for tasks that count words."""

from __future__ import annotations

from collections.abc import Iterator

from eventide.shipping import ship_with_tasks

BLOCK_BYTES = 1 << 20
_LOWER = bytes(range(256)).lower()
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in _LOWER)
_CLAUSES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in _LOWER)


def letters_only(text: bytes) -> bytes:
    """The text with A-Z in lower case and a space for every other ASCII character."""
    return text.translate(_LETTERS)


def clauses(text: bytes) -> bytes:
    """The text with A-Z in lower case, a line end for every mark that ends a clause, and spaces between words."""
    return text.translate(_CLAUSES)


def blocks(text: bytes, end: bytes = b" ") -> Iterator[bytes]:
    """The text in blocks of about a megabyte, cut where ``end`` stands."""
    start = 0
    while start < len(text):
        stop = text.find(end, start + BLOCK_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


ship_with_tasks(__name__)
