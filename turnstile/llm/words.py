"""Whole text columns as numpy arrays: word bounds, lower-cased bytes and 64-bit word hashes.

A word is a run of characters other than space and U+0009 to U+000D.  Only A-Z are lower-cased.
Batches are cut into blocks of about a megabyte, so memory stays bounded whatever the batch holds;
a single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd factor and its inverse modulo 2**64: a word's polynomial hash is a difference of prefix
# sums, moved back to position 0 by the inverse power.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


class Words(NamedTuple):
    data: np.ndarray    # lower-cased bytes of all texts, one after the other
    start: np.ndarray   # of each word, in data
    end: np.ndarray
    text: np.ndarray    # index of the word's text
    hash: np.ndarray    # unsigned 64-bit


def _power_tables(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        size = max(n, BLOCK_BYTES)
        grown = np.empty((2, size), np.uint64)
        for row, factor in zip(grown, (_FACTOR, _INVERSE)):
            row[:] = factor
            row[0] = 1
            np.multiply.accumulate(row, out=row)
        _powers = grown
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's offset in them; a null counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts (first, past the last) that hold about ``size`` bytes each."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, to
        at = to


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of unsigned 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that ``offsets`` marks in ``data``."""
    low, solid = _LOWER[data], ~_SPACE[data]
    n = len(data)
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < n)]  # texts touch here without a space
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    forth, back = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * forth[:n], out=sums[1:])
    hashed = mixed((sums[end] - sums[start]) * back[start])
    return Words(low, start, end, np.searchsorted(offsets, start, "right") - 1, hashed)


def word_blocks(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Words of a string column, block by block: first row, row past the last, words."""
    data, offsets = text_bytes(column)
    for at, to in blocks(offsets):
        yield at, to, split_words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
