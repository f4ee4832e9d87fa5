"""Vectorised word splitting and hashing over batches of UTF-8 text.

Python workers receive text as Arrow columns, whose values lie one after another in one byte buffer.
The functions here work on that buffer with numpy, so no Python object is made for a word.

Hashes are 64-bit and depend on the text alone: every task, run and machine gets the same values.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and leaves all other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_STEP = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2^64; grown when a longer text comes."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            self.up, self.down = self._table(self.base, size), self._table(self.inverse, size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        return np.multiply.accumulate(table)


_BYTE_POWERS = _Powers(_BASE)
_WORD_POWERS = tuple(_Powers(x) for x in _STEP)


def in_parts(batches: Iterable[pa.RecordBatch], n_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, without copying them, so that what is made of a batch stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, n_rows):
            yield batch.slice(first, n_rows)


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of runs of rows holding about `size` bytes; offsets start at 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offs = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if column.null_count and np.diff(offs)[column.is_null().to_numpy(zero_copy_only=False)].any():
        yield from text_slices(column.fill_null(""), size)  # bytes under a null count for nothing
        return
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offs, offs[first] + size, side="right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offs[first] : offs[end]], offs[first : end + 1] - offs[first]
        first = end


def word_starts(data: np.ndarray, offs: np.ndarray, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Positions where words start, and for each text the index of its first word (one entry more than texts)."""
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offs[:-1][offs[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offs)


def word_hashes(data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One 64-bit hash for each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = np.where(gaps, np.uint64(0), _BYTE_VALUES)
    up, down = _BYTE_POWERS.upto(len(data))
    return mixed(np.add.reduceat(values[data] * up, starts) * down[starts])


def window_hashes(words: np.ndarray, k: int, which: int = 0) -> np.ndarray:
    """Hash of each run of k words, by the index of its first; `which` picks one of two independent functions.

    Runs that cross from one text into the next are included: callers leave them out.
    """
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORD_POWERS[which].upto(len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=total[1:])
    return mixed((total[k:] - total[:-k]) * down[:n])


def inside_text(first_word: np.ndarray, k: int) -> np.ndarray:
    """For each run of k words, by the index of its first: whether it lies within one text."""
    n = int(first_word[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(first_word[1:], np.diff(first_word))
    return np.arange(n) + k <= ends[:n]
