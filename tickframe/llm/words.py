"""Words of UTF-8 text columns as numpy arrays, for Arrow batches inside tasks.

A word is a longest run of digits, letters a-z after lower-casing A-Z, and non-ASCII
characters.  On UTF-8 bytes that is a 256-entry table lookup, so a batch is cut into
words and hashed without a Python loop over its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

# Batches are worked on in slices of about this many text bytes, which bounds the
# memory of the arrays below; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array and the offset of each text; null reads as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    kind = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of the column that hold about ``limit`` bytes each."""
    return ranges(utf8(column)[1], limit)


def ranges(at: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each, where row i starts at byte ``at[i]``."""
    row, rows = 0, len(at) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every span, from one running sum."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """All words of a slice of texts, in order."""

    data: np.ndarray   # lower-cased bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray
    text: np.ndarray   # index of the text that holds the word
    hash: np.ndarray
    counts: np.ndarray  # words per text

    def run_hashes(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words that begin at each word; see ``run_ok``."""
        n = max(0, len(self.hash) - length + 1)
        out = np.zeros(n, np.uint64)
        for i in range(length):
            out = out * np.uint64(_BASE) + self.hash[i:i + n]
        return mix(out)

    def run_ok(self, length: int) -> np.ndarray:
        """Whether the ``length`` words that begin at a word lie in one text."""
        n = max(0, len(self.text) - length + 1)
        return self.text[:n] == self.text[length - 1:length - 1 + n]


def words_of(column: pa.Array) -> Words:
    data, at = utf8(column)
    data = LOWER[data]
    inside = IS_WORD[data]
    # An edge is where a run begins or ends; runs also end where a text ends.
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[at] = True
    edge = np.flatnonzero(edge)
    if len(edge) < 2:
        start = end = np.zeros(0, np.int64)
    else:
        word = inside[edge[:-1]]
        start, end = edge[:-1][word], edge[1:][word]
    text = np.searchsorted(at, start, "right") - 1
    counts = np.bincount(text, minlength=len(column)).astype(np.int64)
    return Words(data, start, end, text, span_hashes(data, start, end), counts)
