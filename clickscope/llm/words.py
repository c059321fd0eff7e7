"""Words, lines and span hashes of a text column, computed on whole Arrow batches.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), which in UTF-8 equals the pattern
``[^\\x20\\x09-\\x0D]+``. Texts are processed in slices of bounded size, so a
task's memory depends on the longest single text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# An odd base has an inverse modulo 2**64, so a span's hash does not depend on
# where the span starts.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers 0..n of the base and of its inverse, kept for the next call."""
    if len(_tables[0]) <= n:
        size = max(n + 1, SLICE_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _tables[k] = np.multiply.accumulate(factors)
    return _tables


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SpanHash:
    """64-bit hashes of any spans of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._inverse = _powers(n)[1]
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(n)[0][:n], out=self._prefix[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._prefix[stop] - self._prefix[start]) * self._inverse[start])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text or one row."""
    for batch in batches:
        offsets = _buffers(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each text starts."""
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Texts:
    """The texts of one slice and the words in them; null counts as empty.

    ``start``/``stop`` are the byte positions of each word, ``first`` has for
    every text the number of its first word, with one more entry at the end.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = SPACE, fold: np.ndarray | None = None):
        self.data, self.offsets = _buffers(column)
        if fold is not None:
            self.data = fold[self.data]
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = ~separators[self.data]
        here, before, after = solid[1:-1], solid[:-2].copy(), solid[2:].copy()
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before[inner] = False
        after[inner - 1] = False
        self.solid = here
        self.start = np.flatnonzero(here & ~before)
        self.stop = np.flatnonzero(here & ~after) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self) -> np.ndarray:
        return SpanHash(self.data)(self.start, self.stop)

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte flag or number over each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text number and first word of every run of ``size`` words of one text."""
        count = np.maximum(np.diff(self.first) - size + 1, 0)
        text = np.repeat(np.arange(len(self)), count)
        return text, np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + self.first[text]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    edge = np.zeros(n + size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return np.cumsum(edge)[:n] > 0


def repeats(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose value occurs earlier in the group, and those of all values found twice."""
    order = np.lexsort((np.arange(len(value)), value, group))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (np.diff(value[order]) == 0) & (np.diff(group[order]) == 0)
    return order[same[:-1]], order[same[:-1] | same[1:]]
