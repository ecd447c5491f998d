"""Hashes of the words and shingles of many texts at once, on Arrow columns.

A word is a run of bytes other than the six ASCII white-space characters. Texts are read straight
from the Arrow buffers, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse, modulo 2**64."""
    global _powers
    if _powers.ndim == 1 or _powers.shape[1] < n:
        size = max(n, 1 << 18)
        table = np.ones((2, size), np.uint64)
        table[0, 1:] = MULTIPLIER
        table[1, 1:] = pow(MULTIPLIER, -1, 1 << 64)
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers[0, :n], _powers[1, :n]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: int, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive pieces of about ``limit`` bytes of text, a longer text by itself."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    groups = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = np.flatnonzero(np.diff(groups)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry: the end)."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


class Words:
    """The words of a column of texts: ``hashes``, byte ``starts`` and ``ends``, and ``first``, the
    number of each text's first word (one more entry: the number of words)."""

    def __init__(self, column: pa.Array, lower: bool = False):
        raw, texts = text_bytes(column)
        self.raw, self.texts = raw, texts
        inside = ~SPACE[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[texts] = True
        before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
        after = np.concatenate((inside[1:], [False])) if len(raw) else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, texts)
        power, inverse = powers(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(((LOWER[raw] if lower else raw).astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    rolled = np.zeros(len(h), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(h))  # words from here to the text's end
    for k in range(size):
        term = np.zeros(len(h), np.uint64)
        term[:len(h) - k] = h[k:]
        rolled = rolled * np.uint64(MULTIPLIER) + np.where(left > k, term, np.uint64(0))
    keep = left >= size
    short = first[:-1][(counts > 0) & (counts < size)]
    keep[short] = True
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(rolled[keep]), np.concatenate(([0], np.cumsum(made)))
