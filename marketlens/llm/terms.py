"""Words and shingles of Arrow text columns as NumPy hash arrays.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. All functions
work on whole columns at once, so a task spends its time in NumPy and not per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_BLOCK_BYTES = 1 << 20
SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be compared."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


def utf8_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes, so that the arrays made of them stay small."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        _, rows = utf8_column(chunk)
        begin = 0
        while begin < len(chunk):
            end = max(begin + 1, int(np.searchsorted(rows, rows[begin] + size, side="right")) - 1)
            yield chunk.slice(begin, end - begin)
            begin = end


@dataclass
class Words:
    """The words of several texts, in order. Word i is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash per word, or of its first ``prefix`` bytes."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        begin = 0
        while begin < len(out):
            end = max(begin + 1, int(np.searchsorted(self.ends, self.starts[begin] + _BLOCK_BYTES)))
            starts, ends = self.starts[begin:end], self.ends[begin:end]
            if prefix is not None:
                ends = np.minimum(ends, starts + prefix)
            lengths = ends - starts
            heads = np.cumsum(lengths) - lengths
            place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
            powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
            letters = _LOWER[self.data[place + np.repeat(starts, lengths)]]
            values = (letters.astype(np.uint64) + np.uint64(1)) * powers[place]
            out[begin:end] = np.add.reduceat(values, heads)
            begin = end
        return mix(out)


def split_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """Find the words of every text of a column; a null or blank text has none."""
    data, rows = utf8_column(column)
    inside = ~_IS_SPACE[data]
    starts, stops = inside.copy(), inside.copy()
    edges = rows[(rows > 0) & (rows < len(data))]
    joined = inside[1:] & inside[:-1]
    starts[1:] &= ~joined
    stops[:-1] &= ~joined
    starts[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    begin = np.flatnonzero(starts)
    return Words(data, begin, np.flatnonzero(stops) + 1, np.searchsorted(begin, rows))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text after text, and each text's first index.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    h, counts = words.hashes(), words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    last = np.repeat(words.first[1:], n)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = at + k < last
        out = out * _BASE + np.where(inside, h[np.minimum(at + k, len(h) - 1)], np.uint64(k)) if len(h) else out
    return mix(out), first


def joined_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased words with one space behind each, and where they start and end there."""
    lengths = words.ends - words.starts
    starts = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int(lengths.sum()) + len(lengths), 0x20, dtype=np.uint8)
    inside = np.ones(len(out), dtype=bool)
    inside[starts + lengths] = False
    out[inside] = _LOWER[words.data[~_IS_SPACE[words.data]]]
    return out, starts, starts + lengths
