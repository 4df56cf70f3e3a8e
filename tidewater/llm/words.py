"""Vectorised word and shingle hashing over Arrow string columns.

A word is a maximal run of bytes outside a separator set, with A-Z lower-cased.
Each word gets a 64-bit polynomial hash read off prefix sums, so a whole batch of
texts is hashed with a few array passes and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
SLICE_BYTES = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_BASE_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser (splitmix64) applied to each element."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(count: int, start: int = 1) -> np.ndarray:
    """Deterministic 64-bit seeds."""
    return mix(np.arange(start, start + count, dtype=np.uint64) * _STEP)


class WordHasher:
    """Hashes the words of texts; separators are the given bytes."""

    def __init__(self, separators: bytes = WHITE_SPACE) -> None:
        values = seeds(256, start=1000)
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        self._is_word = np.ones(256, dtype=bool)
        self._is_word[list(separators)] = False
        values[~self._is_word] = 0
        self._values = values
        self._powers = self._inverses = np.empty(0, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            size = max(size, SLICE_BYTES)
            self._powers = np.cumprod(np.full(size, _BASE), dtype=np.uint64)
            self._inverses = np.cumprod(np.full(size, _BASE_INVERSE), dtype=np.uint64)

    def hash(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of texts laid end to end in ``data``, and where each text's words begin.

        ``offsets`` has one more entry than there are texts, as in an Arrow string array.
        """
        base, end = int(offsets[0]), int(offsets[-1])
        data, bounds = data[base:end], offsets.astype(np.int64) - base
        if end == base:
            return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
        self._grow(len(data))
        word = self._is_word[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        before = np.empty(len(data), dtype=bool)
        before[0], before[1:] = False, word[:-1]
        starts = np.flatnonzero(word & (~before | edge[:-1]))
        after = np.empty(len(data), dtype=bool)
        after[-1], after[:-1] = False, word[1:]
        ends = np.flatnonzero(word & (~after | edge[1:])) + 1
        sums = np.empty(len(data) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(self._values[data] * self._powers[:len(data)], dtype=np.uint64, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._inverses[starts]), np.searchsorted(starts, bounds)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``SLICE_BYTES``; a longer text is a run of its own.

    Yields first row, row after the last, the UTF-8 bytes and the offsets of the run. Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer and data_buffer.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data, offsets[first:last + 1]
        first = last


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, sorted, and where each text's shingles begin.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    factor = seeds(size, start=5000) | np.uint64(1)
    count = len(words) - size + 1
    rolled = np.zeros(max(count, 0), dtype=np.uint64)
    for k in range(size if count > 0 else 0):
        rolled += words[k:k + count] * factor[k]
    rolled = mix(rolled)
    parts, sizes = [], np.zeros(len(bounds), dtype=np.int64)
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if end - start >= size:
            one = np.unique(rolled[start:end - size + 1])
        elif end > start:
            short = words[start:end]
            one = mix(np.sum(short * factor[:len(short)], dtype=np.uint64, keepdims=True) + np.uint64(len(short)))
        else:
            continue
        parts.append(one)
        sizes[i + 1] = len(one)
    return (np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)), np.cumsum(sizes)
