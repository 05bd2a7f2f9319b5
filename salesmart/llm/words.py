"""Word, line and shingle hashes of whole texts, computed for many documents at once.

The functions read the UTF-8 bytes of an Arrow string array in place. Words are
the longest runs without ``\\x20`` and ``\\x09``-``\\x0D``; all of these are
single bytes in UTF-8, so bytes can be compared instead of characters. Hashes
have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WINDOW_FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


class Runs(NamedTuple):
    """Runs of bytes (words or lines) of several documents, in text order."""

    start: np.ndarray
    """First byte of each run, within the slice."""
    end: np.ndarray
    """Byte after each run."""
    hash: np.ndarray
    """64-bit hash of each run's bytes."""
    first: np.ndarray
    """Index of each document's first run; one more entry than documents."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an array of texts into slices of about ``max_bytes``.

    Yields the index of the first document, the slice's bytes and the byte
    offsets of its documents. A longer text stays whole in a slice of its own;
    a null is an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def is_space(data: np.ndarray) -> np.ndarray:
    """True where a byte separates words."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class Hasher:
    """Hashes runs of bytes; keeps the powers that all slices share."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def runs(self, data: np.ndarray, documents: np.ndarray, separator: np.ndarray) -> Runs:
        """The runs between separators; none reaches over a document's end."""
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~separator
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = documents[1:-1]
        cuts = cuts[cuts < len(data)]
        begins[cuts] |= inside[cuts]
        start = np.flatnonzero(begins)
        ends = np.zeros(len(data) + 1, bool)
        ends[1:] = inside[:-1] & ~inside[1:]
        joined = cuts[cuts > 0]
        ends[joined] |= inside[joined - 1]
        end = np.flatnonzero(ends)
        return Runs(start, end, self.spans(data, start, end), np.searchsorted(start, documents))

    def spans(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair."""
        if len(self._up) < len(data) + 1:
            self._up, self._down = _powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[:len(data)], out=total[1:])
        return mix((total[end] - total[start]) * self._down[start] + (end - start).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int = 3) -> np.ndarray:
    """Hash of every window of ``size`` successive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mix(total + words[i:i + n] * np.uint64(_WINDOW_FACTORS[i % 3]))
    return total


def shingle_set(words: np.ndarray, size: int = 3) -> np.ndarray:
    """Sorted distinct shingles of one document.

    A document with fewer than ``size`` words has its whole sequence as its one
    shingle; one without words has none.
    """
    if 0 < len(words) < size:
        return window_hashes(words, len(words))
    return np.unique(window_hashes(words, size))
