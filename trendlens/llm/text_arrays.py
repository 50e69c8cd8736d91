"""Words of whole Arrow text columns as numpy arrays.

Tasks that look at every word of a corpus work on slices of about 256 KB of
UTF-8 text: one byte array, the offsets of its documents, and for each word its
start, its end and a 64-bit hash of its bytes.  A slice always holds whole
documents; a longer document is a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {k: np.ones(1, np.uint64) for k in (_BASE, _INVERSE)}

# Bytes that split words in each reading of "word".
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls unless a very long text needs more than others."""
    if len(_powers[base]) >= n:
        return _powers[base][:n]
    factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
    factors[0] = 1
    powers = np.multiply.accumulate(factors)
    if n <= SLICE_BYTES + 1:
        _powers[base] = powers
    return powers[:n]


def give_back() -> None:
    """Return freed memory to the system.

    A Python worker lives through many stages; without this it would keep the
    memory of its largest moment beside the executor's heap.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Slice:
    """Documents ``lo`` to ``hi`` of a column: ``data`` holds their bytes, ``offsets`` their bounds."""

    def __init__(self, lo: int, hi: int, data: np.ndarray, offsets: np.ndarray):
        self.lo, self.hi, self.data, self.offsets = lo, hi, data, offsets

    def __len__(self) -> int:
        return self.hi - self.lo

    def lowered(self, latin: bool = False) -> np.ndarray:
        """The bytes with A-Z in lower case; with ``latin`` also the two-byte capitals À-Þ."""
        low = _LOWER[self.data]
        if latin and len(low) > 1:
            after = np.flatnonzero(self.data[:-1] == 0xC3) + 1
            capital = after[(low[after] <= 0x9E) & (low[after] != 0x97)]
            low[capital] += 0x20
        return low


class Words:
    """Words of a slice: maximal runs of bytes outside ``breaks``, never across documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = BLANKS):
        inside = ~breaks[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edge = offsets[1:-1]
        edge = edge[(edge > 0) & (edge < len(data))]
        opens[edge] = inside[edge]
        closes[edge - 1] = inside[edge - 1]
        self._set(data, offsets, np.flatnonzero(opens), np.flatnonzero(closes) + 1)

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, start: np.ndarray) -> Words:
        """Words that follow each other without gaps, each from one start to the next."""
        words = cls.__new__(cls)
        words._set(data, offsets, start, np.append(start[1:], len(data))[: len(start)])
        return words

    def _set(self, data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        self.start, self.end = start, end
        #: words of document i are first[i] to first[i + 1]
        self.first = np.searchsorted(self.start, offsets)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def forget_bytes(self) -> None:
        """Free what only ``hashes`` needs, for words that are kept for long."""
        self._sums = None

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A hash of each word's bytes, or of its first ``length`` bytes."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        raw = (self._sums[end] - self._sums[self.start]) * _power(_INVERSE, len(self._sums))[self.start]
        return mix(raw + (end - self.start).astype(np.uint64))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive entries, by the run's first entry."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, width):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of whole documents."""
    data, offsets = text_column(column)
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield Slice(lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi
    give_back()
