"""Words of many texts at once, as 64-bit hashes held in numpy arrays.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``. Hashes depend on
the bytes alone, so every task, process and run computes the same ones. Runs of words get their
hash from one running sum, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642B)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finishing steps of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=None)
def _byte_values(lower: bool) -> np.ndarray:
    """One random-looking value per byte; with ``lower`` the letters A-Z count as a-z."""
    codes = np.arange(256, dtype=U64)
    if lower:
        codes[65:91] += U64(32)
    return mix((codes + U64(1)) * U64(0x9FB21C651E98DF25))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for i below ``n`` or more."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 20)
        made = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=U64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        have = _powers[base] = (made[0], made[1])
    return have


def _running(values: np.ndarray, base: int) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(base, len(values) + 1)[0][: len(values)], out=total[1:])
    return total


class Words:
    """The words of a few texts: ``hashes`` of all words, text after text.

    ``first[i]:first[i + 1]`` are the words of text i, ``text_of`` names each word's text, and
    ``begin`` and ``end`` are its bytes within ``data``, the texts' joined UTF-8.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.bounds = joined(texts)
        data = self.data
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        inside = np.empty(len(data) + 1, dtype=bool)
        inside[:-1] = ~gap
        inside[-1] = False
        starts = inside[:-1].copy()
        starts[1:] &= gap[:-1]
        inner = self.bounds[1:-1][self.bounds[1:-1] < len(data)]
        starts[inner] = inside[inner]  # a text's first byte never continues the text before
        ends = inside[:-1] & ~inside[1:]
        cut = inner[inner > 0] - 1
        ends[cut] = inside[cut]
        self.begin, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._bytes = _running(_byte_values(lower)[data], _BYTE_BASE)
        self.hashes = self.spans(self.begin, self.end)
        self._sums: dict[int, np.ndarray] = {}

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of spans of bytes."""
        back = powers(_BYTE_BASE, len(self.data) + 1)[1]
        return mix((self._bytes[end] - self._bytes[begin]) * back[begin] + (end - begin).astype(U64))

    def runs(self, begin: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        """Hashes of runs of words ``begin:end``; ``which`` picks one of two independent hashes."""
        base = _WORD_BASES[which]
        if which not in self._sums:
            self._sums[which] = _running(self.hashes, base)
        total = self._sums[which]
        back = powers(base, len(self.hashes) + 1)[1]
        return mix((total[end] - total[begin]) * back[begin] + (end - begin).astype(U64))

    def windows(self, n: int) -> np.ndarray:
        """First words of all windows of ``n`` words that lie within one text."""
        at = np.arange(max(0, len(self.hashes) - n + 1))
        return at[self.text_of[at] == self.text_of[at + n - 1]]


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 in one array of bytes, and where each text begins (nulls are empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts with about ``most`` bytes of text each; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, bounds = joined(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + most, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each part ``first[i]:first[i + 1]``."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
