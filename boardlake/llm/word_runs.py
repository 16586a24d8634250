"""Hashes of words and of runs of words, for whole Arrow batches at once.

Words are what stands between spaces and the characters 9 to 13. They are
hashed straight from the column's UTF-8 bytes, without a Python object
for each word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = [9, 10, 11, 12, 13, 32]
_RANDOM = np.random.default_rng(20240607)
#: One random number for each byte; separators add nothing to a hash.
BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, np.uint64, endpoint=False)
BYTE_VALUES[SEPARATORS] = 0
IS_WORD = np.ones(256, bool)
IS_WORD[SEPARATORS] = False
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=8)
def _powers(factor: int, size: int) -> np.ndarray:
    steps = np.full(size, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(factor: int, size: int) -> np.ndarray:
    """``factor`` to the power of 0, 1, 2 ... modulo 2^64."""
    return _powers(factor, max(1024, 1 << max(size - 1, 1).bit_length()))[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a text column: ``starts`` and ``ends`` in ``data``, ``hashes``, and ``offsets`` of each row's words."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        self.data = (np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8))[offsets[0]:offsets[-1]]
        cuts = offsets - offsets[0]
        inside = IS_WORD[self.data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        edges = cuts[:-1][cuts[:-1] < len(inside)]
        starts[edges] = inside[edges]
        self.starts = np.flatnonzero(starts)
        self.offsets = np.searchsorted(self.starts, cuts)
        spans = np.diff(np.append(self.starts, len(inside)))
        first = self.starts[0] if len(self.starts) else len(inside)
        place = np.arange(first, len(inside)) - np.repeat(self.starts, spans)
        terms = BYTE_VALUES[self.data[first:]] * powers(FACTOR, int(spans.max(initial=1)))[place]
        self.hashes = mix(np.add.reduceat(terms, self.starts - first)) if len(self.starts) else np.empty(0, np.uint64)
        self.ends = self.starts + (np.add.reduceat(inside[first:].astype(np.int64), self.starts - first) if len(self.starts) else 0)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def runs(self, length: int, at: np.ndarray, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
        """A hash of the ``length`` words from each word in ``at``."""
        inverse = pow(factor, -1, 2**64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes * powers(factor, len(self.hashes)))))
        return mix((sums[at + length] - sums[at]) * powers(inverse, len(self.hashes) + 1)[at])

    def text(self, row: int, keep: np.ndarray) -> bytes:
        """The words of a row for which ``keep`` holds, joined by single spaces."""
        a, b = self.offsets[row], self.offsets[row + 1]
        raw = self.data[self.starts[a]:self.ends[b - 1]].tobytes() if b > a else b""
        first = self.starts[a] if b > a else 0
        spans = zip((self.starts[a:b][keep] - first).tolist(), (self.ends[a:b][keep] - first).tolist())
        return b" ".join([raw[i:j] for i, j in spans])
