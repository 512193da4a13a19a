"""Bulk hashing of the words and word shingles of whole texts.

Words are runs of characters other than the six ASCII white-space characters,
with A-Z lower-cased. A batch of texts is hashed as one byte array, so the cost
per word is a few array operations and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once. A longer text is hashed on its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_BYTE_CODES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)[_FOLDED]
_PLACE_CODES = np.random.default_rng(2).integers(1, 2**63, 64, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    found = []
    for base in (_BASE, inverse):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors))
    return found[0], found[1]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts as ``(first, last, bytes, bounds)``; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(begin, end, starts)``: where each word lies, and where each text's words start among them."""
    n = len(data)
    filled = ~_SPACE[data]
    begins, ends = filled.copy(), filled.copy()
    begins[1:] &= ~filled[:-1]
    ends[:-1] &= ~filled[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    begins[edges] = filled[edges]
    ends[edges - 1] = filled[edges - 1]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, bounds)


class SpanHashes:
    """Hashes of any stretches of ``data``, in a few operations each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        power, self.inverse = _powers(max(BLOCK_BYTES, 1 << n.bit_length()))
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * power[:n], out=self.total[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[begin]) * self.inverse[begin])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, starts)``: a hash of each word in order, and where each text's words start."""
    begin, end, starts = word_places(data, bounds)
    return SpanHashes(data).of(begin, end), starts


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, starts)`` of all runs of ``size`` words of each text, in order.

    A text with fewer words has one shingle, its whole word sequence. A text
    without words has none.
    """
    words, starts = word_hashes(data, bounds)
    n = len(words)
    counts = np.diff(starts)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total[: max(0, n - j)] += words[j:] * _PLACE_CODES[j]
    whole = np.arange(n) + size <= np.repeat(starts[1:], counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    at, length = starts[:-1][short], counts[short]
    sums = length.astype(np.uint64) * _PLACE_CODES[-1]
    for j in range(size - 1):
        inside = length > j
        sums[inside] += words[at[inside] + j] * _PLACE_CODES[j]
    total[at], whole[at] = sums, True
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mixed(total[whole]), np.concatenate(([0], np.cumsum(kept)))
