"""Words and word shingles of whole text columns as 64-bit hashes, read straight from Arrow buffers.

A word is a maximal run of bytes that are not ASCII white space. All work is on arrays that span
many texts, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RNG = np.random.default_rng(20240229)
EXACT = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Like ``EXACT``, but A-Z count as a-z.
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
_FACTORS = _RNG.integers(1, 2**63, (64, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 17
_powers: list[np.ndarray] = []


def give_back() -> None:
    """Return freed memory to the system; otherwise the worker's allocators keep most of it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def leaves_no_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task``, which then returns the memory it freed: its worker lives on, beside all that runs later."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64; kept, and grown for longer words."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, 2 * _BLOCK)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text in them (one more than texts).

    A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of texts with up to ``most`` bytes each; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in a row."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def word_spans(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses an offset in ``breaks``."""
    solid = ~SPACE[data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    inner = breaks[(breaks > 0) & (breaks < len(data))]
    start[inner] = solid[inner]
    end[inner - 1] = solid[inner - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + _BLOCK)))
        a, b = int(start[i]), int(end[j - 1])
        powers, inverse = _base_powers(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(table[data[a:b]] * powers[: b - a], out=sums[1:])
        out[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * inverse[start[i:j] - a]
        i = j
    return mix(out)


def shingles(words: np.ndarray, unit: np.ndarray, n_units: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a unit, and the unit of each.

    ``unit`` holds the ascending unit number of every word. A unit with fewer than ``k`` words
    gives one shingle, its whole sequence.
    """
    n = len(words)
    if not n:
        return words, unit
    count = np.bincount(unit, minlength=n_units)
    first = np.cumsum(count) - count
    hashes = np.zeros(n, np.uint64)
    for j in range(min(k, n)):
        hashes[: n - j] += words[j:] * _FACTORS[k - 1, j]
    left = count[unit] - (np.arange(n) - first[unit])
    keep = left >= k
    for c in range(1, k):
        at = first[count == c]
        if len(at):
            hashes[at] = sum(words[at + j] * _FACTORS[c - 1, j] for j in range(c))
            keep[at] = True
    return mix(hashes[keep]), unit[keep]
