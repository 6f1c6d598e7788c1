"""Whole columns of texts as byte arrays: word bounds, rolling hashes and word hashes in numpy."""

from __future__ import annotations

import ctypes
import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


@functools.lru_cache(1)
def _trim():
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Give freed memory back to the system: idle Python workers would keep what a large block took."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 offsets of the texts; null is empty."""
    release_memory()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def lower_ascii(flat: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return _LOWER[flat]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each non-empty span [start, end); equal bytes hash alike anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(16, int(len(flat)).bit_length()))
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(VALUES[flat] * up[:len(flat)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(flat: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes inside one text, and the number of words up to each text.

    ``is_word`` has 256 flags. The third array has n + 1 entries: words of text i are [i] to [i + 1].
    """
    inside = np.zeros(len(flat) + 1, bool)
    inside[:-1] = is_word[flat]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(flat))]
    begins[bounds] |= inside[bounds]
    ends[bounds - 1] |= inside[bounds - 1]
    starts = np.flatnonzero(begins[:-1])
    return starts, np.flatnonzero(ends[:-1]) + 1, np.searchsorted(starts, offsets)


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def slices(offsets: np.ndarray, size: int):
    """Consecutive runs (first, last + 1) of texts of about ``size`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def shingle_sets(flat: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the different runs of ``size`` words of every text, end to end, and n + 1 bounds.

    ``flat`` is lower-cased where case shouldn't count. Words are split at ASCII white space. A text with fewer
    words has one shingle, its whole word sequence; one without words has none.
    """
    found = []
    for a, b in slices(offsets, 1 << 19):
        own = offsets[a:b + 1] - offsets[a]
        part = flat[offsets[a]:offsets[b]]
        starts, ends, upto = word_spans(part, own, ~SPACE)
        words = span_hashes(part, starts, ends)
        counts = np.diff(upto)
        shingles = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size if len(shingles) else 0):
            shingles = shingles * np.uint64(BASE) + words[i:len(words) - size + 1 + i]
        short = np.flatnonzero((counts > 0) & (counts < size))
        few = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = counts[short] > i
            few[more] = few[more] * np.uint64(BASE) + words[upto[short[more]] + i]
        few = mix(few + counts[short].astype(np.uint64))
        shingles = mix(shingles)
        first, last = upto[:-1], np.maximum(upto[1:] - size + 1, upto[:-1])
        own = [np.sort(shingles[x:y]) for x, y in zip(first.tolist(), last.tolist())]
        for i, h in zip(short.tolist(), few):
            own[i] = np.array([h])
        found += [x if len(x) < 2 else x[np.append(x[1:] != x[:-1], True)] for x in own]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), bounds
