"""Token ids as compact bytes: an adaptive context-mixing range coder that codes many blocks side by side.

A frame of ids is cut into blocks. Each block starts anew, has a checksum and is coded alone, but the coder takes one
step in all blocks of a frame at once, so that numpy does the work. Three predictions are mixed for each id: the id that last followed
the two ids before it (order 2), the one that last followed the id before it (order 1), and the frame's id frequencies (order 0).
Each order's weight adapts to how well it has done in like states of the same block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
MOST_DIFFERENT = (1 << 17) - 1
WEIGHT_BITS = 12
_ONE = 1 << WEIGHT_BITS
_SLOTS = (1 << 9, 1 << 10)
#: Weights stay above these, so that every id can always be coded.
_LEAST, _SPAN = np.int32(40), np.int32(_ONE - 300)
_HEADER = struct.Struct("<4sQIIII")
_LOW = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)
_U = np.uint64


class _Model:
    """Predictions and weights of all blocks of a frame."""

    def __init__(self, lanes: int):
        self.tables = [np.zeros(lanes * n, np.int32) for n in _SLOTS]
        self.starts = [np.arange(lanes) * n for n in _SLOTS]
        self.weights = [np.full(lanes * 16, _ONE // 4, np.int32), np.full(lanes * 8, _ONE // 4, np.int32)]
        self.own = [np.arange(lanes) * 16, np.arange(lanes) * 8]
        self.last = np.zeros(lanes, np.int32)
        self.before = np.zeros(lanes, np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by order 2 and order 1, and their weights."""
        mixed = self.last * np.int32(40503)
        one = self.starts[0] + (mixed >> 3 & _SLOTS[0] - 1)
        two = self.starts[1] + ((mixed + self.before * np.int32(60493)) >> 3 & _SLOTS[1] - 1)
        self.places = one, two
        self.held = self.tables[0].take(one), self.tables[1].take(two)
        first, second = self.held[0] >> 3, self.held[1] >> 3
        self.sure = self.held[0] & 7, self.held[1] & 7
        self.states = self.own[0] + (self.sure[1] * 2 + (first == second)), self.own[1] + self.sure[0]
        self.known = self.weights[0].take(self.states[0]), self.weights[1].take(self.states[1])
        strong = self.known[0]
        weak = (_ONE - strong) * self.known[1] >> WEIGHT_BITS
        return second, first, strong, weak

    def learn(self, ids: np.ndarray, second: np.ndarray, first: np.ndarray) -> None:
        hit = ids == second, ids == first
        for weights, state, known, right in zip(self.weights, self.states, self.known, hit):
            weights[state] = known + ((right * _SPAN + _LEAST - known) >> 4)
        for table, place, held, sure, right in zip(self.tables, self.places, self.held, self.sure, hit[::-1]):
            table[place] = np.where(right, held + (sure < 7), np.where(sure == 0, ids << 3, held - ((sure + 1) >> 1)))
        self.before, self.last = self.last, ids


def _narrowed(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The larger part of each range on one side of a multiple of 2**32, so that its upper half is settled."""
    edge = ((low >> _WORD) + _U(1)) << _WORD
    left = edge - low
    over = (left < size) & (edge != 0)
    right = np.where(over, size - left, 0)
    move = right > left
    return np.where(move, edge, low), np.where(over, np.maximum(left, right), size)


def _shares(symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The different ids, and whole frequencies of at least 1 that sum to a power of two."""
    bits = max(15, int(len(symbols)).bit_length() + 1)
    shares = np.maximum(1, counts * ((1 << bits) - len(symbols)) // counts.sum()).astype(np.int64)
    shares[shares.argmax()] += (1 << bits) - shares.sum()
    return symbols.astype(np.uint32), shares, bits


def _places(symbols: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Place of each id among the sorted ``symbols``."""
    if symbols[-1] >= 1 << 22:
        return np.searchsorted(symbols, ids).astype(np.int32)
    place = np.zeros(int(symbols[-1]) + 1, np.int32)
    place[symbols] = np.arange(len(symbols))
    return place.take(ids)


def encode(ids: np.ndarray) -> bytes:
    """A frame with all ``ids`` (unsigned 32-bit).

    Ids too varied for one table of frequencies are halved, and the frame holds the frames of both halves.
    """
    ids = np.asarray(ids, np.uint32)
    found = np.unique(ids, return_counts=True)
    if len(found[0]) > MOST_DIFFERENT:
        first, second = encode(ids[:len(ids) // 2]), encode(ids[len(ids) // 2:])
        return _HEADER.pack(b"TOKS", len(ids), len(first), 0, 0, 0) + first + second
    if not len(ids):
        return _HEADER.pack(b"TOKF", 0, 0, 0, 0, 0)
    size = min(BLOCK, len(ids))
    lanes = -(-len(ids) // size)
    symbols, shares, bits = _shares(*found)
    sums = np.concatenate([[0], np.cumsum(shares)])
    padded = np.full(lanes * size, ids[-1], np.uint32)
    padded[:len(ids)] = ids
    steps = np.ascontiguousarray(_places(symbols, padded).reshape(lanes, size).T)
    low, room = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, count, lane = np.zeros((size + 2) * lanes, np.uint32), np.zeros(lanes, np.int64), np.arange(lanes)
    model, total = _Model(lanes), _U(WEIGHT_BITS + bits)
    for now in steps:
        second, first, strong, weak = model.predict()
        by_two, by_one = now == second, now == first
        wide, both = strong.astype(np.int64), (strong + weak).astype(np.int64) << bits
        rest = (_ONE - strong - weak).astype(np.int64)
        begin = np.where(by_two, 0, np.where(by_one, wide << bits, both + rest * sums.take(now)))
        width = np.where(by_two, wide << bits, np.where(by_one, both - (wide << bits), rest * shares.take(now)))
        model.learn(now, second, first)
        unit = room >> total
        low += unit * begin.astype(np.uint64)
        room = unit * width.astype(np.uint64)
        full = np.flatnonzero(room <= _LOW)
        a, b = _narrowed(low[full], room[full])
        words[count[full] * lanes + full] = a >> _WORD
        count[full] += 1
        low[full], room[full] = a << _WORD, b << _WORD
    for half in (low >> _WORD, low & _LOW):
        words[count * lanes + lane] = half
        count += 1
    words = words.reshape(-1, lanes)
    data = b"".join(np.ascontiguousarray(words[:n, i]).tobytes() for i, n in enumerate(count))
    sums = np.array([zlib.crc32(padded[i * size:(i + 1) * size]) for i in range(lanes)], np.uint32)
    return b"".join([_HEADER.pack(b"TOKF", len(ids), size, lanes, len(symbols), bits), symbols.tobytes(), shares.astype(np.uint32).tobytes(), count.astype(np.uint32).tobytes(), sums.tobytes(), data])


def decode(frame: bytes) -> np.ndarray:
    """The ids of a frame; an error if it is damaged."""
    magic, n, size, lanes, different, bits = _HEADER.unpack_from(frame)
    if magic == b"TOKS":
        middle = _HEADER.size + size
        ids = np.concatenate([decode(frame[_HEADER.size:middle]), decode(frame[middle:])])
        if len(ids) != n:
            raise ValueError("a token frame is cut short")
        return ids
    if magic != b"TOKF":
        raise ValueError("not a token frame")
    if not n:
        return np.zeros(0, np.uint32)
    at, parts = _HEADER.size, []
    for length in (different, different, lanes, lanes):
        parts.append(np.frombuffer(frame, np.uint32, length, at))
        at += 4 * length
    symbols, shares, count, checks = parts
    data = np.frombuffer(frame, np.uint32, -1, at)
    next_word = np.concatenate([[0], np.cumsum(count.astype(np.int64))])
    if len(data) != next_word[-1]:
        raise ValueError("a token frame is cut short")
    next_word = next_word[:-1]
    code = (data[next_word].astype(np.uint64) << _WORD) | data[next_word + 1]
    next_word = next_word + 2
    sums, shares = np.concatenate([[0], np.cumsum(shares)]).astype(np.int64), shares.astype(np.int64)
    symbol_at = np.repeat(np.arange(different, dtype=np.int32), shares)
    low, room = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, model, total = np.empty((size, lanes), np.int32), _Model(lanes), _U(WEIGHT_BITS + bits)
    most, last = (1 << WEIGHT_BITS + bits) - 1, (1 << bits) - 1
    for step in range(size):
        second, first, strong, weak = model.predict()
        unit = room >> total
        place = np.minimum((code - low) // unit, _U(most)).astype(np.int64)
        wide, both = strong.astype(np.int64), (strong + weak).astype(np.int64) << bits
        rest = (_ONE - strong - weak).astype(np.int64)
        by_two, by_one = place < wide << bits, place < both
        now = symbol_at.take(np.minimum(np.maximum(place - both, 0) // rest, last))
        begin = np.where(by_two, 0, np.where(by_one, wide << bits, both + rest * sums.take(now)))
        width = np.where(by_two, wide << bits, np.where(by_one, both - (wide << bits), rest * shares.take(now)))
        now = np.where(by_two, second, np.where(by_one, first, now))
        out[step] = now
        model.learn(now, second, first)
        low += unit * begin.astype(np.uint64)
        room = unit * width.astype(np.uint64)
        full = np.flatnonzero(room <= _LOW)
        a, b = _narrowed(low[full], room[full])
        low[full], room[full] = a << _WORD, b << _WORD
        code[full] = (code[full] << _WORD) | data[np.minimum(next_word[full], len(data) - 1)]
        next_word[full] += 1
    ids = symbols[np.minimum(out.T, different - 1)]
    for block, check in zip(ids, checks):
        if zlib.crc32(np.ascontiguousarray(block)) != check:
            raise ValueError("a block of token ids is damaged")
    return ids.reshape(-1)[:n]
