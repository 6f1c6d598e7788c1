"""Byte-level BPE ids of whole texts: each different word is encoded once, then looked up."""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landform.llm.arrays import release_memory

#: Words kept by each Python worker before it starts anew: bounds its memory, changes no result.
KEPT_WORDS = 600_000
#: Closing marks that such a tokenizer always splits from a letter before them.
MARKS = ".,;:!?|#$%&*)"
#: A space in the tokens of such a tokenizer.
SPACE = "\u0120"
#: Words that are encoded as one text.
TOGETHER = 200
_CUT = re.compile(r"(?<=\S)(?= )")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer file of the ``tokenizers`` library.

    Such a tokenizer never joins a space to the character before it, unless that is white space too. So
    texts are split at single spaces and the library only sees words that are new to this worker.
    Texts with spaces between other white space are split before such runs instead.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token[:1] == SPACE]] = True
        self.clear()

    def clear(self) -> None:
        self.first, self.later = {}, {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int32)
        self.n = 1  # the first has no ids

    def _keep(self, ids: np.ndarray, lengths: np.ndarray, words: list[str], known: dict) -> None:
        end, total, n = self.ends[self.n], len(ids), self.n + len(words)
        while end + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[end:end + total] = ids
        self.ends[self.n + 1:n + 1] = end + np.cumsum(lengths)
        known.update(zip(words, range(self.n, n)))
        self.n = n

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _add_together(self, words: list[str], known: dict, lead: str) -> list[str]:
        """Encode many words that follow a space as one text, parted at the tokens that begin with one. Returns the words left, such as those with white space."""
        plain = [w for w in words if w.split() == [w]]
        ids = self._encode([lead + lead.join(plain[i:i + TOGETHER]) for i in range(0, len(plain), TOGETHER)])
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in ids)])
        begins = np.flatnonzero(self.spaced[ids])
        if len(begins) != len(plain):
            return words
        self._keep(ids, np.diff(begins, append=len(ids)), plain, known)
        return [w for w in words if w not in known] if len(plain) < len(words) else []

    def _look_up(self, words: list[str], known: dict, lead: str) -> np.ndarray:
        """Number of each word, new ones included."""
        found = np.fromiter(map(known.get, words, itertools.repeat(-1)), np.int32, len(words))
        if len(new := np.flatnonzero(found < 0)):
            new_words = [words[i] for i in new.tolist()]
            fresh = list(dict.fromkeys(new_words))
            if lead:
                fresh = self._add_together(fresh, known, lead)
            if fresh:
                ids = self._encode([lead + w for w in fresh])
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                self._keep(np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths, fresh, known)
            found[new] = np.fromiter(map(known.__getitem__, new_words), np.int32, len(new))
        return found

    def _ids_of(self, words: pa.Array, known: dict, lead: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` end to end, and how many each has. A word's closing marks are encoded apart from its letters."""
        stems = pc.utf8_rtrim(words, MARKS)
        stems = pc.if_else(pc.utf8_is_alpha(pc.utf8_slice_codeunits(stems, -1)), stems, words)
        marks = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy(zero_copy_only=False)
        units = np.zeros((len(words), 2), np.int32)
        different = stems.dictionary_encode()
        units[:, 0] = self._look_up(_texts(different.dictionary), known, lead)[different.indices.to_numpy()]
        ended = np.flatnonzero(marks)
        units[ended, 1] = self._look_up([w[-n:] for w, n in zip(_texts(words.take(pa.array(ended))), marks[ended].tolist())], self.first, "")
        ids, ends = _gathered(self.ids, self.ends, units.ravel())
        return ids, np.diff(ends[::2])

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end and the n + 1 offsets of the texts; null is empty. Special tokens are ordinary text."""
        if self.n > KEPT_WORDS:
            self.clear()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        parts = pc.split_pattern(texts, " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        words = parts.flatten().dictionary_encode()
        bounds -= bounds[0]
        units, later = words.indices.to_numpy().copy(), words.dictionary
        first = later.take(pa.array(units[bounds[:-1]]))
        tables = [self._ids_of(later, self.later, " "), self._ids_of(first, self.first, "")]
        units[bounds[:-1]] = np.arange(len(later), len(later) + len(first))
        opens = np.concatenate([_blank(later, 0, 1), np.zeros(len(first), bool)])
        closes = np.concatenate([_blank(later, -1, None), _blank(first, -1, None) & (pc.binary_length(first).to_numpy() > 0)])
        torn = np.flatnonzero(closes[units[:-1]] & opens[units[1:]])
        if len(torn):
            pieces, n = [units[a:b] for a, b in zip(bounds[:-1], bounds[1:])], len(opens)
            for i in np.unique(np.searchsorted(bounds, torn, "right") - 1):
                cut = pa.array(_CUT.split(texts[int(i)].as_py()), pa.large_string())
                tables.append(self._ids_of(cut, self.first, ""))
                pieces[i] = np.arange(n, n + len(cut))
                n += len(cut)
            units = np.concatenate(pieces)
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        ids, lengths = (np.concatenate(x) for x in zip(*tables))
        ids, stop = _gathered(ids, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), units)
        return ids, stop[bounds]


def _texts(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _gathered(ids: np.ndarray, ends: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``units`` end to end, and their n + 1 bounds; those of unit i are [ends[i]] to [ends[i + 1]] of ``ids``."""
    begin = ends[units]
    length = ends[units + 1] - begin
    stop = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
    places = np.arange(stop[-1], dtype=np.int32)
    places += np.repeat(begin - stop[:-1].astype(np.int32), length)
    return ids[places], stop


def _blank(words: pa.Array, start: int, stop: int | None) -> np.ndarray:
    """Whether the one character of each word from ``start`` to ``stop`` is white space; true for an empty word."""
    ends = pc.utf8_slice_codeunits(words, start, stop)
    return pc.or_(pc.utf8_is_space(ends), pc.equal(ends, "")).to_numpy(zero_copy_only=False)


@functools.lru_cache(1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker; later tasks go on with the words it knows."""
    return WordEncoder(path)


def forget_words() -> None:
    """Drop what this Python worker keeps for encoding (up to some hundred MB), before other work that needs the memory."""
    encoder.cache_clear()
    release_memory()
