"""Language of texts: nearest of several centroids per language, by cosine of TF-IDF vectors of letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landform.llm.arrays import lower_ascii, slices, text_bytes
from landform.llm.token_ids import forget_words

SLOTS = 4096
LENGTHS, FEWEST = 24, 20
#: Texts counted at once; each takes 16 KB of counts, and as much again for every step with them.
ROWS = 256
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ROWS rows."""
    forget_words()
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def trigram_counts(column) -> np.ndarray:
    """Counts of letter trigrams of each text (white space and marks count as one blank), in SLOTS hashed columns."""
    flat, offsets = text_bytes(column)
    out = np.zeros((len(offsets) - 1, SLOTS), np.float32)
    for a, b in slices(offsets, 1 << 17):
        for c in range(a, b, 256):
            d = min(b, c + 256)
            part = lower_ascii(flat[offsets[c]:offsets[d]])
            if len(part) < 3:
                continue
            part = np.where(_LETTER[part], part, 32).astype(np.int64)
            code = ((part[:-2] * 961 + part[1:-1] * 31 + part[2:]) * 40503 >> 4) & (SLOTS - 1)
            of = np.repeat(np.arange(d - c), np.diff(offsets[c:d + 1]))
            whole = (of[:-2] == of[2:]) & ((part[:-2] != 32) | (part[1:-1] != 32))
            out[c:d] = np.bincount((of[:-2] * SLOTS + code)[whole], minlength=(d - c) * SLOTS).reshape(d - c, SLOTS)
    return out


@dataclass
class Centroids:
    """Centroids (rows of length 1), the language of each, and the weight of each trigram column.

    ``limits`` has for each centroid the least cosine of a text in its language, by the binary logarithm of the text's trigrams.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray | None = None

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        out = np.log1p(counts) * self.weights
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and its cosine, for each text."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)

    def least(self, best: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Limit that holds for each text, given its nearest centroid."""
        length = np.log2(np.maximum(counts.sum(1), 1)).astype(int)
        return np.zeros(len(best)) if self.limits is None else self.limits[best, np.minimum(length, LENGTHS - 1)]


def _limits(model: Centroids, counts: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Half of what 99 % of a language's texts reach, when thinned at random to 1, 2, 4, ... trigrams.

    Any long text fills many columns and so comes near to every centroid, while a short one in the language may miss them. Lengths
    beyond those of the texts take the last limit. Fewer than FEWEST texts say too little, so there is none.
    """
    out, sizes, r = np.zeros(LENGTHS), counts.sum(1), np.random.default_rng(1)
    for i in range(LENGTHS):
        long = np.flatnonzero(sizes >= 2 ** i)
        if len(long) < FEWEST:
            out[i:] = out[i - 1] if i else 0
            break
        thin = counts[long[np.linspace(0, len(long) - 1, min(400, len(long))).astype(int)]]
        row, column = np.nonzero(thin)
        thin[row, column] = r.binomial(thin[row, column].astype(np.int64), 2 ** i / thin.sum(1)[row])
        out[i] = np.quantile((model.vectors(thin) @ middle.T).max(1), 0.01) / 2
    return out


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", sample: int = 4000, centroids: int = 4, order_column: str | None = None) -> Centroids:
    """Learn from at most ``sample`` texts, spread evenly over the languages of the non-null labels.

    Texts are picked by a hash of ``order_column`` (the text itself if not given). Each language gets up to ``centroids``
    centroids by spherical k-means.
    """
    labelled = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    rows = {r[0]: r[1] for r in labelled.groupBy(language_column).count().collect()}
    if not rows:
        return Centroids([], np.zeros((0, SLOTS), np.float32), np.ones(SLOTS, np.float32))
    each = max(1, sample // len(rows))
    chance = F.pmod(F.xxhash64(order_column or text_column), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for k, n in rows.items() for x in (k, min(1.0, 1.2 * each / n))))
    picked = labelled.where(chance < share[F.col(language_column)]).select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))

    def count(batches):
        for batch in in_parts(batches):
            counts = np.minimum(trigram_counts(batch["text"]), 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array([c.tobytes() for c in counts], pa.binary())], ["lang", "counts"])

    got = picked.limit(2 * sample).mapInArrow(count, "lang string, counts binary").toArrow()
    langs = np.array(got["lang"].to_pylist(), object)
    counts = np.frombuffer(b"".join(got["counts"].to_pylist()), np.uint16).reshape(-1, SLOTS).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    model = Centroids([], np.zeros((0, SLOTS), np.float32), weights)
    vectors, found, limits = model.vectors(counts), [], []
    for lang in sorted(set(langs)):
        own = vectors[langs == lang]
        middle = own[np.linspace(0, len(own) - 1, min(centroids, len(own))).astype(int)]
        for _ in range(8):
            near = (own @ middle.T).argmax(1)
            middle = np.stack([own[near == i].sum(0) if (near == i).any() else m for i, m in enumerate(middle)])
            middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-9)
        found.append(middle)
        limits += [_limits(model, counts[langs == lang], middle)] * len(middle)
        model.languages += [lang] * len(middle)
    model.centroids, model.limits = np.concatenate(found), np.array(limits)
    return model


def identify(docs: DataFrame, model: Centroids, text_column: str = "text", least_cosine: float = 0.05) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (cosine to the nearest centroid) and ``lang_rejected``.

    A text that is null or has no letter is ``und`` with score 0 and rejected, as is every text if nothing was learned. Others
    get the nearest language, and are rejected when even that is less near than ``least_cosine`` or than the limit learned for
    texts of that language and length. Columns of ``docs`` with the added
    names are replaced.
    """
    added = ("lang_pred", "lang_score", "lang_rejected")
    names = [c for c in docs.columns if c not in added]
    schema = T.StructType([docs.schema[c] for c in names] + T._parse_datatype_string("lang_pred string, lang_score double, lang_rejected boolean").fields)

    def work(batches):
        for batch in in_parts(batches):
            texts = batch[text_column]
            best, score, least = np.zeros(len(texts), int), np.zeros(len(texts)), least_cosine
            if model.languages:
                counts = trigram_counts(texts)
                best, score = model.nearest(counts)
                least = np.maximum(model.least(best, counts), least_cosine)
            known = [bool(model.languages) and t is not None and any(c.isalpha() for c in t) for t in texts.to_pylist()]
            langs = [model.languages[b] if k else "und" for b, k in zip(best, known)]
            score = np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(langs, pa.string()), pa.array(score, pa.float64()), pa.array(~np.array(known, bool) | (score < least))], schema.names)

    return docs.mapInArrow(work, schema)
