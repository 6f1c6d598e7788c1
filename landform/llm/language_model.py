"""Scores of whole texts by a log-bilinear word model, and by word frequencies alone.

Word counts come from all training texts and stay distributed. The neural part predicts the next word from the words before
it. Words seen often enough have vectors of their own, and their number grows with the texts; the others share one
with words that end alike, and among those a word is as likely as its count. So any word has a probability, and all sum to one.
Texts are dealt by a hash into parts of like size, whatever the splits of the input. Parts are trained on in rounds, each with
one part more than the last: all parts of a round start from the mean that the round before has ended with.
"""

from __future__ import annotations

import copy
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landform.llm import blocks as B
from landform.llm.arrays import SPACE, lower_ascii, slices, span_hashes, text_bytes, word_spans
from landform.sources.writers import stored as written
from landform.session import new_run_dir

ENDINGS, WIDTH, BACK = 79, 16, 3
BATCH, NOISE, RATE = 8192, 16, 0.2
PART_TOKENS, SLICE = 3_000_000, 4096
COUNTS = "bucket int, block long, words binary, endings binary, counts binary"
TOTALS = "block long, bucket int, counts binary, tokens long, different long, masses array<double>, often binary"
OFTEN = np.dtype([("word", np.uint64), ("count", np.int64), ("ending", np.int64)])
LEAST = 5
STATES = "slice int, part int, used binary, state binary"


def tokens(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending (0 to ENDINGS - 1) of every word of all texts, and the n + 1 bounds of the texts."""
    flat, offsets = text_bytes(column)
    words, endings, counts = [], [], []
    for a, b in slices(offsets, 1 << 19):
        part = lower_ascii(flat[offsets[a]:offsets[b]])
        starts, ends, upto = word_spans(part, offsets[a:b + 1] - offsets[a], ~SPACE)
        tail = part[ends - 1].astype(np.int64) * 31 + part[np.maximum(ends - 2, starts)].astype(np.int64) * 7 + part[np.maximum(ends - 3, starts)]
        words.append(span_hashes(part, starts, ends))
        endings.append((tail % ENDINGS).astype(np.uint8))
        counts.append(np.diff(upto))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(words, np.uint64), join(endings, np.uint8), np.concatenate([[0], np.cumsum(join(counts, np.int64))]).astype(np.int64)


def unit_of(words: np.ndarray, endings: np.ndarray, own: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Unit of each word: that of its own if ``own`` (sorted hashes, with their ``units``) has it, else that of its ending."""
    out = endings.astype(np.int32) + np.int32(len(own))
    if len(own) and len(words):
        at = np.minimum(np.searchsorted(own, words), len(own) - 1)
        out = np.where(own[at] == words, units[at], out)
    return out


def sequences(units: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units with each text's end put in, and for each token the BACK units before it (``end`` before a text)."""
    n = len(bounds) - 1
    out = np.full(len(units) + n, end, np.int32)
    of = np.repeat(np.arange(n), np.diff(bounds))
    out[np.arange(len(units)) + of] = units
    first = bounds[:-1] + np.arange(n)
    place = np.arange(len(out)) - np.repeat(first, np.diff(bounds) + 1)
    before = np.full((BACK, len(out)), end, np.int32)
    for i in range(BACK):
        before[i, i + 1:] = np.where(place[i + 1:] > i, out[:len(out) - i - 1], end)
    return out, before


class LogBilinear:
    """P(unit | units before) is P(class | h) P(unit | class, h), both softmax of W h + b; h is the sum of C[i] * R[unit i back].

    Units are the words of ``counts`` (descending), the endings and the end of a text (both in ``others``). Words of like
    count share a class; every other unit is a class of its own. All weights are rows of one
    matrix; ``squares`` sums their squared gradients, so that training goes on where it ended.
    """

    def __init__(self, counts: np.ndarray, others: np.ndarray):
        n, r = len(counts), np.random.default_rng(1)
        steps = np.cumsum(np.sqrt(counts))
        group = ((steps - np.sqrt(counts)) / max(steps[-1:].sum(), 1) * np.ceil(np.sqrt(n))).astype(np.int64)
        self.cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), n)
        groups = len(self.cuts) - 1
        self.classes = np.concatenate([np.repeat(np.arange(groups), np.diff(self.cuts)), groups + np.arange(len(others))])
        mass = np.bincount(self.classes, np.concatenate([counts, others]))
        self.share = mass / mass.sum()
        self.ends = np.cumsum([n + len(others), len(mass), n, BACK])
        self.state = np.zeros((2, self.ends[-1], WIDTH), np.float32)
        self.rows, self.squares = self.state
        self.squares[:] = 1
        words, out, inner, places = self.parts(self.rows)
        words[:, :-1] = r.normal(0, 0.3, (len(words), WIDTH - 1))
        out[:, :-1] = r.normal(0, 0.05, (len(out), WIDTH - 1))
        out[:, -1] = np.log(self.share)
        inner[:, -1] = np.log(counts)
        places[:, :-1] = 0.5

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        """Rows of the units before, of the classes, of the words within their classes, and of the places."""
        return np.split(rows, self.ends[:-1])

    def _expected(self, before: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """h with a last column of ones, which the biases are multiplied by, and the rows it was made of."""
        words, _, _, places = self.parts(self.rows)
        seen = [words.take(b, axis=0) for b in before]
        out = seen[0] * places[0]
        for x, p in zip(seen[1:], places[1:]):
            out += x * p
        out[:, -1] = 1
        return out, seen

    def _shared(self, classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
        """Order of the tokens by class; for each class of several words the tokens' bounds in it and the words' bounds."""
        order = np.argsort(classes.astype(np.min_scalar_type(len(self.share))), kind="stable")  # narrow numbers are sorted by radix
        ends = np.searchsorted(classes[order], np.arange(len(self.cuts)))
        some = np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.cuts) > 1))
        return order, list(zip(ends[some].tolist(), ends[some + 1].tolist(), self.cuts[some].tolist(), self.cuts[some + 1].tolist()))

    def train(self, targets: np.ndarray, before: np.ndarray) -> np.ndarray:
        """One pass over the tokens (Adagrad steps); how often each row was used is returned.

        Classes are told from NOISE others drawn by frequency; words from all others of their class.
        """
        r = np.random.default_rng(2)
        words, out, inner, places = self.parts(self.rows)
        word_sums, out_sums, inner_sums, place_sums = self.parts(self.squares)
        column, slot = np.arange(WIDTH), np.zeros(len(words), np.int64)
        odds, ones = np.log(NOISE * self.share).astype(np.float32), np.ones(len(inner), np.float32)

        def add(ids, rows, n):
            return np.bincount((ids[:, None] * WIDTH + column).ravel(), rows.ravel(), n * WIDTH).reshape(n, WIDTH).astype(np.float32)

        def step(w, s, g):
            s += g * g
            g *= np.float32(RATE)
            g /= np.sqrt(s)
            w += g

        for a in range(0, len(targets), BATCH):
            real, past = targets[a:a + BATCH], before[:, a:a + BATCH]
            classes = self.classes[real]
            noise = r.choice(len(out), NOISE, p=self.share)
            hidden, seen = self._expected(past)
            own, other = out.take(classes, axis=0), out[noise]
            up = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", hidden, own) - odds[classes], -30, 30)))
            down = -1 / (1 + np.exp(np.clip(odds[noise] - hidden @ other.T, -30, 30)))
            own *= up[:, None]
            pull = down @ other
            pull += own
            change = add(classes, up[:, None] * hidden, len(out))
            np.add.at(change, noise, down.T @ hidden)
            order, shared = self._shared(classes)
            ordered, place, back = hidden[order], real[order], np.zeros_like(hidden)
            for i, j, b, c in shared:
                h, w = ordered[i:j], inner[b:c]
                miss = h @ w.T
                if miss.max() > 80:
                    np.minimum(miss, 80, out=miss)
                np.exp(miss, out=miss)
                miss *= -1 / (miss @ ones[:c - b])[:, None]
                miss[np.arange(j - i), place[i:j] - b] += 1
                np.matmul(miss, w, out=back[i:j])
                step(w, inner_sums[b:c], miss.T @ h)
            pull[order] += back
            pull[:, -1] = 0
            ids = past.ravel()
            every = np.arange(len(ids))
            slot[ids] = every
            different = ids[slot[ids] == every]
            slot[different] = np.arange(len(different))
            pulls = add(slot[ids], np.concatenate([p * pull for p in places]), len(different))
            w, s = words[different], word_sums[different]
            step(w, s, pulls)
            words[different], word_sums[different] = w, s
            step(places, place_sums, np.stack([np.einsum("ij,ij->j", x, pull) for x in seen]))
            step(out, out_sums, change)
        used = np.bincount(self.classes[targets], minlength=len(out))
        return np.concatenate([np.bincount(before.ravel(), minlength=len(words)), np.full(len(out), len(targets)), np.repeat(used[:len(self.cuts) - 1], np.diff(self.cuts)), np.full(BACK, len(targets))])

    def log10(self, targets: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 P(unit | before) of every token, normalised over all units."""
        _, rows, inner, _ = self.parts(self.rows)
        out = np.empty(len(targets))

        def share(hidden, rows, own):
            scores = hidden @ rows.T
            found = scores[np.arange(len(own)), own]
            top = scores.max()
            scores -= top
            if scores.min() < -80:
                np.maximum(scores, -80, out=scores)
            np.exp(scores, out=scores)
            return found - top - np.log(scores @ np.ones(len(rows), np.float32))

        for a in range(0, len(targets), 16 * BATCH):
            real = targets[a:a + 16 * BATCH]
            classes, (hidden, _) = self.classes[real], self._expected(before[:, a:a + 16 * BATCH])
            part = np.concatenate([share(hidden[i:i + 1024], rows, classes[i:i + 1024]) for i in range(0, len(real), 1024)])
            order, shared = self._shared(classes)
            hidden, place = hidden[order], real[order]
            for i, j, b, c in shared:
                for k in range(i, j, 1024):
                    m = min(j, k + 1024)
                    part[order[k:m]] += share(hidden[k:m], inner[b:c], place[k:m] - b)
            out[a:a + 16 * BATCH] = part
        return out / np.log(10)


def least_count(n_tokens: int) -> int:
    """How often a word is seen at least if it has vectors of its own.

    Grows slower than the tokens, so that the words do grow in number, but a model still fits into each task.
    """
    return max(LEAST, int(n_tokens ** (2 / 3) / 400))


def round_of(part: int) -> int:
    """Round that a part belongs to: part 0 to the first, 1 and 2 to the second, 3 to 5 to the third, and so on."""
    return (math.isqrt(8 * part + 1) - 1) // 2


def _train(parts: DataFrame, model: LogBilinear, n_parts: int) -> None:
    """Train ``model`` on all parts (round, part, mark, units), round by round."""
    end = model.ends[0] - 1
    for number in range(round_of(n_parts - 1) + 1):
        def train(group: pa.Table) -> pa.Table:
            group = group.sort_by([("mark", "ascending"), ("units", "ascending")])
            bounds = np.concatenate([[0], np.cumsum(B.sizes(group["units"], np.int32))])
            own = copy.deepcopy(model)
            own.rows, own.squares = own.state
            used = own.train(*sequences(B.joined(group["units"], np.int32), bounds, end)).astype(np.float32)
            cuts = range(0, len(used), SLICE)
            return B.table(STATES, [range(len(cuts)), [group["part"][0].as_py()] * len(cuts), [B.packed(used[a:a + SLICE]) for a in cuts], [B.packed(own.state[:, a:a + SLICE]) for a in cuts]])

        def mean(group: pa.Table) -> pa.Table:
            total = weight = 0
            for used, state in zip(*(group.sort_by("part")[c].to_pylist() for c in ("used", "state"))):
                used = np.frombuffer(used, np.float32).astype(np.float64)[:, None]
                total, weight = total + used * np.frombuffer(state, np.float32).reshape(2, -1, WIDTH), weight + used
            return B.table(STATES, [[group["slice"][0].as_py()], [0], [B.packed(weight.astype(np.float32))], [B.packed((total / np.maximum(weight, 1)).astype(np.float32))]])

        trained = parts.where(F.col("round") == number).groupBy("part").applyInArrow(train, STATES).groupBy("slice").applyInArrow(mean, STATES)
        for r in trained.collect():
            used = np.frombuffer(r.used, np.float32) > 0
            model.state[:, r.slice * SLICE:][:, :len(used)][:, used] = np.frombuffer(r.state, np.float32).reshape(2, -1, WIDTH)[:, used]


def _different(words: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    order = np.argsort(words)
    ordered = words[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(words)])
    sums = np.add.reduceat(weights[order], first) if weights is not None and len(first) else np.zeros(0, np.int64)
    place = np.empty(len(words), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
    return ordered[first], order[first], sums, place


def score_texts(docs: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text, learning from rows whose boolean column ``learn`` is true.

    Words are split at ASCII white space after A-Z is lower-cased; each text ends with an end token. Returned for each
    row: ``id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed counts alone) and ``score`` (log10 probability by the model). A null text is empty; a
    null in ``learn`` is false.
    """
    spark = docs.sparkSession
    stored = B.narrow(B.store_blocks(docs), id_column, text_column, learn)
    buckets = B.partitions(spark)

    def send(group: pa.Table) -> pa.Table:
        words, endings, bounds = tokens(group["c1"])
        known = np.repeat(group["c2"].fill_null(False).to_numpy(), np.diff(bounds)).astype(np.int64)
        words, first, counts, _ = _different(words, known)
        order, found, cuts = B.by_bucket(words, buckets)
        part = lambda x, kind: [B.packed(x[order[a:b]].astype(kind)) for a, b in zip(cuts, cuts[1:])]
        return B.table(COUNTS, [found, [group["block"][0].as_py()] * len(found), part(words, np.uint64), part(endings[first], np.uint8), part(counts, np.int32)])

    def add_up(group: pa.Table) -> pa.Table:
        words, endings, counts = B.joined(group["words"], np.uint64), B.joined(group["endings"], np.uint8), B.joined(group["counts"], np.int32)
        different, first, sums, place = _different(words, counts.astype(np.int64))
        endings, seen = endings[first], sums > 0
        masses = np.bincount(endings[seen], sums[seen] + 0.5, ENDINGS)
        often = np.zeros((sums >= LEAST).sum(), OFTEN)
        often["word"], often["count"], often["ending"] = (x[sums >= LEAST] for x in (different, sums, endings))
        ends = np.concatenate([[0], np.cumsum(B.sizes(group["words"], np.uint64))])
        n = len(group)
        return pa.table([group["block"].combine_chunks(), group["bucket"].combine_chunks(), pa.array([B.packed(sums[place[a:b]]) for a, b in zip(ends, ends[1:])], pa.binary()),
                         pa.array([int(sums.sum())] + [0] * (n - 1), pa.int64()), pa.array([int(seen.sum())] + [0] * (n - 1), pa.int64()),
                         pa.array([masses] + [None] * (n - 1), pa.list_(pa.float64())),
                         pa.array([B.packed(often)] + [None] * (n - 1), pa.binary())],
                        names=["block", "bucket", "counts", "tokens", "different", "masses", "often"])

    totals = written(stored.groupBy("block").applyInArrow(send, COUNTS).groupBy("bucket").applyInArrow(add_up, TOTALS), "word-counts")
    texts = stored.where("c2").count()
    n_tokens, different = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()
    n_tokens, different = n_tokens + texts, different + (texts > 0)
    masses = np.zeros(ENDINGS)
    for i, mass in totals.select(F.posexplode("masses")).groupBy("pos").sum("col").collect():
        masses[i] = mass
    least = least_count(n_tokens)

    def own_words(batches):
        for batch in batches:
            found = [np.frombuffer(x, OFTEN) for x in batch["often"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([B.packed(x[x["count"] >= least]) for x in found], pa.binary())], ["often"])

    own = B.joined(totals.where("often is not null").select("often").mapInArrow(own_words, "often binary").toArrow()["often"], OFTEN)
    own = own[np.lexsort((own["word"], -own["count"]))]
    masses -= np.bincount(own["ending"], own["count"] + 0.5, ENDINGS)
    masses = np.append(np.maximum(masses, 0) + 0.5, texts + 0.5)
    model = LogBilinear(own["count"] + 0.5, masses)
    units = np.argsort(own["word"]).astype(np.int32)
    own = own["word"][units]
    n_parts = max(1, round(n_tokens / PART_TOKENS))

    def spell(batches):
        for batch in batches:
            words, endings, bounds = tokens(pa.chunked_array([batch["c1"]]))
            found = unit_of(words, endings, own, units)
            part = batch["mark"].to_numpy() % n_parts
            yield pa.RecordBatch.from_arrays([pa.array([round_of(int(p)) for p in part], pa.int32()), pa.array(part, pa.int32()), batch["mark"], pa.array([B.packed(found[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())], ["round", "part", "mark", "units"])

    if texts:
        name = f"parts_{uuid.uuid4().hex}"
        spelled = stored.where("c2").select("c1", F.xxhash64("c0", "c1").alias("mark")).mapInArrow(spell, "round int, part int, mark long, units binary")
        spelled.repartition(buckets, "part").write.partitionBy("round").bucketBy(buckets, "part").option("path", new_run_dir(spark, name)).saveAsTable(name)
        _train(spark.table(name), model, n_parts)

    kinds = {f.name: f.dataType for f in stored.schema}
    schema = T.StructType([T.StructField("id", kinds["c0"])] + T._parse_datatype_string("learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").fields)

    def score(group: pa.Table, counts: pa.Table) -> pa.Table:
        words, endings, bounds = tokens(group["c1"])
        unique, _, _, place = _different(words)
        order, _, _ = B.by_bucket(unique, buckets)
        count = np.zeros(len(unique), np.int64)
        count[order] = B.joined(counts.sort_by("bucket")["counts"], np.int64)
        count = count[place]
        found = unit_of(words, endings, own, units)
        targets, before = sequences(found, bounds, len(own) + ENDINGS)
        within = np.where(found < len(own), 0, np.log10((count + 0.5) / masses[np.maximum(found - len(own), 0)]))
        base = np.log10((count + 0.5) / (n_tokens + 0.5 * (different + 1)))
        add = lambda values, ends: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
        last = np.log10((texts + 0.5) / (n_tokens + 0.5 * (different + 1)))
        n = np.diff(bounds)
        return pa.table([group["c0"].combine_chunks(), group["c2"].fill_null(False).combine_chunks(), pa.array(n + 1), pa.array(add(count > 0, bounds) + int(texts > 0)), pa.array(np.full(len(n), n_tokens)),
                         pa.array(add(base, bounds) + last), pa.array(add(model.log10(targets, before), bounds + np.arange(len(bounds))) + add(within, bounds))], names=schema.names)

    return stored.groupBy("block").cogroup(totals.select("block", "bucket", "counts").groupBy("block")).applyInArrow(score, schema)
