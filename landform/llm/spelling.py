"""Spelling variants: words of a corpus that differ by one letter, grouped under the form that is used most.

A word one letter away from another keeps either its first or its second half whole. Words therefore go to shards by half, read forwards for
the first half and backwards for the second. A shard indexes its words as the sorted order of all their prefixes (an FM-index with one
delimiter a word): a search matches the kept half exactly, then spreads over the other half with one error, and each state is an interval of ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landform.sources.writers import stored as written

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Index entries of a shard on average; also the entries of one half from which on they are split.
SHARD = 100_000
#: Words searched for at once.
SLICE = 20_000

NEAR = "word string, n long, n_near long, form string, form_n long"


def vocabulary(texts: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: runs of letters, A to Z in lower case, that are long enough and occur often enough in all texts."""
    words = F.regexp_extract_all(F.translate(F.col(text_column), UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return texts.select(F.explode(words).alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class PrefixIndex:
    """Ranks of all prefixes of some different words, ordered from their last letter back, and the letter that follows each."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        # One row for each prefix, the empty one included; a row's last letter is 0 for the empty prefix.
        self.begins = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.size = len(letters) + len(words)
        self.letters = np.zeros(self.size + 1, np.int64)
        inside = np.ones(self.size, bool)
        inside[self.begins] = False
        self.letters[:-1][inside] = codes + 1
        owner = np.repeat(np.arange(len(words)), self.lengths + 1)
        depth = np.arange(self.size) - self.begins[owner]
        rank, step = self.letters[:-1], 1
        while step <= self.lengths.max(initial=0):
            before = np.where(depth >= step, np.roll(rank, step), 0)
            rank = np.unique(rank * (rank.max() + 1) + before, return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank, kind="stable")
        # The letter after each prefix; 0 after a whole word, as the next word's empty prefix follows.
        self.following = self.letters[order + 1]
        self.keys = np.sort(self.following * self.size + np.arange(self.size))
        self.ends = owner[order[self.keys[:len(words)]]]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the prefixes that end with ``letter`` after those of the given intervals."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``low`` and letters: each letter that follows prefixes of an interval. Intervals are alike or apart."""
        begins, first, same = np.unique(low, return_index=True, return_inverse=True)
        widths = high[first] - begins
        group = np.repeat(np.arange(len(begins)), widths)
        rows = np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths) + begins[group]
        found = np.unique(group * (len(self.alphabet) + 1) + self.following[rows])
        group, letter = np.divmod(found, len(self.alphabet) + 1)
        group, letter = group[letter > 0], letter[letter > 0]
        starts = np.searchsorted(group, np.arange(len(begins) + 1))
        counts = np.diff(starts)[same]
        place = np.repeat(np.arange(len(low)), counts)
        return place, letter[np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[same][place]]

    def near(self, asked: np.ndarray, backwards: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an asked word and one that differs from it by one letter outside the kept half, each pair once.

        An error within equal letters has several places; the one that is last when read forwards counts.
        """
        lengths, begins = self.lengths[asked], self.begins[asked]
        kept = (lengths + backwards) // 2
        at = np.arange(len(asked))
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.lengths))
        tried = [np.zeros(0, np.int64)] * 3
        for depth in range(lengths.max(initial=-1) + 1):
            # tried: words with their error behind them, as word, low and high.
            # Letters around the place reached; 0 outside the word.
            last, own, after = (self.letters[np.minimum(begins[at] + depth + i, self.size)] for i in range(3))
            over = lengths[at] == depth
            added, skipped = [tried], []
            spread = np.flatnonzero(depth >= kept[at])
            if len(spread):
                place, letter = self.children(low[spread], high[spread])
                place = spread[place]
                lows, highs = self.extend(letter, low[place], high[place])
                more = (letter != (last if backwards else own)[place]) & (depth >= kept[at[place]] + backwards)
                added.append([at[place][more], lows[more], highs[more]])
                other = (letter != own[place]) & ~over[place]
                skipped.append([at[place][other], lows[other], highs[other]])
                gone = spread[((own != (last if backwards else after)) & ~over)[spread]]
                skipped.append([at[gone], low[gone], high[gone]])
            word, lows, highs = map(np.concatenate, zip(*added))
            done = lengths[word] == depth
            first, end = self.extend(np.zeros(done.sum(), np.int64), lows[done], highs[done])
            yield word[done][end > first], self.ends[first[end > first]]
            word, lows, highs = word[~done], lows[~done], highs[~done]
            lows, highs = self.extend(self.letters[begins[word] + depth + 1], lows, highs)
            alive = highs > lows
            tried = [np.concatenate(x) for x in zip([word[alive], lows[alive], highs[alive]], *skipped)]
            at, low, high = at[~over], low[~over], high[~over]
            low, high = self.extend(own[~over], low, high)


def _search(shard: pa.Table) -> pa.Table:
    """For each asking word of a shard: how many of the shard's own words are near it, and the most used of these."""
    backwards = shard["backwards"][0].as_py()
    words, n, asks = shard["word"].to_pylist(), shard["n"].to_numpy(), np.flatnonzero(shard["asks"].to_numpy())
    answers = shard["answers"].to_numpy()
    index = PrefixIndex([w[::-1] for w in words] if backwards else words)
    # Place of each word by use, then in code-point order.
    by_word = np.empty(len(words), np.int64)
    by_word[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    ranked = np.lexsort((by_word, -n))
    place = np.empty(len(words), np.int64)
    place[ranked] = np.arange(len(words))
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for start in range(0, len(asks), SLICE):
        part = asks[start:start + SLICE]
        for asked, found in index.near(part, backwards):
            asked, found = asked[answers[found]], found[answers[found]]
            np.add.at(count, part[asked], 1)
            np.minimum.at(best, part[asked], place[found])
    hit = np.flatnonzero(count)
    form = ranked[best[hit]]
    columns = [[words[i] for i in hit], n[hit], count[hit], [words[i] for i in form], n[form]]
    return pa.table(dict(zip(("word", "n", "n_near", "form", "form_n"), columns)), pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def _near_words(words: DataFrame, shard: int) -> DataFrame:
    """Rows of ``NEAR`` for words with near ones, at most one from each shard that a word asks."""
    def entries(backwards: bool) -> DataFrame:
        size, read = F.length("word"), F.reverse("word") if backwards else F.col("word")
        half = F.floor((size + int(backwards)) / 2).cast("int")
        # A near word can be one letter shorter or longer, and then looks for the half of its own length.
        halves = F.array_distinct(F.transform(F.array(size - 1, size, size + 1), lambda x: F.floor((x + int(backwards)) / 2).cast("int")))
        return words.select("word", "n", F.lit(backwards).alias("backwards"), half.alias("own"), read.alias("read"), F.explode(halves).alias("length")).select(
            "word", "n", "backwards", F.xxhash64(F.substring("read", F.lit(1), F.col("length"))).alias("half"), (F.col("own") == F.col("length")).alias("asks"))

    both = entries(False).unionByName(entries(True))
    total = both.count()
    # A half with more entries than a shard holds gets a square of shards: askers by row, answers by column. There are at most total / shard.
    hot = both.groupBy("backwards", "half").count().where(F.col("count") > shard)
    hot = written(hot.select("backwards", "half", F.ceil(F.col("count") / shard).cast("int").alias("parts")), "hot-halves")
    own, parts, other = F.pmod(F.xxhash64("word"), F.col("parts")), F.col("parts"), F.col("other")
    square = F.array(F.struct((own * parts + other).alias("shard"), F.col("asks"), (own == other).alias("answers")),
                     F.struct((other * parts + own).alias("shard"), (F.col("asks") & (own == other)).alias("asks"), F.lit(True).alias("answers")))
    split = both.join(hot, ["backwards", "half"]).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    split = split.select("backwards", F.col("half").alias("hot"), "word", "n", F.inline(square))
    number = F.pmod("half", F.lit(-(-total // shard)))
    usual = both.join(hot, ["backwards", "half"], "left_anti").select("backwards", F.lit(None).cast("long").alias("hot"), "word", "n", number.alias("shard"), "asks", F.lit(True).alias("answers"))
    # A word can reach a shard by several halves; it is there once.
    dealt = usual.unionByName(split).groupBy("backwards", "hot", "shard", "word", "n").agg(F.max("asks").alias("asks"), F.max("answers").alias("answers"))
    return dealt.groupBy("backwards", "hot", "shard").applyInArrow(_search, NEAR)


def spelling_variants(words: DataFrame, ratio: float = 2, shard: int = SHARD) -> DataFrame:
    """For each word of a vocabulary (``word``, ``n``) the form that it is likely a variant of.

    Words are near if one inserted, deleted or replaced letter turns one into the other. ``form`` is the near word with the largest ``n`` if
    that is at least ``ratio`` (over 1) times the word's own; of equal ones the first in code-point order. ``root`` follows forms to the last,
    and is the word itself where there is none. ``n_near`` counts the near words, ``form_n`` is the form's ``n``. Words must be different and not
    null, as ``vocabulary`` gives them.
    """
    words = written(words.select("word", "n"), "vocabulary")
    near = _near_words(words, shard)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form"))).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    likely: Column = -F.col("best.less") >= ratio * F.col("n")
    found = written(words.join(near, "word", "left").select("word", F.when(likely, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, -F.col("best.less")).alias("form_n")), "forms")
    # Every step doubles the number of forms followed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = followed.drop("moved")
        if not followed.where("moved").limit(1).count():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
