"""Mixing sources to target weights: how often to take each document, so that every source's words and documents meet their target.

A source's target divided by its size is a number of copies with a fraction. The cube method settles the fractions: it moves the chances of
three documents at a time so that the source's expected words and documents stay as they are, until one of them is taken or left. Blocks of
a source do this side by side; what stays open in them meets in larger blocks, until a handful is left for a source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landform.sources.writers import stored as written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a block on average.
BLOCK = 50_000
#: Open documents of a source that are settled by trying all outcomes.
LANDING = 12


def word_count(text: Column) -> Column:
    """Number of words between spaces and line breaks, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float = 3) -> DataFrame:
    """Add ``target`` to ``source``, ``weight`` and ``source_size``: all sizes together, shared out by weight.

    No target is above ``most`` times its source's size; what this leaves over is shared by weight among the others, until none is above.
    """
    sizes = written(sizes, "source-sizes")
    limit = F.col("source_size") * F.lit(float(most))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    full, before = F.lit(False), -1
    while True:
        # One row comes back for each time that further sources reach their limit.
        taken, weight, count = sizes.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight").cast("double"))), F.count(F.when(full, 1))).first()
        share = max(total - (taken or 0), 0) / weight if weight else 0.0
        if count == before:
            return sizes.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(share)))
        full, before = limit <= F.col("weight") * F.lit(share), count


def _flight(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, left: int) -> np.ndarray:
    """Move chances to 0 or 1 until at most ``left`` are between; their sum and that of chance times size stay, and so does each one's mean."""
    chance, open_ = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))
    while len(open_) > max(left, 2):
        threes = open_[:len(open_) // 3 * 3].reshape(-1, 3)
        p, s = chance[threes], size[threes].astype(float)
        # The one direction that keeps both sums; where all sizes are alike, any that keeps the count.
        way = np.stack([s[:, 1] - s[:, 2], s[:, 2] - s[:, 0], s[:, 0] - s[:, 1]], axis=1)
        way[~way.any(1)] = [1, -1, 0]
        way /= np.abs(way).max(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            on = np.where(way > 0, (1 - p) / way, np.where(way < 0, -p / way, np.inf)).min(1)
            back = np.where(way > 0, p / way, np.where(way < 0, (p - 1) / way, np.inf)).min(1)
        step = np.where(random.random(len(p)) * (on + back) < back, on, -back)
        p = p + step[:, None] * way
        p[p < 1e-9], p[p > 1 - 1e-9] = 0, 1
        chance[threes] = p
        # Neighbours change, so that no three stay together.
        open_ = np.roll(open_[(chance[open_] > 0) & (chance[open_] < 1)], 1)
    return chance


def _landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the few open chances so that the sum of sizes, then the number of documents, comes nearest to what was expected."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    outcomes = np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1
    off = np.abs(outcomes @ size[open_] - chance[open_] @ size[open_])
    count = np.abs(outcomes.sum(1) - chance[open_].sum())
    settled = chance.copy()
    settled[open_] = outcomes[np.lexsort((count, off))[0]]
    return settled


def copies(docs: DataFrame, targets: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """Add ``copies`` to ``docs``, which have ``id`` (long), ``source`` and ``size``: how often the mix takes each.

    ``targets`` has ``source``, ``source_size`` and ``target``. Each document is taken target / source_size times on average, rounded up or down.
    Documents without words are taken likewise. Results depend on ids, sizes and ``seed`` alone, not on how rows are stored. Repeated rows count
    as documents of their own; a null source is a source.
    """
    targets = targets.select("source", "source_size", "target")
    times = F.coalesce(F.col("target") / F.nullif(F.col("source_size").cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = docs.select("id", F.struct("source").alias("key"), "size").join(targets.select(F.struct("source").alias("key"), "source_size", "target"), "key")
    rows = rows.withColumn("whole", F.floor(times)).withColumn("chance", times - F.floor(times))
    schema = rows.schema
    done = None
    while True:
        counts = written(rows.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks")), "mix-blocks")
        last = not counts.where("blocks > 1").limit(1).count()

        def settle(group: pa.Table) -> pa.Table:
            blocks = group["blocks"][0].as_py()
            group = group.select([f.name for f in schema])
            ids, size, chance = (group[c].fill_null(0).to_numpy() for c in ("id", "size", "chance"))
            random = np.random.default_rng(seed)
            order = np.lexsort((chance, size, ids))
            order = order[random.permutation(len(order))]
            open_ = _flight(chance[order], size[order], random, LANDING if blocks == 1 else 2)
            chance = np.empty(len(order))
            chance[order] = _landing(open_, size[order]) if blocks == 1 else open_
            return group.set_column(group.column_names.index("chance"), "chance", pa.array(chance))

        dealt = rows.join(counts, "key").withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), "blocks"))
        settled = written(dealt.groupBy("key", "block").applyInArrow(settle, schema), "mix")
        closed = settled.where("chance = 0 or chance = 1")
        done = closed if done is None else done.unionByName(closed)
        if last:
            return done.select("id", "key.source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
        rows = settled.where("chance > 0 and chance < 1")


def ranked_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight`` to one row per ``source``: the given weights in turn, by the sources' code-point order with null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))


def repeated(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as ``mix`` says. Ids must be unique."""
    times = mix.where("copies > 0").select("id", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return docs.select(F.col(id_column).alias("id"), F.struct("*").alias("doc")).join(times, "id").select("doc.*")
