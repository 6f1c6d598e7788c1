"""Groups of near copies: all pairs of word shingle sets whose Jaccard similarity reaches a threshold.

No pair above the threshold is missed. First, each document learns which of its shingles others hold; one that
shares too few can't reach the threshold with anyone. Equal sets count once. Sets with a common smallest hash are
compared with the most ordinary of them, the one with the fewest members of its own, which unites large groups of near copies in
a few comparisons each. What is left are pairs in different groups. Two similar sets have a shingle in common among the first quarter of either, so sets
meet at those shingles, in tiles of like size, where bitmaps bound the overlap before sorted sets are intersected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landform.llm import blocks as B
from landform.llm.arrays import lower_ascii, mix, shingle_sets, text_bytes
from landform.operators.components import components
from landform.sources.writers import stored as written

SEEDS = np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
#: Sets of one tile side; larger groups are spread over several tiles.
TILE = 1000
SETS = "block long, row long, n int, hash long, top int, members binary, bits binary, mins binary, early binary"


def _signature(members: np.ndarray) -> np.ndarray:
    """Bitmap with a bit for each hash, of four times as many bits as members at least."""
    width = 64 << max(0, int(4 * len(members) - 1).bit_length() - 6)
    bits = np.zeros(width, np.uint8)
    bits[(members & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little")


def shingled(stored: DataFrame, words: int, percent: int) -> DataFrame:
    """Size of every document's set; more of it where it may have a partner.

    That is its members, bitmap and smallest hashes, ``top`` (members that others hold too) and ``early``: the first of those, in
    order of hash, from which on enough are left for a partner.
    """
    buckets = B.partitions(stored.sparkSession)

    def send(group: pa.Table) -> pa.Table:
        flat, offsets = text_bytes(group["c1"])
        keys, _ = shingle_sets(lower_ascii(flat), offsets, words)
        for i in range(0, len(keys), B.PART):
            keys[i:i + B.PART] = mix(keys[i:i + B.PART])
        return B.send_keys(group["block"][0].as_py(), keys, buckets)

    def judge(docs: pa.Table, answers: pa.Table) -> pa.Table:
        flat, offsets = text_bytes(docs["c1"])
        hashes, bounds = shingle_sets(lower_ascii(flat), offsets, words)
        keys = mix(hashes)
        held = B.is_shared(keys, answers, buckets)
        keys.sort()
        twice = keys[1:][keys[1:] == keys[:-1]]
        del keys
        for part in (slice(i, i + B.PART) for i in range(0, len(hashes), B.PART)):
            held[part] |= B.among(mix(hashes[part]), twice)
        n = np.diff(bounds)
        top = np.diff(np.concatenate([[0], np.cumsum(held)])[bounds])
        may = (n > 0) & (100 * top >= percent * n)
        out = [[], [], [], [], [], []]
        for i, some in enumerate(may.tolist()):
            own = hashes[bounds[i]:bounds[i + 1]]
            out[0].append(int(mix(np.bitwise_xor.reduce(mix(own))[None] + np.uint64(len(own)))[0].view(np.int64)) if some else None)
            out[1].append(int(top[i]) if some else None)
            out[2].append(B.packed(own) if some else None)
            out[3].append(B.packed(_signature(own)) if some else None)
            out[4].append(B.packed([mix(own ^ s).min() for s in SEEDS]) if some else None)
            out[5].append(B.packed(own[held[bounds[i]:bounds[i + 1]]][:top[i] - -(-percent * n[i] // 100) + 1]) if some else None)
        return B.table(SETS, [docs["block"].to_numpy(), docs["row"].to_numpy(), n, *out])

    shared = B.shared_keys(stored.groupBy("block").applyInArrow(send, B.SENT))
    return stored.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(judge, SETS)


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sorted sets really are similar enough."""
    def intersect(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    members = sets.select("hash", "members")
    full = pairs.join(members.toDF("b", "y"), "b").join(members.toDF("a", "x"), "a")
    return full.select("a", "b", "x", "y").mapInArrow(intersect, "a long, b long")


def most_common(bits: np.ndarray, widths: np.ndarray, n: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Upper bound of the members that the sets ``x`` and ``y`` (places in ``n``, their sizes) have in common.

    ``bits`` holds all bitmaps end to end, of ``widths`` 64-bit words each. A wider one is folded to the other's width.
    """
    begins, out = np.cumsum(widths) - widths, np.empty(len(x), np.int64)
    kinds = widths[x] << 32 | widths[y]
    for kind in np.unique(kinds).tolist():
        pairs, sides = np.flatnonzero(kinds == kind), (kind >> 32, kind & 0xFFFFFFFF)
        for some in np.array_split(pairs, 1 + len(pairs) * max(sides) // (1 << 20)):
            a, b = (np.bitwise_or.reduce(bits[begins[side[some]][:, None] + np.arange(width)].reshape(len(some), -1, min(sides)), axis=1)
                    for side, width in zip((x, y), sides))
            out[some] = np.minimum(n[x[some]] - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64), n[y[some]] - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
    return out


def met_in_tiles(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs in different groups that may be similar: by common early shingles, size bands and bitmaps.

    Sets that share an early shingle meet in tiles of like size. A pair is dropped when what both have left from that shingle on
    is too little, then when the bits that only one of them has show that too few members can be common.
    """
    def early(batches):
        for batch in batches:
            keys, counts = B.joined(batch["early"], np.int64), B.sizes(batch["early"], np.int64)
            of = np.repeat(np.arange(len(counts)), counts)
            left = batch["top"].to_numpy()[of] - (np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts))
            yield pa.RecordBatch.from_arrays([pa.array(batch["hash"].to_numpy()[of]), pa.array(batch["n"].to_numpy()[of]), pa.array(keys), pa.array(left.astype(np.int32))], ["hash", "n", "key", "left"])

    entries = sets.select("hash", "n", "top", "early").mapInArrow(early, "hash long, n int, key long, left int").join(groups, "hash")
    entries = written(entries, "early-shingles")
    # the largest group at a shingle never meets itself: its parts come after those of all others, and only meet them
    held = entries.groupBy("key", "component").agg(F.count("*").alias("size"))
    mixed = held.groupBy("key").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all")).where("main.size < all")
    split = F.col("all") > TILE
    mixed = mixed.select("key", F.when(split, F.col("main.component")).alias("main"), F.when(split, F.ceil(F.col("main.size") / TILE)).otherwise(0).cast("int").alias("own"),
                         F.when(split, F.ceil((F.col("all") - F.col("main.size")) / TILE)).otherwise(1).cast("int").alias("parts"))
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    is_main = F.col("component").eqNullSafe(F.col("main"))
    part = F.when(is_main, F.col("parts") + F.pmod("hash", "own")).otherwise(F.pmod("hash", "parts")).cast("int")
    last = F.col("parts") - 1 + F.when(is_main, 0).otherwise(F.col("own"))
    tile = F.struct("key", "band", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    tiled = (entries.join(mixed, "key").join(sets.select("hash", "bits"), "hash").withColumn("band", F.explode(F.array(band, band + 1))).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .select(F.xxhash64(tile).alias("tile"), "hash", "component", "n", "left", "bits").withColumn("bucket", F.pmod("tile", F.lit(4 * B.partitions(sets.sparkSession)))))

    def meet(group: pa.Table) -> pa.Table:
        group = group.sort_by([("tile", "ascending"), ("component", "ascending")])
        tile, hashes, component, n, left = (group[c].to_numpy() for c in ("tile", "hash", "component", "n", "left"))
        bits, widths = B.joined(group["bits"], np.uint64), B.sizes(group["bits"], np.uint64)
        n, left, found, here = n.astype(np.int64), left.astype(np.int64), [], np.arange(len(tile))
        # each set meets those after its own group in the tile
        ends = np.append(np.flatnonzero((tile[1:] != tile[:-1]) | (component[1:] != component[:-1])) + 1, len(tile))
        there = ends[np.searchsorted(ends, here, "right")]
        while True:
            some = there < len(tile)
            some[some] = tile[here[some]] == tile[there[some]]
            here, there = here[some], there[some]
            if not len(here):
                break
            good = (100 + percent) * np.minimum(left[here], left[there]) >= percent * (n[here] + n[there])
            x, y = here[good], there[good]
            common = most_common(bits, widths, n, x, y)
            close = 100 * common >= percent * (n[x] + n[y] - common)
            x, y = hashes[x[close]], hashes[y[close]]
            found.append(np.stack([np.minimum(x, y), np.maximum(x, y)]))
            there = there + 1
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return B.table("a long, b long", list(pairs))

    return tiled.groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 75) -> tuple[DataFrame, DataFrame]:
    """Stored blocks of ``docs``, and per row (block, row) its set size ``n``, group ``component_id`` and ``first``.

    Texts are lower-cased (A-Z) and split at ASCII white space; a set holds the different runs of ``words`` words, or
    the whole sequence of a shorter text. Two rows are linked when ``percent`` hundredths of their union are common.
    ``component_id`` is the smallest id reachable by links; ``first`` marks one row with it. A text that is null or has no words
    is linked with nothing. A null id is larger than all others.
    """
    stored = B.store_blocks(docs)
    known = written(shingled(B.narrow(stored, id_column, text_column), words, percent), "shingle-sets")
    ids = B.narrow(stored, id_column).select("row", F.col("c0").alias("id"))
    sets = written(known.where("hash is not null").groupBy("hash").agg(*(F.first(c).alias(c) for c in ("n", "top", "members", "bits", "mins", "early"))), "different-sets")

    def least(batches):
        for batch in batches:
            mins = B.joined(batch["mins"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["hash"].to_numpy(zero_copy_only=False), len(SEEDS)), pa.int64()), pa.array(np.repeat(batch["own"].to_numpy(), len(SEEDS)), pa.int32()),
                                              pa.array(np.tile(np.arange(len(SEEDS), dtype=np.int32), batch.num_rows)), pa.array(mins, pa.int64())], ["b", "own", "seed", "least"])

    met = sets.select("hash", (F.col("n") - F.col("top")).alias("own"), "mins").mapInArrow(least, "b long, own int, seed int, least long")
    firsts = met.groupBy("seed", "least").agg(F.min(F.struct("own", "b")).getField("b").alias("a"))
    stars = met.join(firsts, ["seed", "least"]).where("a <> b").select("a", "b").distinct()
    links = written(similar(stars, sets, percent), "near-links")
    itself = sets.select(F.col("hash").alias("a"), F.col("hash").alias("b"))
    groups = written(components(links.unionByName(itself)).withColumnRenamed("node", "hash"), "near-groups")
    more = written(similar(met_in_tiles(groups, sets, percent), sets, percent), "more-links")
    if not more.isEmpty():
        groups = written(components(links.unionByName(more).unionByName(itself)).withColumnRenamed("node", "hash"), "near-groups")
    rows = known.select("block", "row", "n", "hash").join(ids, "row").join(groups, "hash", "left")
    order = F.struct(F.col("id").isNull().alias("z"), F.col("id").alias("id"), F.col("row").alias("row"))
    heads = rows.where("component is not null").groupBy("component").agg(F.min(order).alias("head"))
    out = rows.join(heads, "component", "left")
    return stored, out.select("block", "row", F.col("id"), "n", F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
                              F.coalesce(F.col("head.row") == F.col("row"), F.lit(True)).alias("first"))


def keep_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents of the stored blocks whose ``block`` and ``row`` are in ``rows``.

    Texts stream past the row numbers of their block: they are neither moved, sorted nor gathered.
    """
    kept = rows.groupBy("block").agg(F.collect_set("row").alias("kept"))
    return stored.join(kept.hint("shuffle_hash"), "block").where(F.array_contains("kept", F.col("row"))).select("doc.*")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One document of each group of ``near_copy_groups``, the one with the smallest id, all columns as they were."""
    stored, groups = near_copy_groups(docs, id_column, text_column, words, percent)
    return keep_rows(stored, groups.where("first"))
