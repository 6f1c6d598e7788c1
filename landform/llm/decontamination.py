"""Training texts that repeat benchmark items: found by word windows, removed as documents or as passages.

Only DataFrame functions: windows of the (small) benchmark are hashed and broadcast, every window of a text is
looked up among them, and each match is verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Benchmarks with more windows than this are joined by a shuffle; a window takes about 200 bytes.
BROADCAST_WINDOWS = 1_000_000
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NO_HASH = 0


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters, digits and characters outside ASCII; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def _windows(words: Column, size: int) -> Column:
    """All runs of ``size`` words as (size, at, hash)."""
    last = F.size(words) - size
    entry = lambda i: F.struct(F.lit(size).alias("size"), i.alias("at"), F.xxhash64(F.slice(words, i + 1, size)).alias("hash"))
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), entry)).otherwise(F.array().cast("array<struct<size:int,at:int,hash:bigint>>"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", size: int = 13, share: int = 20) -> DataFrame:
    """How much of each text repeats benchmark items.

    An item's windows are its runs of ``size`` words; an item of fewer words is one window. A text's word is hit if it
    lies in an occurrence of a window. Returned for each row: ``id``, ``n_words``, ``hits`` (sorted places of hit words),
    ``items`` (sorted ids, as text, of items with occurring windows) and ``contaminated``: whether any word is hit and the
    hit words times ``share`` reach ``n_words``. A null text has no words; a null item id is left out of ``items``.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), words_of(F.col(item_text_column)).alias("own"))
    items = items.where(F.size("own") > 0).withColumn("size", F.least(F.size("own"), F.lit(size)))
    lengths = sorted(r[0] for r in items.select("size").distinct().collect())
    known = None
    for n in lengths:
        part = items.where(F.col("size") == n).select("item", "own", F.explode(_windows(F.col("own"), n)).alias("w"))
        part = part.select("item", F.slice("own", F.col("w.at") + 1, n).alias("window"), F.col("w.hash").alias("hash")).distinct()
        known = part if known is None else known.unionByName(part)
    # every text also has one entry that always matches, so that texts without a hit stay
    always = docs.sparkSession.range(1).select(F.lit(None).cast("string").alias("item"), F.array().cast("array<string>").alias("window"), F.lit(_NO_HASH).cast("long").alias("hash"))
    known = always if known is None else known.unionByName(always)
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    entry = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).alias("at"), F.lit(_NO_HASH).cast("long").alias("hash")))
    found = texts.select("row", "id", "words", F.explode(F.concat(entry, *(_windows(F.col("words"), n) for n in lengths))).alias("w"))
    # only the hash is a key of the join: as a second one, the words of every window would be copied to look it up
    same = F.slice("words", F.col("w.at") + 1, F.col("w.size")) == F.col("window")
    found = (found.join(known, F.col("w.hash") == F.col("hash"))
             .select("row", "id", F.size("words").alias("n_words"), F.when(same, F.col("item")).alias("item"), F.when(same, F.struct("w.at", "w.size")).alias("span")))
    judged = found.groupBy("row", "id", "n_words").agg(F.collect_set("item").alias("items"), F.collect_set(F.when(F.col("span.size") > 0, F.col("span"))).alias("spans"))
    places = F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["size"] - 1))
    hits = F.sort_array(F.array_distinct(F.flatten(places)))
    return (judged.select("id", "n_words", hits.alias("hits"), F.sort_array("items").alias("items"))
            .withColumn("contaminated", (F.size("hits") > 0) & (share * F.size("hits") >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose id has a contaminated text; options as for ``contamination``."""
    found = contamination(docs, benchmark, id_column, text_column, **options).where("contaminated").select("id").distinct()
    return docs.alias("d").join(found.alias("f"), F.col(f"d.{id_column}").eqNullSafe(F.col("f.id")), "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with all hit words, and what stands between each and the next word, cut from the texts.

    Ids must be unique. Texts without a hit stay as they are.
    """
    found = contamination(docs, benchmark, id_column, text_column, **options).where("size(hits) > 0").select(F.struct("id", "hits").alias("_found"))
    text = F.col(text_column)
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    parts = F.filter(F.regexp_extract_all(text, F.lit(word), F.lit(0)), lambda _, i: ~F.array_contains(F.col("_found.hits"), i))
    lead = F.regexp_extract(text, r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    kept = F.when(F.col("_found").isNull(), text).otherwise(F.concat(lead, F.array_join(parts, "")))
    joined = docs.join(found, F.col(id_column) == F.col("_found.id"), "left")
    return joined.select(*(kept.alias(c) if c == text_column else F.col(c) for c in docs.columns))
