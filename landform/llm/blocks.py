"""Documents dealt into stored blocks, and questions that blocks ask about all others.

Many corpus jobs need facts about a document's words or passages that depend on all documents. Here each block
of documents sends its different keys, packed, to the bucket that a key belongs to; buckets compare what
they got and send answers back to the blocks. A key that every document holds arrives once from each block, so no
bucket grows with a hot key, and nothing passes through Spark's driver. Blocks are a table bucketed by block
number in the shared work folder: answers join it without moving the texts again.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landform.session import new_run_dir

#: Bytes from which on a document is a block of its own, so that 4,096 documents of a block never exceed 1 GB.
LONG = 1 << 18
#: Keys that are looked up at once.
PART = 1 << 17


def partitions(spark: SparkSession) -> int:
    """Tasks that a shuffle is dealt over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store_blocks(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once as ``block`` (long), ``row`` (a unique long) and ``doc`` (a struct of all columns).

    Blocks follow the splits of the input, so nothing is shuffled. They hold up to 4,096 rows; a row of LONG bytes of text is one by itself.
    """
    spark = rows.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    number = F.monotonically_increasing_id()
    dealt = (rows.select(F.struct("*").alias("doc")).withColumn("row", number)
             .withColumn("block", F.shiftright("row", 33) * F.lit(1 << 21) + F.shiftright(F.col("row").bitwiseAND((1 << 33) - 1), 12)))
    size = sum((F.coalesce(F.octet_length(F.col("doc").getField(f.name)), F.lit(0)) for f in rows.schema if f.dataType.typeName() in ("string", "binary")), F.lit(0))
    dealt = dealt.withColumn("block", F.when(size < LONG, F.col("block")).otherwise(F.col("row") + F.lit(1 << 62)))
    (dealt.write.bucketBy(partitions(spark), "block").option("path", new_run_dir(spark, name)).saveAsTable(name))
    return spark.table(name)


def narrow(blocks: DataFrame, *columns: str) -> DataFrame:
    """The blocks with only some of the documents' columns, so that the others aren't read."""
    return blocks.select("block", "row", *(F.col("doc").getField(c).alias(f"c{i}") for i, c in enumerate(columns)))


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the 64-bit ``keys`` by bucket and key, the buckets that occur, and where each begins (and the end)."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.lexsort((keys, bucket))
    found, begins = np.unique(bucket[order], return_index=True)
    return order, found.astype(np.int32), np.append(begins, len(keys))


def table(schema: str, columns: list) -> pa.Table:
    """An Arrow table of ``name type`` pairs separated by commas."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [x.split() for x in schema.split(",")]
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def joined(column, kind) -> np.ndarray:
    """All packed arrays of a binary column end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def sizes(column, kind) -> np.ndarray:
    """Number of values in each packed array of a binary column."""
    return np.array([len(x) for x in column.to_pylist()], np.int64) // np.dtype(kind).itemsize


SHARED = "block long, keys binary"


def shared_keys(sent: DataFrame) -> DataFrame:
    """Per block, those of its keys that another block sent too.

    ``sent`` has bucket int, block long and keys binary: different unsigned 32-bit values in ascending order.
    Keys are cut to 32 bits inside a bucket, so now and then one counts as shared that isn't.
    """
    def meet(group: pa.Table) -> pa.Table:
        keys, lengths = joined(group["keys"], np.uint32), sizes(group["keys"], np.uint32)
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        hit = np.zeros(len(keys), bool)
        if len(twice):
            hit = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
        ends = np.cumsum(lengths)
        bucket = np.int64(group["bucket"][0].as_py())
        full = (keys[hit].astype(np.uint64) | np.uint64(bucket << 32))
        cuts = np.concatenate([[0], np.cumsum(hit)])[np.concatenate([[0], ends])]
        some = [i for i in range(len(lengths)) if cuts[i + 1] > cuts[i]]
        blocks = group["block"].to_pylist()
        return table(SHARED, [[blocks[i] for i in some], [packed(full[cuts[i]:cuts[i + 1]]) for i in some]])

    return sent.groupBy("bucket").applyInArrow(meet, SHARED)


SENT = "bucket int, block long, keys binary"


def send_keys(block: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """Rows of a block for ``shared_keys``; ``keys`` are 64-bit hashes."""
    marks = np.concatenate([np.unique(marked(keys[i:i + PART], buckets)) for i in range(0, max(1, len(keys)), PART)])
    marks.sort()
    marks = marks[np.append(True, marks[1:] != marks[:-1])[:len(marks)]]
    of = (marks >> np.uint64(32)).astype(np.int32)
    begins = np.flatnonzero(np.diff(of, prepend=-1))
    found, parts = of[begins], np.split(marks.astype(np.uint32), begins[1:])
    return table(SENT, [found, [block] * len(found), [packed(p) for p in parts[:len(found)]]])


def marked(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket number and 32 bits of each key as one value, as answers of ``shared_keys`` name it."""
    return ((keys >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of the ``keys`` the sorted values hold."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def is_shared(keys: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """Which 64-bit keys of a block the answers name. Keys are looked up in parts, so that a large block takes little more memory than its keys."""
    named, held = np.sort(joined(answers["keys"], np.uint64)), np.zeros(len(keys), bool)
    for part in (slice(i, i + PART) for i in range(0, len(keys), PART)):
        held[part] = among(marked(keys[part], buckets), named)
    return held
