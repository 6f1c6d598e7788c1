"""Token id files: documents in order of id, range-coded frames, read back without the texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landform.llm import range_coder
from landform.llm.arrays import release_memory, slices, text_bytes
from landform.llm.blocks import packed, partitions, table
from landform.llm.token_ids import encoder

#: Ids in a frame, unless one document alone has more.
FRAME = 2048 * range_coder.BLOCK
#: Bytes of text encoded at once.
TEXT_SLICE = 2 << 20
#: Frames whose first places are broadcast, 16 bytes each; places of more are joined by a shuffle.
BROADCAST_FRAMES = 500_000
FILE = "shard int, frame int, n_tokens long, ids binary, lengths binary, data binary"
_NULL_ID = -2**63


def encoded(column: pa.Array, tokenizer: str):
    """Ids and n + 1 bounds of the texts of ``column``, in slices of bounded size."""
    _, offsets = text_bytes(column)
    for a, b in slices(offsets, TEXT_SLICE):
        yield a, encoder(tokenizer).encode(column.slice(a, b - a))
    release_memory()


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end`` after each text, and the new bounds."""
    return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts and write them to ``path``, in ascending order of id.

    The files are Parquet with one row per frame: ``shard`` and ``frame`` (its order), ``n_tokens``, ``ids`` and ``lengths`` of
    its documents (packed 64-bit), and ``data``, a frame of the range coder. Each document's ids are followed by ``end``. A null text
    is empty; rows with a null id come first; rows with the same id go by text.
    """
    def work(batches):
        shard, frame, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush():
            ids, lengths, tokens = (np.concatenate(x) for x in zip(*held))
            values = shard, frame, len(tokens), packed(ids), packed(lengths), range_coder.encode(tokens)
            return table(FILE, [[v] for v in values]).to_batches()[0]

        for batch in batches:
            names = batch["id"].fill_null(_NULL_ID).to_numpy()
            for a, (tokens, bounds) in encoded(batch["text"], tokenizer):
                tokens, bounds = with_end(tokens, bounds, end)
                for i, j in slices(bounds, FRAME // 4):
                    held.append((names[a + i:a + j], np.diff(bounds[i:j + 1]), tokens[bounds[i]:bounds[j]]))
                    size += bounds[j] - bounds[i]
                    if size >= FRAME - FRAME // 4:
                        yield flush()
                        frame, held, size = frame + 1, [], 0
        if held:
            yield flush()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange(partitions(docs.sparkSession), "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(work, FILE).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of token files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and
    ``tokens`` (ids as little-endian unsigned 32-bit integers)."""
    frames = spark.read.parquet(path)
    before = Window.partitionBy("shard").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    sizes = frames.select("shard", "frame", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("all"))
    shards = shards.withColumn("first", F.coalesce(F.sum("all").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    starts = sizes.withColumn("inner", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).join(shards, "shard").select("shard", "frame", (F.col("first") + F.col("inner")).alias("first"))

    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                tokens = range_coder.decode(row["data"])
                for a, b in slices(bounds, 1 << 20):
                    data = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((4 * (bounds[a:b + 1] - bounds[a])).astype(np.int32)), pa.py_buffer(tokens[bounds[a]:bounds[b]])])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a:b], pa.int64(), mask=ids[a:b] == _NULL_ID), pa.array(row["first"] + bounds[a:b]), pa.array(lengths[a:b]), data], schema.names)

    schema = T._parse_datatype_string("doc_id long, start long, n_tokens long, tokens binary")
    if sizes.count() <= BROADCAST_FRAMES:
        starts = F.broadcast(starts)
    return frames.join(starts, ["shard", "frame"]).select("first", "ids", "lengths", "data").mapInArrow(work, schema)
