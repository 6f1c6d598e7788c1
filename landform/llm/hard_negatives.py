"""Hard negatives for training embeddings: rows of another label whose score comes close to that of a true partner.

Each task holds its rows by dimension and reads the dimensions in the order in which they weigh most for the row that asks. What the
unread ones can still add, by their least and greatest values, bounds every score from both sides and shrinks the candidate bitmap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landform.sources.writers import stored as written
from landform.session import new_run_dir

#: Bytes of asking vectors that one pass over all rows sends to every task.
PASS_BYTES = 4 << 20
#: Dimensions read between two looks at the bounds.
STEP = 8


class Columns:
    """Vectors by dimension, with the least and greatest value of each."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.values.min(1), self.values.max(1)

    def scores(self, query: np.ndarray, alive: np.ndarray, low: float, high: float, best: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows set in the bitmap ``alive`` whose product with ``query`` lies from ``low`` to ``high``, and these products.

        With ``best``, rows go too as soon as that many others surely score higher.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.sort(np.stack([query * self.least, query * self.most])[:, order], axis=0)
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        alive, total = alive.copy(), np.zeros(len(alive))
        rows = np.flatnonzero(alive)
        for start in range(0, len(order), STEP):
            read = order[start:start + STEP]
            total[rows] += query[read] @ self.values[np.ix_(read, rows)]
            least, most = total[rows] + rest[:, min(start + STEP, len(order))][:, None]
            if best and len(rows) > best:
                low = max(low, np.partition(least, -best)[-best])
            alive[rows] = (most >= low) & (least <= high)
            rows = np.flatnonzero(alive)
        return rows, total[rows]


def _first(keys: tuple[np.ndarray, ...], ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each key; of equal scores, the smaller id is first."""
    order = np.lexsort((ids, -scores, *keys[::-1]))
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    begins = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - begins < k]


def _searched(rows: DataFrame, asking: DataFrame, look, schema: str, name: str) -> DataFrame:
    """``look(asked, ids, labels, columns, found so far)`` over all batches of rows, for one bounded part of ``asking`` after the other.

    Every pass is a job of its own that adds to one stored table, so the plan doesn't grow with the rows that ask.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    spark.createDataFrame([], schema).write.parquet(path)
    for size, count in sorted(map(tuple, asking.groupBy("size").count().collect())):
        passes = -(-count * size * 8 // PASS_BYTES)
        for number in range(passes):
            part = asking.where((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(passes)) == number)).drop("size").toArrow()
            if not part.num_rows:
                continue
            sent = spark.sparkContext.broadcast(part.to_pylist())

            def search(batches, sent=sent, size=size):
                asked = [x | {"vector": np.array(x["vector"])} for x in sent.value]
                found = None
                for batch in batches:
                    if batch.num_rows:
                        vectors = pc.list_flatten(batch["vector"]).to_numpy(zero_copy_only=False).reshape(-1, size)
                        found = look(asked, batch["id"].to_numpy(), batch["label"].to_numpy(), Columns(vectors), found)
                if found is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], [c.split()[0] for c in schema.split(",")])

            rows.where(F.col("size") == size).select("id", "label", "vector").mapInArrow(search, schema).write.mode("append").parquet(path)
            sent.unpersist()
    return spark.read.schema(schema).parquet(path)


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100, id_column: str = "vec_id",
         vector_column: str = "embedding", label_column: str = "label", scale: int = 256) -> DataFrame:
    """For each anchor's best partners of its own label, the highest rows of other labels that score nearly as much, exactly.

    Anchors are the rows where ``is_anchor`` holds. An anchor's positives are the ``positives`` other rows of its label with the highest
    inner product. A negative scores from ``least_percent`` to ``most_percent`` of its positive; where that leaves no number, as below 0, the
    positive has none. Returned are ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; of equal scores the smaller id is first.

    Components count as floor(scale * x), so that scores are whole numbers; sums must stay under 2**53. Rows with a null id or label take no
    part, nor do vectors that are null, empty or hold null or non-finite components. Vectors only meet those of their length. Of rows that
    repeat an anchor's id, one asks and none is its partner. Other columns are left out of account. Labels are whole numbers.
    """
    vector = F.col(vector_column)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (table.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole.alias("vector"), F.size(vector).alias("size"), is_anchor.alias("asks")))
    anchors = written(rows.where("asks").groupBy("id").agg(F.min(F.struct("size", "label", "vector")).alias("own")).select("id", "own.*"), "anchors")

    def partners(asked, ids, labels, columns, found):
        out = [] if found is None else [found]
        for x in asked:
            hit, scores = columns.scores(x["vector"], (labels == x["label"]) & (ids != x["id"]), -np.inf, np.inf, positives)
            out.append((np.full(len(hit), x["id"]), ids[hit], scores))
        anchor, partner, score = map(np.concatenate, zip(*out))
        top = _first((anchor,), partner, score, positives)
        return anchor[top], partner[top], score[top]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = _searched(rows, anchors, partners, "anchor_id long, positive_id long, positive_score long", "partners")
    pairs = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    windows = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct("positive_id", "positive_score")).alias("windows"))
    asking = written(anchors.join(windows, "id"), "windows")

    def rivals(asked, ids, labels, columns, found):
        out = [] if found is None else [found]
        for x in asked:
            partners = [w["positive_score"] for w in x["windows"]]
            hit, got = columns.scores(x["vector"], (labels != x["label"]) & (ids != x["id"]), min(partners) * least_percent / 100 - 1, max(partners) * most_percent / 100 + 1)
            for window in x["windows"]:
                partner = window["positive_score"]
                inside = (100 * got >= least_percent * partner) & (100 * got <= most_percent * partner)
                these, near = ids[hit[inside]], got[inside]
                top = np.lexsort((these, -near))[:negatives]
                out.append((np.full(len(top), x["id"]), np.full(len(top), window["positive_id"]), np.full(len(top), partner), these[top], near[top]))
        anchor, positive, partner, rival, score = map(np.concatenate, zip(*out))
        top = _first((anchor, positive), rival, score, negatives)
        return anchor[top], positive[top], partner[top], rival[top], score[top]

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _searched(rows, asking, rivals, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", "rivals")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
