"""Exact nearest vectors by inner product: bounds from segment statistics, coarse to fine, then exact scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landform.sources.writers import stored as written

#: Queries sent to all tasks at once; more are searched in further passes.
QUERY_BLOCK = 4096
SEGMENTS = (2, 8, 16)


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that products of these bound products of the vectors."""
    cuts = np.unique(np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int))
    out = []
    for a, b in zip(cuts, cuts[1:]):
        part = vectors[:, a:b]
        mean = part.mean(1)
        out += [mean * np.sqrt(b - a), np.sqrt(np.maximum((part * part).sum(1) - mean * mean * (b - a), 0))]
    return np.stack(out, axis=1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of ``vectors`` for each query but itself: query ids, ids, scores. All values are whole numbers.

    The squared distance of two vectors falls as their product grows. Of a segment, it is at least that of the means and
    of the deviations, so the product is at most the sum of the products of both.
    """
    own = [_statistics(vectors, s) for s in SEGMENTS]
    asked = [_statistics(queries, s) for s in SEGMENTS]
    out = []
    for i, query in enumerate(query_ids):
        bound = own[0] @ asked[0][i]
        bound[ids == query] = -np.inf
        first = np.argpartition(-bound, min(4 * k, len(ids)) - 1)[:4 * k]
        first = first[ids[first] != query]
        exact = vectors[first] @ queries[i]
        least = np.sort(exact)[-k] if len(exact) >= k else -np.inf
        left = np.flatnonzero(bound >= least - 1)
        for fine, mine in zip(own[1:], asked[1:]):
            left = left[fine[left] @ mine[i] >= least - 1]
        left = left[ids[left] != query]
        scores = vectors[left] @ queries[i]
        top = _best(ids[left], scores, k)
        out.append((np.full(len(top), query), ids[left][top], scores[top].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _matrix(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the usable rows with ``size`` components."""
    column = batch["vector"]
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, size)
    return batch["id"].to_numpy(zero_copy_only=False), flat.astype(np.float64)


def nearest(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the highest inner product, exactly.

    Components count as floor(scale * x), so that scores are whole numbers; sums must stay under 2**53. Returned are
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; of equal scores the smaller id is first. Rows with a null id, and
    vectors that are null, empty or hold null or non-finite components, take no part. Vectors are only compared with those of
    their length. Rows that repeat a query's id count as the query.
    """
    spark = table.sparkSession
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite
    rows = table.where(usable).select(F.col(id_column).alias("id"), whole.alias("vector"), F.size(vector_column).alias("size"), is_query.alias("asks"))
    queries = written(rows.where("asks").dropDuplicates(["id", "size"]).withColumn("part", F.row_number().over(Window.partitionBy("size", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id"))), "queries")
    found = None
    parts = queries.groupBy("size", F.floor((F.col("part") - 1) / (QUERY_BLOCK // 64)).alias("pass")).count().select("size", "pass").collect()
    for size, number in sorted(map(tuple, parts)):
        block = queries.where((F.col("size") == size) & (F.floor((F.col("part") - 1) / (QUERY_BLOCK // 64)) == number)).select("id", "vector").toArrow()
        asked_ids, asked = block["id"].to_numpy(), pc.list_flatten(block["vector"]).to_numpy().reshape(-1, size)
        sent = spark.sparkContext.broadcast((asked_ids, asked))

        def look(batches, size=size, sent=sent):
            best = None
            for batch in batches:
                if batch.num_rows:
                    ids, vectors = _matrix(batch, size)
                    got = search(*sent.value, ids, vectors, k)
                    best = got if best is None else tuple(np.concatenate(x) for x in zip(best, got))
                    order = np.lexsort((best[1], -best[2], best[0]))
                    place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
                    best = tuple(x[order][place < k] for x in best)
            if best is not None:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], ["query_id", "id", "score"])

        part = rows.where(F.col("size") == size).select("id", "vector").mapInArrow(look, "query_id long, id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
