import math
import random

from pyspark.sql import functions as F

from landform.llm.top_k import nearest


def test_equals_all_pairs(spark):
    r = random.Random(1)
    rows = [(i, [r.choice([r.gauss(0, 0.2), 0.1]) for _ in range(12)]) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(9)] + [(300, None), (301, []), (302, [None] * 12), (303, [float("nan")] * 12), (304, [float("inf")] * 12), (305, [1.0, 2.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = {}
    for x in nearest(table, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(x.query_id, {})[x.rank] = (x.id, x.score)
    whole = {x.vec_id: [math.floor(256 * c) for c in x.embedding] for x in table.collect() if x.vec_id is not None and x.vec_id < 300}
    for q in range(0, 210, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert [got[q][n] for n in range(1, 6)] == [(i, -s) for s, i in scores]
    assert set(got) == set(range(0, 210, 10))


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(x) for x in nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0
