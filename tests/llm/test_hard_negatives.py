import math
import random

from pyspark.sql import functions as F

from landform.llm.hard_negatives import mine


def expected(rows, asks):
    """Plain search over all pairs."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = []
    for a in filter(asks, whole):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:5]:
            near = [i for i in ranked if whole[i][0] != whole[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(near, 1)]
    return sorted(out)


def test_equals_all_pairs(spark):
    r = random.Random(2)
    rows = [(i, [r.choice([r.gauss(0, 0.3), 0.125]) for _ in range(20)], r.choice([0, 0, 1, 2])) for i in range(300)]
    rows += [(300 + i, rows[20][1], i % 3) for i in range(12)]
    odd = [(900, None, 1), (910, [], 1), (920, [None] * 20, 1), (930, [float("nan")] * 20, 0), (940, [float("-inf")] * 20, 0), (None, rows[0][1], 0), (950, rows[0][1], None), (951, [0.5, 0.5], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("size", F.lit("clash")).withColumn("windows", F.lit(1))
    got = mine(table.repartition(5), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (3, [-1.0], 2), (10, [-1.0], 3)], schema)
    assert [tuple(x) for x in mine(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert mine(table, F.col("vec_id") == 10).count() == 0
    assert mine(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_anchor_asks_once(spark):
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [1.0], 2)], schema)
    assert [x.negative_id for x in mine(table, F.col("vec_id") == 0).collect()] == [2]
