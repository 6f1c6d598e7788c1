import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from landform.llm.mixing import copies, ranked_weights, repeated, source_targets, word_count


def shared_out(sizes, weights):
    """Targets by sharing the excess again until none is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left, open_ = sum(sizes.values()) - sum(3 * sizes[s] for s in full), [s for s in order if s not in full]
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in open_) for s in order}
        above = {s for s in open_ if target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "id long, source string, size long")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return copies(docs, source_targets(ranked_weights(sources, (5, 2, 1))), **options).collect()


@pytest.mark.parametrize("block", [50_000, 40])
def test_sources_meet_their_targets(spark, block):
    r = random.Random(block)
    rows = [(i, r.choice(["a"] * 6 + ["b", "c", "ü", None]), int(r.lognormvariate(4, 1))) for i in range(3000)]
    rows += [(5000 + i, "few", 7) for i in range(3)] + [(6000, "zero", 0), (6001, None, 0)] + [(7000, "b", 30)] * 5
    got = mixed(spark, rows, block=block)
    sizes, counts, words, docs = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
        counts[source] += 1
    target = shared_out(sizes, (5, 2, 1))
    for x in got:
        assert x.source_size == sizes[x.source] and x.target == pytest.approx(target[x.source])
        times = x.target / x.source_size if x.source_size else 0
        assert int(times) <= x.copies <= min(3, int(times) + 1)
        words[x.source] += x.copies * x.size
        docs[x.source] += x.copies
    assert len(got) == len(rows)
    for source in ("a", "b", "c", "ü", None):
        assert words[source] == pytest.approx(target[source], rel=0.002)
        assert docs[source] == pytest.approx(counts[source] * target[source] / sizes[source], abs=8)
    assert abs(words["few"] - target["few"]) <= 3.5
    r.shuffle(rows)
    assert sorted(map(str, mixed(spark, rows, block=block))) == sorted(map(str, got))


def test_every_document_has_its_chance(spark):
    """Over many seeds, documents of all sizes are taken as often as their chance says."""
    docs = spark.createDataFrame([(i, "a", 1 + i ** 2) for i in range(300)], "id long, source string, size long")
    targets = spark.createDataFrame([("a", 1, 0.4)], "source string, source_size long, target double")
    taken = defaultdict(int)
    for seed in range(6):
        for x in copies(docs, targets, seed=seed).collect():
            taken[x.id // 100] += x.copies / 600
    assert all(0.33 < share < 0.47 for share in taken.values())


def test_empty_and_odd_texts(spark):
    texts = spark.createDataFrame([("a  b c\td\n",), (None,), ("",), ("\x0b x" * 100_000,)], "text string")
    assert [x[0] for x in texts.select(word_count(F.col("text"))).collect()] == [3, 0, 0, 100_000]
    assert mixed(spark, []) == []
    assert {x.copies for x in mixed(spark, [(1, None, 0), (2, "a", 0)])} == {0}


def test_repeats_documents(spark):
    docs = spark.createDataFrame([(1, "x", 9), (2, "y", 9), (3, "z", 9)], "doc_id long, text string, copies int")
    mix = spark.createDataFrame([(1, 2), (2, 0), (3, 1)], "id long, copies long")
    assert sorted(map(tuple, repeated(docs, mix).collect())) == [(1, "x", 9), (1, "x", 9), (3, "z", 9)]
