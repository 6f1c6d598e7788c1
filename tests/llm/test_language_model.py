import math
import random
import re
from collections import Counter

import numpy as np

from landform.llm import language_model
from landform.llm.language_model import LogBilinear, score_texts


def rows():
    """Made-up texts in two made-up languages, with odd ones."""
    r = random.Random(2)
    kinds = [["".join(r.choice(s) for _ in range(r.randint(1, 2))) + e for _ in range(40)] for s, e in ((["an", "th", "er"], "ing"), (["é", "ou", "eau"], "eux"))]
    texts = [" ".join(r.choice(kinds[i % 2]) for _ in range(r.randint(0, 400))) for i in range(150)]
    return [(i, t, i % 5 != 1) for i, t in enumerate(texts + [None, "", " \n", "One one ONE É é", "never-seen " * 3])]


def test_counts_equal_and_model_beats_them(spark):
    data = rows()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")) + ["\n"] for i, t, _ in data}
    counts = Counter(w for i, _, learn in data if learn for w in words[i])
    total, different = sum(counts.values()), len(counts)
    got = {r.id: r for r in score_texts(spark.createDataFrame(data, "doc_id long, text string, learn boolean").repartition(3), "learn").collect()}
    for i, _, learn in data:
        r = got[i]
        assert (r.learned, r.n_tokens, r.train_tokens) == (learn, len(words[i]), total)
        assert r.n_known == sum(counts[w] > 0 for w in words[i])
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in words[i]), rel_tol=1e-9)
    held_out = [r for r in got.values() if not r.learned]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_sum_to_one():
    model = LogBilinear(1000 / np.arange(1, 301), np.full(language_model.ENDINGS + 1, 20.0))
    every = np.arange(300 + language_model.ENDINGS + 1, dtype=np.int32)
    assert len(model.cuts) < 30
    for _ in range(2):
        before = np.full((language_model.BACK, len(every)), 3)
        assert math.isclose((10 ** model.log10(every, before)).sum(), 1, rel_tol=1e-5)
        model.train(every, before)


def test_order_counts_for_many_words(spark):
    """Made-up texts in which each of 300 words is always followed by the same one."""
    r = random.Random(3)
    texts = [" ".join(f"w{(start + i) * 7 % 300}x" for i in range(200)) for start in (r.randrange(300) for _ in range(600))]
    docs = spark.createDataFrame([(i, t, i % 5 > 0) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    held_out = score_texts(docs, "learn").where("not learned").selectExpr("sum(score) / sum(base_score) as part").first()
    assert held_out.part < 0.8


def test_scores_do_not_depend_on_splits_and_rounds_go_on(spark, monkeypatch):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, learn boolean")
    monkeypatch.setattr(language_model, "PART_TOKENS", 4000)
    one, many = ({r.id: r.score for r in score_texts(docs.repartition(n), "learn").collect()} for n in (1, 7))
    assert all(math.isclose(one[i], many[i], rel_tol=1e-5) for i in one)
    assert [language_model.round_of(i) for i in range(7)] == [0, 1, 1, 2, 2, 2, 3]


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, "a", False)], "doc_id long, text string, learn boolean")
    assert [(r.n_known, r.train_tokens) for r in score_texts(docs, "learn").collect()] == [(0, 0)] * 2
    assert score_texts(docs.limit(0), "learn").count() == 0


def test_scores_are_clipped_only_where_they_are_extreme(monkeypatch):
    model = LogBilinear(1000 / np.arange(1, 301), np.full(language_model.ENDINGS + 1, 20.0))
    every = np.arange(300 + language_model.ENDINGS + 1, dtype=np.int32)
    before, clipped, maximum = np.full((language_model.BACK, len(every)), 3), [], np.maximum
    monkeypatch.setattr(np, "maximum", lambda *a, **k: clipped.append(1) or maximum(*a, **k))
    model.log10(every, before)
    assert not clipped
    model.parts(model.rows)[1][5, -1] = 500
    assert np.isfinite(model.log10(every, before)).all() and clipped
