import random
import re
from collections import Counter

import pytest

from landform.llm.spelling import LETTERS, spelling_variants, vocabulary


def is_near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def expected(counts):
    forms, out = {}, {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if is_near(word, w))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[word], out[word] = form, (n, len(near), counts.get(form))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, *out[word])
    return out


@pytest.mark.parametrize("shard", [100_000, 150])
def test_equals_all_pairs(spark, shard):
    r = random.Random(shard)
    words = {"".join(r.choice("abé") for _ in range(r.randint(5, 8))) for _ in range(500)} | {"a" * n for n in range(5, 12)} | {"ab" * 200, "ab" * 200 + "a", "a" + "ab" * 200}
    counts = {w: r.choice([3, 4, 6, 12, 30, 70]) for w in sorted(words)}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), shard=shard).collect()
    assert {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in got} == expected(counts)
    assert len(got) == len(counts)


def test_counts_words_of_whole_texts(spark):
    texts = ["Straße straße STRAßE naïve×x", None, "", "12 !", "one-eyed one", "naïve×x " * 3, "tests " * 5000 + "Wörter wörter", "Wörter", "𝔘wörter"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall(LETTERS, t or ""))
    assert {x.word: x.n for x in vocabulary(table).collect()} == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert spelling_variants(vocabulary(table.limit(0))).count() == 0
