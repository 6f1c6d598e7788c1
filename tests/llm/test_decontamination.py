import random
import re

from landform.llm.decontamination import contamination, cut_passages, drop_contaminated

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def tables():
    """Made-up items and texts that hold some of them whole, in part or in other case."""
    r = random.Random(4)
    text = lambda n: " ".join(r.choice("the of é Éa und 12 to-day in, x's ÉCOLE the the".split()) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([20, 30, 13, 12, 14, 5, 40])] + [(10, None), (11, " ,"), (2, text(15)), (None, text(16))]
    docs = []
    for i in range(80):
        parts = [text(r.randint(0, 60))]
        if i % 2:
            own = r.choice(items)[1] or ""
            parts += [own.upper() if i % 3 else own[r.randint(0, 9):], text(r.randint(0, 200))]
        docs.append((i, "\n".join(parts)))
    return docs + [(100, None), (101, ""), (102, "..."), (103, items[0][1]), (104, items[5][1])], items


def by_hand(docs, items, size=13):
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(size, len(w))
            windows = {tuple(w[a:a + n]) for a in range(len(w) - n + 1)} if n else set()
            for a in range(len(own) - n + 1):
                if tuple(own[a:a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found |= {str(item)} - {"None"}
        out[i] = (len(own), sorted(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    return out


def test_equals_brute_force(spark):
    docs, items = tables()
    want = by_hand(docs, items)
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item string")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert {r.id: (r.n_words, r.hits, r["items"], r.contaminated) for r in contamination(docs, items).collect()} == want
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == sorted(i for i, w in want.items() if not w[3])
    for r in cut_passages(docs, items).collect():
        full = words(docs.where(f"doc_id = {r.doc_id}").first().text) if r.doc_id % 9 == 0 else None
        assert full is None or words(r.text) == [w for i, w in enumerate(full) if i not in want[r.doc_id][1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted(r.n_words for r in contamination(docs, none).collect()) == [0, 2]
    assert drop_contaminated(docs, none).count() == 2
    assert contamination(docs.limit(0), none).count() == 0


def test_windows_are_looked_up_by_hash_alone(spark):
    docs, items = tables()
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    joins = re.findall(r"HashJoin.*", found._jdf.queryExecution().executedPlan().toString())
    assert joins and not any("slice" in j or "window" in j for j in joins)
