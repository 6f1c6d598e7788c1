import random
import re

from landform.llm import near_copies
from landform.llm.blocks import store_blocks
from landform.llm.near_copies import drop_near_copies, near_copy_groups


def by_hand(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[a:a + 5]) for a in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def rows(seed=5):
    """Made-up texts: chains of copies with a few words changed each, common passages, odd texts."""
    r = random.Random(seed)
    word = lambda: r.choice("an th ing ÉE ée Er to we 12".split()) + r.choice("a b c d e f g".split()) + r.choice("xyz")
    texts = [r_text for _ in range(25) for r_text in [" ".join(word() for _ in range(r.randint(1, 120)))]]
    for text in texts[:15]:
        for _ in range(r.randint(1, 8)):
            words = text.split(" ")
            for _ in range(r.randint(0, 1 + len(words) // 25)):
                words[r.randrange(len(words))] = word()
            text = " ".join(words)
            texts.append(text)
    passage = " ".join(word() for _ in range(30))
    texts += [f"{passage} {' '.join(word() for _ in range(k))}" for k in range(25)]
    texts += [None, "", " \n", "one two", "One\ttwo ", "one two three", texts[0].upper(), "é " * 50, "é " * 70]
    r.shuffle(texts)
    return list(enumerate(texts, -3))


def test_equals_all_pairs(spark, monkeypatch):
    for seed, tile in ((5, near_copies.TILE), (6, 3)):
        monkeypatch.setattr(near_copies, "TILE", tile)
        data = rows(seed)
        docs = spark.createDataFrame(data, "doc_id long, text string").repartition(4)
        got = {r.id: (r.n, r.component_id) for r in near_copy_groups(docs)[1].collect()}
        assert got == by_hand(data)


def test_keeps_one_of_each_group_with_all_columns(spark):
    data = rows()
    docs = spark.createDataFrame([(i, t, i * 2) for i, t in data] + [(None, data[0][1], 7), (500, "alone here", 1), (500, "alone here", 1)], "doc_id long, text string, block long")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in by_hand(data).values()} | {500})
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_kept_texts_are_neither_sorted_nor_moved(spark, capsys):
    stored = store_blocks(spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string"))
    kept = near_copies.keep_rows(stored, stored.select("block", "row").where("doc.doc_id % 3 = 0"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 50, 3))
    kept.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and not any(step in plan for step in ("Arrow", "Sort", "Exchange"))
