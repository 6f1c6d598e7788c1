import random

from landform.llm.passages import cut_repeated_passages, remove_repeated_passages


def by_hand(rows, length):
    """Every string of every document against all smaller ids."""
    seen, out = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        for a in range(len(data) - length + 1):
            s = data[a:a + length]
            seen[s] = min(seen.get(s, i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - length + 1):
            if seen[data[a:a + length]] < i:
                gone[a:a + length] = b"\1" * length
        out[i] = bytes(c for c, g in zip(data, gone) if not g)
    return out


def rows(seed=3):
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["an", "ée", "th", "o", "ing", "ß"]) for _ in range(r.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (9, 12, 20, 40)]
    out = [(i, " ".join(x for _ in range(r.randint(0, 3)) for x in (text(r.randint(0, 30)), r.choice(shared)))) for i in range(60)]
    whole = text(80)
    out += [(100 + i, whole) for i in range(10)] + [(200 + i, whole[i:] + "!" + whole[:90 - i]) for i in range(10)]
    return out + [(300, None), (301, ""), (302, "a" * 500), (303, "a" * 49), (304, "b" + "a" * 70), (305, "\0" * 60), (306, "x" + "\0" * 51), (-5, shared[3])]


def test_equals_brute_force(spark):
    data = rows()
    docs = spark.createDataFrame([(i, t, "made up") for i, t in data], "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    want = by_hand(data, 50)
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    for i, text in data:
        spans = [tuple(s) for s in got[i].removed]
        assert sum(b - a for a, b in spans) == len((text or "").encode()) - len(want[i])
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_null_and_repeated_ids_and_empty_table(spark):
    text = "one passage that is well over fifty bytes long, so that it counts as one"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeated_passages(docs).collect()) == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_cut_texts_keep_all_columns(spark):
    data = rows()
    docs = spark.createDataFrame([(i, t, "made up") for i, t in data], "doc_id long, text string, removed string")
    got = {r.doc_id: r for r in cut_repeated_passages(docs).collect()}
    want = by_hand(data, 50)
    for i, text in data:
        left = want[i].decode(errors="ignore")
        assert (i not in got) if text and not left else (got[i].text or "") == left
    assert all(r.removed == "made up" for r in got.values())
