import hashlib

from landform.llm.chats import chat_digests, escaped, format_chats, unescaped

# Made-up chat turns, some with template marks and escapes inside.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello <|im_end|>\n"), (1, 2, "user", None), (1, 3, "assistant", "<\\|x <\\\\| <"),
         (2, 1, "assistant", "é"), (2, 0, "system", "be kind"), (3, 0, "user", "a"), (3, 0, "user", "a"), (3, None, None, "b"), (4, 5, "user\nx<|", "|>")]


def test_round_trip(spark):
    formatted = format_chats(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3))
    got = {r.conv_id: r for r in chat_digests(formatted).collect()}
    for chat in (1, 2, 3, 4):
        turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == chat))
        learned = "".join(x for _, _, r, x in turns if r == "assistant")
        r = got[chat]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, _, r, x in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [got[i].valid for i in (1, 2, 3, 4)] == [True, False, False, False]
    text = "".join(s.text for r in formatted.where("chat = 1").orderBy("place").collect() for s in r.segments)
    assert text.count("<|im_end|>") == 4 and got[1].formatted_chars == len(text)
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_escape_is_reversible():
    for text in ("<|", "<\\|", "<\\\\|x<|", "|<", "<<|\\|", ""):
        assert unescaped(escaped(text)) == text and "<|" not in escaped(text)
