import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landform.llm import packing, range_coder
from landform.llm.queries import tokenizer_file
from landform.llm.token_files import read_tokens, write_tokens
from landform.llm.token_ids import WordEncoder

ODD = ["a   b", " \n  x", "  ", "", None, "a \n b", "x  ", "don't  's a\t\t b", "a  b   c", "<|endoftext|> a", "é  è   ß", "\n\n \n", " a", "a\n b", "a 　 \x1c b", "it's... ok)) x!?", "12.5% 'll.", "日本 語。 a"]


@pytest.fixture(scope="module")
def texts(small_dir, spark):
    return [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()] + ODD


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_word_encoder_equals_the_tokenizer(texts, ids):
    got, bounds = WordEncoder(tokenizer_file()).encode(pa.array(texts))
    assert [got[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == ids


def test_new_words_are_encoded_many_at_a_time():
    encoder, words = WordEncoder(tokenizer_file()), [f"w{i}q" for i in range(3000)]
    sent, encode = [], encoder._encode
    encoder._encode = lambda texts: sent.extend(texts) or encode(texts)
    got, _ = encoder.encode(pa.array([" ".join(words)]))
    assert got.tolist() == encoder.tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    assert len(sent) < 20


def test_words_that_differ_in_closing_marks_only_are_kept_once():
    encoder = WordEncoder(tokenizer_file())
    encoder.encode(pa.array(["rivers, rivers; rivers! (rivers) rivers."]))
    assert set(encoder.later) == {"rivers", "(rivers"}


def test_frames_round_trip_and_show_damage():
    r = np.random.default_rng(1)
    for ids in ([], [7], [7] * 9000, r.integers(0, 70000, 10000), r.zipf(1.3, 30000) % 2**32):
        ids = np.array(ids, np.uint32)
        assert (range_coder.decode(range_coder.encode(ids)) == ids).all()
    frame = bytearray(range_coder.encode(np.arange(5000, dtype=np.uint32) % 90))
    frame[-20] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode(bytes(frame))


def test_frames_hold_any_number_of_different_ids():
    ids = np.random.default_rng(1).permutation(300_000).astype(np.uint32)
    assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_token_files(spark, texts, ids, tmp_path):
    docs = spark.createDataFrame([(1000 - i, t) for i, t in enumerate(texts)] + [(None, "a")], "doc_id long, text string").repartition(3)
    write_tokens(docs, str(tmp_path / "tokens"), tokenizer_file())
    got = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *range(1001 - len(texts), 1001)]
    assert [np.frombuffer(r.tokens, np.uint32).tolist() for r in got[1:]] == [i + [0] for i in ids[::-1]]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    write_tokens(docs.limit(0), str(tmp_path / "none"), tokenizer_file())
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_packing(spark, texts, ids):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = packing.pack(docs, tokenizer_file()).collect()
    sequences, pieces = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, np.frombuffer(r.ids, np.uint32).tolist()))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= 1024
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    for i, own in pieces.items():
        own.sort()
        assert sum((p[3] for p in own), []) == ids[i] + [2] and all(p[2] == 1024 for p in own[1:])
    assert len(pieces) == len(texts)
    total = sum(len(i) + 1 for i in ids)
    assert len(sequences) <= -(-total // 1024) * 1.02 + 1
    assert packing.pack(docs.limit(0), tokenizer_file()).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_file())
