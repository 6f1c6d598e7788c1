import random
import zlib

from landform.llm.language_id import fit, identify


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = [r.doc_id for r in docs.collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    model = fit(docs.where(~docs.doc_id.isin(held_out)))
    got = identify(docs.where(docs.doc_id.isin(held_out)), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    assert not any(r.lang_rejected for r in got)


def test_odd_texts(spark):
    docs = spark.createDataFrame([("the thing that", "en"), ("eau ou eux", "fr"), ("x", None), (None, "fr")], "text string, lang string")
    model = fit(docs)
    assert set(model.languages) == {"en", "fr"}
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 ...", "c"), (4, "the that", "d"), (5, "ß", "e"), (6, "日本語の文", "f")], "id long, text string, lang_pred string")
    got = {r.id: r for r in identify(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert got[6].lang_rejected and not got[4].lang_rejected and got[5].lang_pred in ("en", "fr")
    assert identify(odd, fit(docs.limit(0))).where("lang_rejected").count() == 6
    assert identify(odd.limit(0), model).count() == 0


def test_long_texts_in_no_known_language(spark, data_root):
    """The foreign texts are made up: random words, and random Chinese and Russian letters."""
    r = random.Random(1)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where("doc_id % 4 > 0"), order_column="doc_id")
    texts = []
    for size in (100, 300, 1000, 5000):
        texts.append(" ".join("".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 9))) for _ in range(size)))
        texts.append("".join(chr(r.randrange(0x4E00, 0x9FA5)) for _ in range(size)))
        texts.append("".join(r.choice("абвгдежзийклмнопрстуфхцчшщъыьэюя   ") for _ in range(size)))
    foreign = identify(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    assert foreign.where("lang_rejected").count() == len(texts)
    held_out = docs.where("doc_id % 4 = 0 and length(text) > 100")
    for words in (8, 50, 100_000):
        got = identify(held_out.selectExpr("lang", f"array_join(slice(split(text, ' '), 1, {words}), ' ') text"), model)
        assert got.where("lang_rejected").count() <= 0.005 * got.count()
