"""The corpus pipeline stage by stage, on made-up documents of which each stage must catch its own."""

import random

import corpus_pipeline as pipeline


def sentence(r, words, n):
    return " ".join(r.choice(words) for _ in range(n))


def test_each_stage_takes_what_is_its_own(spark, tmp_path):
    r = random.Random(5)
    english = ["the", "and", "water", "house", "thing", "morning", "which", "would", "through", "other", "people", "with"] + [f"{a}{b}ing" for a in "bcdfghlmnprst" for b in ("ood", "eat", "ith", "ouse", "ain")]
    german = ["der", "und", "nicht", "schön", "größe", "haus", "zwischen", "wurde", "durch", "zeit", "über", "auch"] + [f"{a}{b}ung" for a in "bdfghklmnrstw" for b in ("ich", "auf", "ein", "ach", "ück")]
    docs = [(i, sentence(r, (english, german)[i % 2], 160), ("en", "de")[i % 2]) for i in range(120)]
    passage, item = sentence(r, english, 40), sentence(r, english, 30)
    copied = docs[10][1].split()
    copied[80] = "changed"
    extra = {200: " ".join(copied), 201: docs[20][1], 202: docs[30][1][:400] + " " + passage, 203: sentence(r, german, 60) + " " + passage, 204: item + " " + sentence(r, english, 20),
             205: "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(2000)), 206: None, 207: "", 208: "12 !", 209: sentence(r, english, 50_000)}
    rows = docs + [(i, text, "en" if i == 209 else None) for i, text in extra.items()]
    table = spark.createDataFrame([(i, text, lang, "s", len(text or ""), "clash") for i, text, lang in rows], "doc_id long, text string, lang string, source string, n_chars long, block string")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in pipeline.STAGES[:4]:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, kept = kept, spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == table.columns
        left.append({x.doc_id for x in before.select("doc_id").collect()} - {x.doc_id for x in kept.select("doc_id").collect()})
    assert left == [{205, 206, 207, 208}, {200, 201}, set(), {204}]
    texts = {x.doc_id: x for x in kept.where("doc_id in (31, 202, 203, 209)").collect()}
    assert passage in texts[202].text and passage not in texts[203].text and texts[203].n_chars == len(texts[203].text)
    assert texts[209].text == extra[209]
    packed = pipeline.pack_sequences(spark, kept, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept.count()
    assert all(stage(spark, kept.limit(0), str(tmp_path)).count() == 0 for _, stage in pipeline.STAGES)
