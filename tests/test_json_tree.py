import json

import pyarrow as pa
from pyspark.sql import functions as F

from landform.functions import json_tree
from landform.plans.pages import run_read_pages
from landform.session import output_dir
from landform.sources import pages as pg


def leaves_of(spark, doc, **kw):
    df = spark.createDataFrame([(json.dumps(doc),)], "t string")
    rows = df.select(F.explode(json_tree.leaves(F.col("t"), **kw)).alias("l")).select("l.*").collect()
    return {r["name"]: r["value"] for r in rows}


def test_flatten_lists_and_nesting(spark):
    assert leaves_of(spark, {"a": 1, "b": [10, 20, 30]}) == {"a": "1", "b_1": "10", "b_2": "20", "b_3": "30"}
    doc = {"name": "x", "address": {"street": "s", "city": "c"},
           "phones": [{"type": "home", "number": "1"}, {"type": "work", "number": "2"}], "e": [], "o": {}, "n": None}
    got = leaves_of(spark, doc)
    assert got == {"name": "x", "address_street": "s", "address_city": "c", "phones_1_type": "home",
                   "phones_1_number": "1", "phones_2_type": "work", "phones_2_number": "2", "n": None}
    assert "phones_0_type" in leaves_of(spark, doc, index_base=0)
    suffix = leaves_of(spark, {"phones": [{"number": "1"}], "tags": ["a"]}, index_suffix=True)
    assert suffix == {"phones_number_1": "1", "tags_1": "a"}
    kept = leaves_of(spark, {"a": {"b": [1, {"c": 2}]}, "e": []}, expand_arrays=False)
    assert json.loads(kept["a_b"]) == [1, {"c": 2}] and kept["e"] == "[]"


def test_numbers_keep_their_text_and_later_duplicate_wins(spark):
    df = spark.createDataFrame([('{"n": 12.0, "a": {"b": 1}, "a_b": 2}',)], "t string")
    rows = df.select(F.explode(json_tree.leaves(F.col("t"))).alias("l")).select("l.*").collect()
    assert {r["name"]: r["value"] for r in rows} == {"n": "12.0", "a_b": "2"}


def brute_force_flatten(obj, prefix=""):
    out = {}
    if isinstance(obj, dict):
        for k, v in obj.items():
            out.update(brute_force_flatten(v, f"{prefix}_{k}" if prefix else k))
    elif isinstance(obj, list):
        for i, v in enumerate(obj, 1):
            out.update(brute_force_flatten(v, f"{prefix}_{i}" if prefix else str(i)))
    else:
        out[prefix] = None if obj is None else (obj if isinstance(obj, str) else json.dumps(obj))
    return out


def test_page_envelopes_and_quarantine(spark):
    # made-up landed pages covering each envelope shape and two rejects
    rows = [(1, "s", "e", "a", 1, None, 200, '[{"id": 1}, 2, {"id": 3}]'),
            (2, "s", "e", "a", 2, None, 200, '{"data": {"itens": [{"id": 4}]}}'),
            (3, "s", "e", "a", 3, None, 200, '{"Content": {"list": [{"id": 5}]}}'),
            (4, "s", "e", "a", 4, None, 200, '{"id": 6}'),
            (5, "s", "e", "a", 5, None, 429, '{"error": "rate"}'),
            (6, "s", "e", "a", 6, None, 200, '{"data": [{"id": 7}'),
            (7, "s", "e", "a", 7, None, 200, '{"items": []}')]
    pages = spark.createDataFrame(rows, "page_id bigint, source string, entity string, account string, page_no int, "
                                        "fetched_at timestamp, http_status int, body string")
    got = sorted((r["page_id"], r["position"], json.loads(r["record"])["id"]) for r in pg.page_records(pages).collect())
    assert got == [(1, 1, 1), (1, 3, 3), (2, 1, 4), (3, 1, 5), (4, 1, 6)]
    reasons = {r["page_id"]: r["reason"] for r in pg.rejected_pages(pages).collect()}
    assert reasons == {5: "http_status 429", 6: "invalid json"}


def test_deep_long_and_odd_texts(spark):
    # made-up texts: nested 900 levels, one of a million characters, no JSON, half a surrogate pair, a repeated key
    deep = '{"a":' * 900 + "1" + "}" * 900
    texts = [deep, json.dumps({"t": "x" * 10**6}), "{", None, '{"h": "\\ud800"}', '{"k": 1, "k": 2}', '{"k": 1} {"k": 2}', '{"k": NaN}', "[]", "{}", '{"n": 1.10, "b": true}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    got = [x and [tuple(leaf) for leaf in x] for (x,) in df.select(json_tree.leaves(F.col("t"))).collect()]
    assert got == [[("_".join("a" * 900), "1", "number")], [("t", "x" * 10**6, "string")], None, None, [("h", "?", "string")], [("k", "2", "number")], None, None, [], [],
                   [("n", "1.10", "number"), ("b", "true", "boolean")]]
    assert [None if x is None else len(x) for (x,) in df.select(json_tree.members(F.col("t"))).collect()] == [1, 1, None, None, 1, 1, None, None, None, 0, 2]


def test_maps_keyed_by_id_stay_whole(spark):
    doc = {"custom": {"0a": 1, "ff": [2]}, "other": {"0a": 1, "x": 2}}
    assert leaves_of(spark, doc, opaque_keys="^[0-9a-f]{2}$") == {"custom": '{"0a":1,"ff":[2]}', "other_0a": "1", "other_x": "2"}


def test_page_with_repeated_key_is_read_and_with_more_text_is_not(spark):
    pages = spark.createDataFrame([(1, 200, '{"data": 1, "data": [{"id": 1, "id": 2}]}'), (2, 200, '[{"id": 1}] x'), (3, None, "[]")], "page_id long, http_status int, body string")
    for c in ("account", "source", "entity", "fetched_at", "page_no"):
        pages = pages.withColumn(c, F.lit("x"))
    assert [(r.page_id, r.record) for r in pg.page_records(pages).collect()] == [(1, '{"id": 1, "id": 2}')]
    assert sorted((r.page_id, r.reason) for r in pg.rejected_pages(pages).collect()) == [(2, "invalid json"), (3, "http_status missing")]


def test_reading_pages_stores_the_rejected_ones(spark, small_dir):
    read = {r.page_id for r in run_read_pages(spark, small_dir).collect()}
    stored = spark.read.parquet(f"{output_dir(spark, 'pages')}/quarantine").collect()
    assert stored and not read & {r.page_id for r in stored} and all(r.reason == "invalid json" or r.http_status != 200 for r in stored)


def test_long_batches_are_read_in_small_parts(spark):
    texts = spark.range(3000, numPartitions=1).select("id", F.repeat(F.lit("x"), F.when(F.col("id") == 7, 3 << 20).otherwise(2000)).alias("t"))
    size = json_tree.in_parts(lambda rows: pa.array([rows.nbytes if len(rows) > 1 else 0] * len(rows), pa.int64()), "long")
    sizes = [r.size for r in texts.select("id", size("t").alias("size")).orderBy("id").collect()]
    assert len(sizes) == 3000 and sizes[7] == 0 and 0 < max(sizes) <= json_tree.PART_BYTES
    keys = texts.select("id", F.inline(json_tree.members(F.to_json(F.struct("id", "t"))))).where("key = 'id'")
    assert keys.where("id = value").count() == 3000
