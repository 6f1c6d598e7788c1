import json
import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landform.functions.json_tree import PART_BYTES
from landform.operators import profile, relational
from landform.operators import tables as tb
from landform.operators.batches import wide_batches
from landform.operators.relational import split_relational
from landform.plans import loads
from landform.sources import pages as pg


def test_family_joins_every_child_to_one_parent(spark, tmp_path):
    # made-up records: lists in lists, through plain objects, with and without ids, and a map keyed by hashes
    docs = [{"id": 12.0, "name": "a", "info": {"mails": [{"v": 1}, "x", {"id": "m", "v": None}]}, "tags": ["t", 2], "page_id": "own", "none": []},
            {"name": "b", "items": [{"id": 5, "parts": [{"id": 6}, {"n": {"deep": [{"x": 1}]}}]}, {"id": 5.0}], "f" * 40: 1, "custom": {"0" * 40: 7}}]
    records = spark.createDataFrame([(1, i, "t", "s", "deals", json.dumps(d)) for i, d in enumerate(docs)], "page_id long, position int, account string, source string, entity string, record string")
    family = split_relational(records, F.col("entity"), F.concat_ws("/", "page_id", "position"), ("position",)).collect()
    assert Counter(r.table_name for r in family) == {"deals": 2, "deals_mails": 2, "deals_items": 2, "deals_items_parts": 2, "deals_items_parts_deep": 1}
    ids = Counter((r.table_name, r.position, r.id) for r in family)
    assert all(r.parent_table is None or ids[r.parent_table, r.position, r.parent_id] >= 1 for r in family)
    assert {r.id for r in family if r.table_name == "deals"} == {"12", "1/1"}
    assert {leaf.name: leaf.value for leaf in family[0].leaves} == {"name": "a", "tags": '["t",2]', "page_id": "own", "none": "[]"}
    counts = {r.table_name: (r.parent_table, r.rows) for r in loads.write_family(records, str(tmp_path)).collect()}
    assert counts["deals_mails"] == ("deals", 2)
    parts, items = (spark.read.parquet(f"{tmp_path}/s/deals_items{x}") for x in ("_parts", ""))
    assert parts.dtypes[1:5] == [("page_id", "bigint"), ("position", "int"), ("id", "string"), ("deals_items_id", "string")]
    assert parts.join(items.select(F.col("id").alias("deals_items_id")).distinct(), "deals_items_id").count() == 2
    deals = spark.read.parquet(f"{tmp_path}/s/deals")
    assert deals.where("page_id_2 = 'own'").count() == 1


def test_many_records_are_split_in_small_parts(spark, monkeypatch):
    split = relational._rows

    def limited(records: pa.Array) -> pa.Array:
        assert records.nbytes <= PART_BYTES
        return split(records)

    monkeypatch.setattr(relational, "_rows", limited)
    text = F.to_json(F.struct("id", F.repeat(F.lit("x"), 2000).alias("t"), F.array(F.struct(F.col("id").alias("n"))).alias("parts")))
    records = spark.range(3000, numPartitions=1).select("id", text.alias("record"))
    family = split_relational(records, F.lit("t"), F.col("id").cast("string"), ("id",)).groupBy("table_name").count().collect()
    assert {r["table_name"]: r["count"] for r in family} == {"t": 3000, "t_parts": 3000}


def column_of(values):
    """Type of a column and its values, decided over all of them."""
    held = [v for v in values if v is not None and not (isinstance(v, str) and not v.strip())]
    numbers = [v for v in held if isinstance(v, (int, float)) and not isinstance(v, bool)]
    if len(numbers) == len(held):
        return "bigint" if all(v == math.floor(v) and abs(v) < 2 ** 63 for v in numbers) else "double"
    return "boolean" if all(isinstance(v, bool) for v in held) else "string"


def test_batches_get_one_type_a_column(spark, small_dir):
    merged = loads.run_union_drifting_batches(spark, small_dir)
    leaves = defaultdict(list)

    def walk(key, name, value):
        if isinstance(value, dict):
            for k, v in value.items():
                walk(key, f"{name}_{k}" if name else k, v)
        elif isinstance(value, list):
            for i, v in enumerate(value, 1):
                walk(key, f"{name}_{i}", v)
        else:
            leaves[key[2:], name].append((key, value))

    for r in pg.page_records(spark.read.parquet(f"{small_dir}/landed_pages.parquet")).collect():
        walk((r.page_id, r.position, r.account, r.source, r.entity), "", json.loads(r.record))
    expected = {}
    for (table, name), cells in leaves.items():
        values = [v for _, v in cells]
        if any(v is not None and str(v).strip() for v in values):
            kind = column_of(values)
            expected |= {(*key, name): (kind, None if v is None or not str(v).strip() else v) for key, v in cells}
    got = {}
    for r in merged.collect():
        value = {"bigint": r.long_value, "double": r.double_value, "boolean": r.text_value and r.text_value == "true"}.get(r.column_type, r.text_value)
        got[r.page_id, r.position, r.account, r.source, r.entity, r.column_name] = (r.column_type, value)
    assert got.keys() == expected.keys()
    for key, (kind, value) in expected.items():
        assert got[key][0] == kind
        if kind != "string" or isinstance(value, str):
            assert got[key][1] == value
    one = merged.where("column_type = 'bigint'").first()
    wide = wide_batches(merged.where((F.col("account") == one.account) & (F.col("source") == one.source) & (F.col("entity") == one.entity)), ("page_id", "position"))
    assert dict(wide.dtypes)[one.column_name] == one.column_type


@pytest.mark.parametrize("values, kind", [
    (["12", "12.0", " -7 "], "bigint"), (["1.5", "2", "0.10"], "double"), (["00123", "5"], "string"), (["12345678901234567.25"], "decimal(38,9)"),
    (["0.12345678901234567890"], "string"), (["true", "FALSE"], "boolean"), (["2024-01-31", "31/12/2024", "March 3rd 2025"], "date"), (["2024-01-31", "x"], "string"),
    (["2024-01-31T10:00:00Z", "31/12/2024 9:05"], "timestamp"), (["31/02/2024"], "string"), (["99999999999999999999999999999999999999999999"], "string"), (["1", None, " "], "bigint")])
def test_casts_keep_values(spark, values, kind):
    cells = spark.createDataFrame([("c", v) for v in values], "name string, value string")
    assert tb.schemas(tb.column_types(cells, ()), ()) == {(): {"c": kind}}
    for r in cells.select("value", tb.cast_to(F.col("value"), kind).alias("v")).collect():
        if r.value and r.value.strip() and kind in ("bigint", "double", "decimal(38,9)"):
            assert float(r.v) == float(r.value)
        assert (r.v is None) == (not (r.value and r.value.strip())) or kind == "string"


def test_offenders_add_up_to_inconsistent_cells(spark, small_dir):
    table = spark.createDataFrame([("1", "a", None), ("2", "b ", " "), ("x", "b", None), ("x", "March 3 2025", None), ("4", "7", None)], "n string, t string, e string")
    rows = {(r.column_name, r.value): (r.dominant_type, r.value_type, r.cells) for r in profile.type_offenders(table).collect()}
    assert rows == {("n", "x"): ("integer", "string", 2), ("t", "March 3 2025"): ("string", "date", 1), ("t", "7"): ("string", "integer", 1)}
    tasks = spark.read.parquet(f"{small_dir}/task_export.parquet")
    found = {r.column_name: r.n for r in profile.type_offenders(tasks).groupBy("column_name").agg(F.sum("cells").alias("n")).collect()}
    assert found == {r.column_name: r.inconsistent for r in profile.profile_types(tasks).collect() if r.inconsistent}
