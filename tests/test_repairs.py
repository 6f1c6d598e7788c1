"""Jobs keep every value and return only their own rows."""

import datetime as dt

from pyspark.sql import functions as F
from landform.operators.tables import typed
from landform.plans import ads, loads, tasks


def test_a_cast_never_loses_cells(spark):
    df = spark.createDataFrame([("Monday, March 3rd 2025", "1"), ("Tuesday, March 4th 2025", "2"), ("", None)], "a string, b string")
    out, types = typed(df, ["a", "b"])
    assert [r.a is not None for r in out.collect()] == [True] * 3 and dict(out.dtypes)["b"] == "bigint"


def test_written_cells_read_back(spark, tmp_path):
    df = spark.createDataFrame([(" padded ", "x;y"), ("\ttab", 'say "hi"'), ("two\nlines", "z ")], "a string, b string")
    tasks.write_delimited(df, str(tmp_path / "t"), "t")
    assert sorted(tasks.read_delimited(spark, str(tmp_path / "t"), df.schema).collect()) == sorted(df.collect())


def test_split_follows_any_depth(spark):
    record = '{"id":"0"}'
    for i in range(12, 0, -1):
        record = f'{{"id":"{i}","sub":[{record}]}}'
    rows = spark.createDataFrame([("t", "s", "e", 1, 0, record)], "account string, source string, entity string, page_id long, position int, record string")
    assert loads.split_relational(rows).count() == 13


def test_refresh_drops_days_without_rows(spark, small_dir, tmp_path):
    rows, target = spark.read.parquet(f"{small_dir}/ad_insights.parquet"), str(tmp_path / "daily")
    as_of = dt.date(2025, 12, 31)
    before = ads.refresh_trailing_days(rows, target, as_of).count()
    day = ads.refresh_trailing_days(rows, target, as_of).agg(F.max("date")).first()[0]
    fewer = rows.where(F.col("date_start") != str(day))
    after = ads.refresh_trailing_days(fewer, target, as_of)
    assert after.where(F.col("date") == day).count() == 0 and 0 < after.count() < before
