import datetime as dt

from pyspark.sql import functions as F

from landform.operators.deals import merge_property_groups, repair_swapped_columns
from landform.operators.hierarchy import roots_and_depths


def test_merge_takes_highest_batch_per_column_whatever_the_order(spark):
    rows = [(1, 10, 1, "a", None, dt.datetime(2024, 1, 3)), (2, 10, 3, None, "x", dt.datetime(2024, 1, 1)),
            (3, 10, 2, "b", "y", dt.datetime(2024, 1, 9)), (4, 11, 1, None, None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "record_id long, deal_id long, batch_no int, title string, status string, fetched_at timestamp")
    want = {(10, "b", "x", 3), (11, None, None, 1)}
    for shuffled in (df, df.repartition(3, "record_id"), df.orderBy(F.desc("fetched_at"))):
        got = merge_property_groups(shuffled.drop("fetched_at"))
        assert {(r["deal_id"], r["title"], r["status"], r["last_batch_no"]) for r in got.collect()} == want


def test_swapped_channel_pairs(spark):
    rows = [(1, "t1", "301", "Site"), (2, "t1", "302", "Loja"), (3, "t1", None, None),
            (4, "t2", "Site", "301"), (5, "t2", "Loja", "302")]
    df = spark.createDataFrame(rows, "record_id long, account string, channel string, channel_id string")
    got = {r["record_id"]: (r["channel"], r["channel_id"], r["swapped"]) for r in repair_swapped_columns(df).collect()}
    assert got[1] == ("Site", "301", True) and got[3] == (None, None, True) and got[4] == ("Site", "301", False)


def test_roots_and_depths(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "zz"), ("f", " ")]
    df = spark.createDataFrame(rows, "task_id string, parent_task_id string")
    got = {r["task_id"]: (r["root_id"], r["depth"]) for r in roots_and_depths(df, "task_id", "parent_task_id").collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "e": ("e", 0), "f": ("f", 0)}
