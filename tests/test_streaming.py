import datetime as dt
import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from landform.plans import ads
from landform.sources.writers import refresh_days
from landform.streaming import jobs, upsert

DEAL = "record_id long, deal_id long, batch_no int, " + ", ".join(f"{c} {'long' if c == 'owner_id' else 'string'}" for c in jobs.DEAL_STATE_COLUMNS)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def same_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def fail_halfway(monkeypatch, at_call):
    """Let a write replace only some partitions, empty another one, and stop."""
    whole, calls = upsert.overwrite_partitions, []

    def write(df, path, columns):
        calls.append(path)
        if len(calls) != at_call:
            return whole(df, path, columns)
        day = sorted(r[0] for r in df.select(*columns).distinct().collect())
        whole(df.where(F.col(columns[0]) == day[0]), path, columns)
        df.limit(0).drop(*columns).write.mode("overwrite").parquet(f"{path}/{columns[0]}={day[-1]}")
        raise OSError("executor lost")

    monkeypatch.setattr(upsert, "overwrite_partitions", write)


def test_deals_keep_their_newest_values_through_a_crash(spark, tmp_path, monkeypatch):
    # made-up property batches: arrivals out of order, many values missing
    rng, rows = random.Random(5), []
    for i in range(300):
        held = [rng.choice([None, None, f"v{i}"]) for _ in jobs.DEAL_STATE_COLUMNS]
        held[jobs.DEAL_STATE_COLUMNS.index("owner_id")] = rng.choice([None, i])
        rows.append((i, rng.randrange(40), rng.randrange(1, 5), *held))
    want = {}
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        deal = want.setdefault(row[1], [None] * 9 + [0])
        deal[:] = [new if new is not None else old for new, old in zip(row[3:], deal)] + [row[2]]
    source, target, checkpoint = (f"{tmp_path}/{x}" for x in ("in", "out", "progress"))
    for part in range(3):
        land(spark, source, rows[part::3], DEAL)
    fail_halfway(monkeypatch, 2)
    with pytest.raises(StreamingQueryException, match="executor lost"):
        jobs.stream_deals_current_state(spark, source, target, checkpoint, files_per_trigger=1)
    jobs.stream_deals_current_state(spark, source, target, checkpoint, files_per_trigger=1)
    got = spark.read.parquet(target).select("deal_id", *jobs.DEAL_STATE_COLUMNS, "last_batch_no").collect()
    assert {r[0]: list(r[1:]) for r in got} == want and len(got) == len(want)


def test_ads_sums_count_every_row_once_through_a_crash(spark, small_dir, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{small_dir}/ad_insights.parquet").where("date_start < '2024-03-01'")
    source, target, checkpoint = (f"{tmp_path}/{x}" for x in ("in", "out", "progress"))
    rows.repartition(3).write.parquet(source)
    fail_halfway(monkeypatch, 2)
    with pytest.raises(StreamingQueryException, match="executor lost"):
        jobs.stream_ad_insights_daily(spark, source, target, checkpoint, files_per_trigger=1)
    jobs.stream_ad_insights_daily(spark, source, target, checkpoint, files_per_trigger=1)
    want = ads.daily_rollup(rows)
    assert same_rows(want, spark.read.schema(want.schema).parquet(target))


def test_a_repeated_batch_of_pages_changes_nothing(spark, tmp_path, monkeypatch):
    # made-up pages: the second is cut off, the third failed
    pages = [(i, "vendaflow", "deals", "t", 1, dt.datetime(2025, 1, i), status, body) for i, (status, body) in enumerate(
        [(200, json.dumps({"data": [{"id": 1, "v": "a"}, {"id": 2.0}]})), (200, '{"data": [{"id"'), (500, "{}"), (200, json.dumps({"data": [{"id": 1, "v": "b"}]}))], 1)]
    schema = "page_id long, source string, entity string, account string, page_no int, fetched_at timestamp, http_status int, body string"
    source, target, checkpoint, quarantine = (f"{tmp_path}/{x}" for x in ("in", "out", "progress", "rejected"))
    land(spark, source, pages, schema)
    fail_halfway(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="executor lost"):
        jobs.stream_landed_records(spark, source, target, checkpoint, quarantine)
    jobs.stream_landed_records(spark, source, target, checkpoint, quarantine)
    got = spark.read.parquet(target).select("record_key", "page_id").collect()
    assert sorted(map(tuple, got)) == [("1", 4), ("2", 1)]
    assert sorted(r.page_id for r in spark.read.parquet(quarantine).collect()) == [2, 3]


def test_refreshed_days_leave_others_alone(spark, tmp_path):
    path = str(tmp_path / "days")
    table = lambda rows: spark.createDataFrame(rows, "date string, v int")
    refresh_days(table([("2025-01-01", 1), ("2025-01-02", 2), ("2025-01-03", 3)]), path, "2025-01-01")
    files = lambda day: sorted(p.name for p in (tmp_path / "days" / f"date={day}").iterdir())
    before = files("2025-01-01")
    refresh_days(table([("2025-01-01", 9), ("2025-01-03", 4)]), path, "2025-01-02")
    stored = spark.read.schema("v int, date string").parquet(path)
    assert sorted(map(tuple, stored.collect())) == [(1, "2025-01-01"), (4, "2025-01-03")]
    assert files("2025-01-01") == before
    refresh_days(table([]), path, "2025-01-01", "2025-01-02")
    assert [tuple(r) for r in spark.read.schema("v int, date string").parquet(path).collect()] == [(4, "2025-01-03")]
