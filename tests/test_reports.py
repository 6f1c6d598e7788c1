"""Reports and marts against hand-made rows and plain Python versions."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from landform.plans import ads, deals, pages

DAY = dt.datetime(2025, 1, 1)


def insight(i, actions=(), values=(), costs=(), **other):
    base = {"row_id": i, "account_id": "acc", "campaign_name": "c", "ad_id": "ad", "date_start": "2025-03-05", "age": "18-24", "gender": "f", "impressions": "10", "clicks": "1.5", "spend": "2.005"}
    return base | {k: [{"action_type": t, "value": v} for t, v in x] for k, x in (("actions", actions), ("action_values", values), ("cost_per_action_type", costs))} | other


ENTRIES = "array<struct<action_type:string,value:string>>"
INSIGHTS = ("row_id long, account_id string, campaign_name string, ad_id string, date_start string, age string, gender string, impressions string, clicks string, spend string, "
            f"actions {ENTRIES}, action_values {ENTRIES}, cost_per_action_type {ENTRIES}")


def test_actions_of_ads(spark):
    one, two = "offsite_conversion.custom.1", "offsite_conversion.custom.2"
    rows = [insight(1, [("lead", "2"), ("lead", "9"), (one, "3"), (two, "7")], [(two, "50"), (one, "10.5")], [("lead", "4")]),
            insight(2, [("lead", "n/a"), (two, "1")], [], [("view", "3")]), insight(3, [("lead", "5")], age=None), insight(4, [], gender="m")]
    got = {r.gender: r for r in ads.action_metrics(spark.createDataFrame(rows, INSIGHTS)).collect()}
    assert got["f"].actions == {"lead": 2, one: 3, two: 8} and got["f"].rows == 2
    assert got["f"].cost_per_action == {"lead": 2.0, "view": 1.5}
    assert {k: tuple(v) for k, v in got["f"].conversions.items()} == {"1": (3, 10.5), "2": (1, 0.0)}
    assert (got["m"].rows, got["m"].actions, got["m"].conversions) == (1, {}, {})


def test_cost_per_lead(spark, tmp_path):
    rows = [insight(1, [("lead", "2"), ("lead", "9")], spend="1.005"), insight(2, [("x.lead", "4")], age=None, clicks=None), insight(3, date_start="soon", impressions="n/a")]
    spark.createDataFrame(rows, INSIGHTS).write.parquet(f"{tmp_path}/ad_insights.parquet")
    got = {r.month: tuple(r)[3:] for r in ads.run_campaign_cost_per_lead(spark, str(tmp_path)).collect()}
    assert got == {dt.date(2025, 3, 1): (20, 1, 2, Decimal("3.01"), pytest.approx(1.505)), None: (0, 1, 0, Decimal("2.01"), None)}


def contact(i, account="a", emails=(), phones=(), cpf=None, bases=(), updated=0, name=None):
    return (i, account, name or f"n{i}", [(e,) for e in emails], [(p,) for p in phones], cpf, [tuple(b) for b in bases], DAY + dt.timedelta(days=updated))


CONTACTS = ("contact_id string, account string, name string, emails array<struct<email:string>>, phones array<struct<phone:string>>, cpf string, "
            "legal_bases array<struct<category:string,status:string>>, updated_at timestamp")


def test_stage_rules(spark):
    stages = spark.createDataFrame([("s1", "First", "P", 3, True, 0.5), ("s2", None, "P", 4, False, None)], "stage_id string, label string, pipeline_name string, display_order int, is_closed boolean, probability double")
    rows = [(1, None, " ", None), (2, "s1", None, "x"), (3, "", "gone", "s1"), (4, " ", "", "lost"), (5, "s2", " ", None)]
    records = spark.createDataFrame(rows, "record_id long, hs_deal_stage_id string, dealstage string, hs_pipeline_stage string")
    columns = ["stage_id", "stage_source", "stage_label", "pipeline_name", "display_order", "is_closed", "probability", "dealstage_filled"]
    got = {r.record_id: tuple(r)[1:] for r in deals.ops.resolve_stage(records, stages).select("record_id", *columns).collect()}
    miss = ("Unknown Stage", "Unknown Pipeline", 0, False, 0.0)
    assert got == {1: (None, "No Source", *miss, "No Stage"), 2: ("s1", "hs_deal_stage_id", "First", "P", 3, True, 0.5, "First"), 3: ("gone", "dealstage", *miss, "gone"),
                   4: ("lost", "hs_pipeline_stage", *miss, "lost"), 5: ("s2", "hs_deal_stage_id", None, "P", 4, False, None, None)}


def test_stays_in_stages(spark):
    rows = [(9, 1, 1, "a", "2025-01-01 10:00:00"), (8, 1, 2, "a", "x"), (7, 1, 3, "b", "2025-01-03 09:00:00"), (6, 1, 4, None, "x"), (5, 1, 5, "b", "x"), (4, 1, 6, "a", "02/01/2025 08:00:00")]
    records = spark.createDataFrame(rows, "record_id long, deal_id long, batch_no int, stage_id string, updated_at string").withColumns({"account": F.lit("t"), "stage_label": F.col("stage_id")})
    got = sorted(tuple(r)[1:2] + (r.stage_id, r.days) for r in deals.stage_history(records).collect())
    assert got == [(1, "a", 2), (2, "b", -1), (3, "a", None)]


def test_companies_with_their_parents(spark):
    # made-up responses: fetched twice, a sub-company listed twice and one of its own, items that are no objects
    def page(i, body, status=200):
        return (i, "acc", status, DAY + dt.timedelta(days=i), body if isinstance(body, str) else json.dumps(body))

    sub = {"company_id": "s", "company_name": " Sub ", "sub_companies": [{"company_id": "t", "company_name": None}, 5, None]}
    rows = [page(1, {"data": {"company_id": "m", "company_name": "Old", "sub_companies": [sub]}}), page(2, {"company_id": "m", "company_name": "Main", "sub_companies": [sub, sub | {"company_name": "Sub 2"}]}),
            page(3, {"company_id": "s", "company_name": " "}), page(4, '{"data": {"company_id": "u"'), page(5, {"error": 1}, 500), page(6, {"company_name": "no id", "sub_companies": None}), page(7, "[1]")]
    table = spark.createDataFrame(rows, "page_id long, account string, http_status int, fetched_at timestamp, body string")
    got = {r.company_id: (r.company_name, r.parent_id, r.fetched_at.day) for r in pages.union_parent_children(table).collect()}
    assert got == {"m": ("Main", None, 3), "s": ("Sub 2", "m", 4), "t": (None, "s", 3)}


def test_receivables_count_each_payment_once(spark, small_dir):
    latest = {}
    for r in pages.pg.page_records(spark.read.parquet(f"{small_dir}/landed_pages.parquet").where("source = 'cobrabem'")).collect():
        item = json.loads(r.record)
        key, order = (r.account, str(item["id"])), (r.fetched_at, r.page_id, r.position)
        if key not in latest or latest[key][0] < order:
            latest[key] = (order, item)
    expected = defaultdict(lambda: [0, 0])
    for (account, _), (_, item) in latest.items():
        expected[account, item.get("status")][0] += 1
        expected[account, item.get("status")][1] += bool(str(item.get("paymentDate") or "").strip())
    got = defaultdict(lambda: [0, 0])
    for r in pages.run_receivables_by_month(spark, small_dir).collect():
        got[r.account, r.status][0] += r.payments
        got[r.account, r.status][1] += r.paid
        assert r.month is None or r.month.day == 1
    assert got == expected
