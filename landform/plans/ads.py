"""Social ads jobs: daily rollup, trailing refresh, cross-channel spend, top ads, day windows and gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landform.functions.ads import EXACT, MONEY2, metric_decimal
from landform.operators.tables import conform_schema
from landform.session import output_dir
from landform.sources.writers import refresh_days
from landform.tables import read_table

ROLLUP_KEYS = ("ad_id", "date", "age", "gender")
ROLLUP_COLUMNS = ["date", "ad_id", "age", "gender", "account_id", "clicks", "impressions", "reach", "totalcost", "ctr",
                  "frequency"]


def daily_rollup(insights: DataFrame) -> DataFrame:
    """Insights rows to one row per (ad, day, age, gender).

    Counts and spend are summed, CTR and frequency are plain means (blank counts as 0), and the
    ad account is carried from the earliest row. Rows with a null age or gender are left out,
    as grouping drops null keys. Sums use exact decimals, so any grouping of rows into batches
    gives the same values.
    """
    rows = insights.filter(F.col("age").isNotNull() & F.col("gender").isNotNull()).withColumn("date", F.col("date_start"))
    return (rows.groupBy(*ROLLUP_KEYS).agg(
        F.min_by("account_id", "row_id").alias("account_id"),
        F.sum(metric_decimal(F.col("clicks"))).cast("bigint").alias("clicks"),
        F.sum(metric_decimal(F.col("impressions"))).cast("bigint").alias("impressions"),
        F.sum(metric_decimal(F.col("reach"))).cast("bigint").alias("reach"),
        F.sum(metric_decimal(F.col("spend"))).cast("double").alias("totalcost"),
        F.avg(metric_decimal(F.col("ctr"))).cast("double").alias("ctr"),
        F.avg(metric_decimal(F.col("frequency"))).cast("double").alias("frequency"))
        .select(*ROLLUP_COLUMNS))


def run_meta_ads_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily social ads rollup over all insights rows."""
    return daily_rollup(read_table(spark, data_dir, "ad_insights"))


def trailing_window(as_of: dt.date, days: int = 43) -> tuple[str, str]:
    return str(as_of - dt.timedelta(days=days)), str(as_of - dt.timedelta(days=1))


def refresh_trailing_days(insights: DataFrame, target: str, as_of: dt.date, days: int = 43) -> DataFrame:
    """Rebuild the rollup for the ``days`` days ending the day before ``as_of`` in a date-partitioned
    table, overwriting only those day partitions; older days keep their content."""
    lo, hi = trailing_window(as_of, days)
    window_rows = insights.filter((F.col("date_start") >= lo) & (F.col("date_start") <= hi))
    rollup = daily_rollup(window_rows)
    refresh_days(rollup, target, lo, hi)
    stored = insights.sparkSession.read.schema(rollup.schema).parquet(target)
    return stored.filter((F.col("date") >= lo) & (F.col("date") <= hi)).select(*ROLLUP_COLUMNS)


def run_trailing_days_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Rebuild the daily social ads rollup for the 43 days before ``as_of``."""
    return refresh_trailing_days(read_table(spark, data_dir, "ad_insights"), output_dir(spark, "meta_ads_daily"), as_of)


def run_cross_channel_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily impressions, clicks and spend per platform and ad account across social and search ads."""
    social = read_table(spark, data_dir, "ad_insights").select(
        F.lit("meta").alias("platform"), F.col("account_id").alias("account"), F.col("date_start").alias("date"),
        metric_decimal(F.col("impressions")).alias("impressions"), metric_decimal(F.col("clicks")).alias("clicks"),
        metric_decimal(F.col("spend")).alias("spend"))
    g = read_table(spark, data_dir, "gads_rows")
    search_rows = (F.col("report") == "campaign") | (
        (F.col("report") == "ad_group") & (F.col("campaign.advertising_channel_type") == "SEARCH"))
    search = g.filter(search_rows).select(
        F.lit("google").alias("platform"), F.col("customer.id").cast("string").alias("account"),
        F.col("segments.date").cast("string").alias("date"),
        F.coalesce(F.col("metrics.impressions"), F.lit(0)).cast(EXACT).alias("impressions"),
        F.coalesce(F.col("metrics.clicks"), F.lit(0)).cast(EXACT).alias("clicks"),
        (F.coalesce(F.col("metrics.cost_micros"), F.lit(0)).cast(EXACT) / F.lit(1000000)).cast(EXACT).alias("spend"))
    return (social.unionByName(search).groupBy("platform", "account", "date")
            .agg(F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks"),
                 F.round(F.sum("spend"), 2).cast(MONEY2).alias("spend")))


def run_top_ads_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` ads by total spend per ad account, ties broken by ad id."""
    spend = (read_table(spark, data_dir, "ad_insights").groupBy("account_id", "ad_id")
             .agg(F.sum(metric_decimal(F.col("spend"))).alias("_s")))
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy(F.desc("_s"), "ad_id"))
    return (spend.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("account_id", F.col("rank").cast("int"), "ad_id", F.round("_s", 2).cast(MONEY2).alias("spend")))


def run_filter_window(spark: SparkSession, data_dir: str, start: str = "2025-03-01", end: str = "2025-03-31",
                      keep_bad: bool = False) -> DataFrame:
    """Insights rows whose start day lies in [start, end]; optionally also rows with unparseable days."""
    d = F.try_to_date(F.col("date_start"), "yyyy-MM-dd")
    keep = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if keep_bad:
        keep = keep | d.isNull()
    return read_table(spark, data_dir, "ad_insights").filter(keep).select("row_id", "date_start")


def run_assign_date_windows(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2025-12-31",
                            size: int = 30) -> DataFrame:
    """Consecutive inclusive windows of ``size`` days covering [start, end], with insights rows per window."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    d = F.try_to_date(F.col("date_start"), "yyyy-MM-dd")
    counted = (read_table(spark, data_dir, "ad_insights").select(d.alias("d")).filter(F.col("d").between(s, e))
               .groupBy(F.floor(F.datediff("d", s) / size).cast("int").alias("k")).agg(F.count(F.lit(1)).alias("rows")))
    n_windows = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days // size + 1
    grid = spark.range(n_windows).select(F.col("id").cast("int").alias("k"))
    return (grid.join(counted, "k", "left")
            .select(F.date_add(s, F.col("k") * size).alias("window_start"),
                    F.least(F.date_add(s, F.col("k") * size + size - 1), e).alias("window_end"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def run_missing_partitions(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                           end: str = "2025-12-31") -> DataFrame:
    """Calendar days of the range with no insights rows, per ad account that has rows."""
    ins = read_table(spark, data_dir, "ad_insights")
    accounts = ins.select("account_id").distinct()
    calendar = accounts.select("account_id", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    present = ins.select("account_id", F.try_to_date(F.col("date_start"), "yyyy-MM-dd").alias("day")).filter(F.col("day").isNotNull()).distinct()
    return calendar.join(present, ["account_id", "day"], "left_anti")


#: Actions that get columns of their own in the fixed report; all others stay in the maps.
REPORTED_ACTIONS = ("lead", "link_click", "landing_page_view", "offsite_conversion.fb_pixel_lead", "onsite_conversion.lead_grouped")
CUSTOM = "offsite_conversion.custom."


def _firsts(entries: Column) -> Column:
    """The first entry of each action type."""
    types = F.transform(entries, lambda x: x["action_type"])
    return F.filter(entries, lambda x, i: F.array_position(types, x["action_type"]) == i + 1)


def action_metrics(insights: DataFrame) -> DataFrame:
    """Actions of each ad, day, age and gender: totals, mean cost per action and custom conversions, by action type.

    A row's action counts once, by its first entry; text that is no number counts 0. ``actions`` sums the counts, ``cost_per_action`` is the mean over
    all rows of the group, 0 where a row has no cost. ``conversions`` sums count and value of each row's first custom conversion, by its id. Every
    type is summed on its own before the maps are put together, so an ad with very many rows doesn't gather in one task.
    """
    rows = insights.where("age is not null and gender is not null").withColumn("date", F.col("date_start"))
    custom = F.get(F.filter("actions", lambda x: x["action_type"].startswith(CUSTOM)), 0)
    worth = F.get(F.filter("action_values", lambda x: x["action_type"] == F.col("_custom.action_type")), 0)["value"]

    def entry(what, kind, count, value):
        return F.struct(F.lit(what).alias("what"), kind.alias("type"), metric_decimal(count).alias("count"), metric_decimal(value).alias("value"))

    none = F.lit(None).cast("string")
    found = F.concat(F.array(entry("row", none, F.lit("1"), none)), F.transform(_firsts(F.col("actions")), lambda x: entry("action", x["action_type"], x["value"], none)),
                     F.transform(_firsts(F.col("cost_per_action_type")), lambda x: entry("cost", x["action_type"], none, x["value"])),
                     F.when(F.col("_custom").isNotNull(), F.array(entry("custom", F.replace(F.col("_custom.action_type"), F.lit(CUSTOM), F.lit("")), F.col("_custom.value"), worth)))
                     .otherwise(F.array().cast("array<struct<what:string,type:string,count:decimal(38,10),value:decimal(38,10)>>")))
    sums = rows.withColumn("_custom", custom).select(*ROLLUP_KEYS, F.inline(found)).groupBy(*ROLLUP_KEYS, "what", "type").agg(F.sum("count").alias("count"), F.sum("value").alias("value"))

    def by_type(what, value):
        return F.map_from_entries(F.sort_array(F.collect_list(F.when(F.col("what") == what, F.struct("type", value)))))

    totals = sums.groupBy(*ROLLUP_KEYS).agg(
        F.max(F.when(F.col("what") == "row", F.col("count"))).cast("bigint").alias("rows"), by_type("action", F.col("count").cast("bigint")).alias("actions"),
        by_type("cost", F.col("value").cast("double")).alias("_costs"), by_type("custom", F.struct(F.col("count").cast("bigint").alias("count"), F.col("value").cast("double").alias("value"))).alias("conversions"))
    return totals.withColumn("cost_per_action", F.transform_values("_costs", lambda _, v: v / F.col("rows"))).drop("_costs")


def run_ad_action_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed daily ads report: reported actions with their mean costs in columns of their own, others in maps."""
    found = action_metrics(read_table(spark, data_dir, "ad_insights"))
    columns = {k: "string" for k in ROLLUP_KEYS} | {"rows": "bigint"}
    for action in REPORTED_ACTIONS:
        name = action.replace(".", "_")
        found = found.withColumns({f"actions_{name}": F.try_element_at("actions", F.lit(action)), f"cost_per_action_type_{name}": F.try_element_at("cost_per_action", F.lit(action))})
        columns |= {f"actions_{name}": "bigint", f"cost_per_action_type_{name}": "double"}
    return conform_schema(found, columns | {c: dict(found.dtypes)[c] for c in ("actions", "cost_per_action", "conversions")})


def run_campaign_cost_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, impressions, clicks, leads and cost per lead of each campaign and month."""
    lead = F.get(F.filter("actions", lambda x: x["action_type"] == "lead"), 0)["value"]
    month = F.trunc(F.try_to_date("date_start", "yyyy-MM-dd"), "month").alias("month")
    values = [metric_decimal(c).alias(name) for name, c in (("impressions", F.col("impressions")), ("clicks", F.col("clicks")), ("leads", lead), ("spend", F.col("spend")))]
    rows = read_table(spark, data_dir, "ad_insights").select("account_id", "campaign_name", month, *values)
    sums = rows.groupBy("account_id", "campaign_name", "month").agg(*(F.sum(c).alias(c) for c in ("impressions", "clicks", "leads", "spend")))
    leads = F.floor("leads").cast("bigint")
    return sums.select("account_id", "campaign_name", "month", F.floor("impressions").cast("bigint").alias("impressions"), F.floor("clicks").cast("bigint").alias("clicks"),
                       leads.alias("leads"), F.round("spend", 2).cast(MONEY2).alias("spend"), (F.col("spend").cast("double") / F.nullif(leads, F.lit(0))).alias("cost_per_lead"))
