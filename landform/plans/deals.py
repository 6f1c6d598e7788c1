"""Deal jobs: merged current state, stage and owner enrichment, marts, funnel and revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landform.functions.dates import repair_date, date_rejected, repair_timestamp
from landform.functions.money import MONEY_TYPE, parse_money
from landform.functions.text import (collapse_whitespace, csv_safe, newlines_to_spaces, remove_bullets,
                                     split_label_list, stringify_cell)
from landform.operators import deals as ops
from landform.operators.running import exact_median
from landform.session import output_dir
from landform.sources.writers import stored
from landform.tables import read_table

MERGED_COLUMNS = ["deal_id", "account", "title", "amount", "status", "hs_deal_stage_id", "dealstage",
                  "owner_id", "contact_id", "close_date", "last_batch_no"]


def _deals(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "crm_deals")


def merged_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every deal, merged from its property batches."""
    return ops.merge_property_groups(_deals(spark, data_dir))


def run_merge_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per deal; for each column the value of the highest batch holding it."""
    return merged_deals(spark, data_dir).select(*MERGED_COLUMNS)


def run_resolve_deal_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage of each deal record from three candidate fields, with labels or defaults."""
    d = ops.resolve_stage(_deals(spark, data_dir), read_table(spark, data_dir, "deal_stages"))
    return d.select("record_id", "stage_id", "stage_source", "stage_label", "pipeline_name", "display_order",
                    "is_closed", "probability", "dealstage_filled")


def run_owner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner label per deal record: owner name, else user name, else 'ID {id}'."""
    d = ops.owner_label(_deals(spark, data_dir), read_table(spark, data_dir, "crm_users"))
    return d.select("record_id", "owner_id", "owner")


def run_decode_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom field hash keys to names and option ids to labels, per record entry."""
    return ops.decode_custom_fields(_deals(spark, data_dir), read_table(spark, data_dir, "field_defs"))


def run_repair_swapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel name/id pair swapped back for tenants whose values are reversed."""
    d = ops.repair_swapped_columns(_deals(spark, data_dir))
    return d.select("record_id", "account", "channel", "channel_id", "swapped")


def run_resolve_column_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique custom field column names per tenant."""
    return ops.column_names_for_keys(_deals(spark, data_dir), read_table(spark, data_dir, "field_defs"))


def run_attach_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal records whose contact exists, with the contact's name and account."""
    deals = _deals(spark, data_dir).filter(F.col("contact_id").isNotNull() & (F.col("contact_id") != ""))
    contacts = read_table(spark, data_dir, "crm_contacts").select(
        F.col("contact_id").alias("_cid"), F.col("name").alias("contact_name"), F.col("account").alias("contact_account"))
    return (deals.join(contacts, F.col("contact_id") == F.col("_cid"), "inner")
            .select("record_id", "deal_id", "contact_id", "contact_name", "contact_account"))


def run_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal foreign keys missing from their dimensions: stages, owners and custom field options."""
    deals = _deals(spark, data_dir)
    stages = read_table(spark, data_dir, "deal_stages").select(F.col("stage_id").alias("value"))
    users = read_table(spark, data_dir, "crm_users").select(F.col("user_id").cast("string").alias("value"))
    stage_vals = F.array_distinct(F.filter(F.array(F.trim("hs_deal_stage_id"), F.trim("dealstage")),
                                           lambda v: v.isNotNull() & (v != "")))
    stage = (deals.select("record_id", F.explode(stage_vals).alias("value"))
             .join(stages, "value", "left_anti").groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("stage").alias("kind"), "value", "rows"))
    owner = (deals.filter(F.col("owner_id").isNotNull()).select(F.col("owner_id").cast("string").alias("value"))
             .join(users, "value", "left_anti").groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("owner").alias("kind"), "value", "rows"))
    with_defs = ops.with_field_defs(deals, read_table(spark, data_dir, "field_defs"))

    def missing_ids(e):
        d = F.get(F.filter(F.col("_defs"), lambda x: x["field_key"] == e["key"]), 0)
        ids = F.filter(F.transform(F.split(e["value"], ","), lambda p: F.trim(p)), lambda p: p != "")
        known_ids = F.transform(d["options"], lambda o: o["id"].cast("string"))
        bad = F.filter(ids, lambda i: ~F.array_contains(known_ids, i))
        use = d.isNotNull() & d["field_type"].isin("enum", "set") & e["value"].isNotNull()
        return F.when(use, F.transform(bad, lambda i: F.concat(e["key"], F.lit(":"), i))).otherwise(F.array().cast("array<string>"))

    option_vals = F.array_distinct(F.flatten(F.transform(F.map_entries("custom_fields"), missing_ids)))
    option = (with_defs.select(F.explode(option_vals).alias("value")).groupBy("value")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("option").alias("kind"), "value", "rows"))
    return stage.unionByName(owner).unionByName(option)


DISCOVERY_CANDIDATES = ("hs_deal_stage_id", "dealstage", "hs_pipeline_stage", "pipeline", "channel_id")
KNOWN_ALIASES = ("hs_deal_stage_id", "dealstage")


def run_discover_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which deal column links to the stage dimension: a known alias sharing a value, else the first
    candidate sharing 3+ distinct values or over 20% of its distinct values."""
    deals = _deals(spark, data_dir)
    stage_ids = read_table(spark, data_dir, "deal_stages").select(F.trim("stage_id").alias("value"), F.lit(True).alias("_in")).distinct()
    pairs = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(c).alias("column_name"), F.trim(F.col(c)).alias("value"))
                      for i, c in enumerate(DISCOVERY_CANDIDATES)])
    values = (deals.select(F.inline(pairs)).filter(F.col("value").isNotNull() & (F.col("value") != ""))
              .distinct())
    stats = (values.join(stage_ids, "value", "left").groupBy("ord", "column_name")
             .agg(F.count_if(F.col("_in").isNotNull()).alias("shared"), F.count(F.lit(1)).alias("distinct_values")))
    all_cols = spark.createDataFrame([(i, c) for i, c in enumerate(DISCOVERY_CANDIDATES)], "ord int, column_name string")
    stats = all_cols.join(stats, ["ord", "column_name"], "left").fillna(0, ["shared", "distinct_values"])
    alias_ok = F.col("column_name").isin(list(KNOWN_ALIASES)) & (F.col("shared") >= 1)
    general_ok = (F.col("shared") >= 3) | (F.col("shared") > 0.2 * F.col("distinct_values"))
    # the candidate list is a fixed handful of columns, so one ordered window over it is tiny
    whole = Window.partitionBy(F.lit(1))
    first_alias = F.min(F.when(alias_ok, F.col("ord"))).over(whole)
    first_general = F.min(F.when(general_ok, F.col("ord"))).over(whole)
    chosen = F.coalesce(F.col("ord") == F.coalesce(first_alias, first_general), F.lit(False))
    return stats.select("column_name", F.col("shared").cast("bigint"), F.col("distinct_values").cast("bigint"),
                        chosen.alias("chosen"))


def run_parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal amount text to DECIMAL(38,9)."""
    return _deals(spark, data_dir).select("record_id", parse_money(F.col("amount")).alias("amount"))


def run_repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close date text to a date; impossible or unknown text is flagged as rejected."""
    c = F.col("close_date")
    return _deals(spark, data_dir).select("record_id", repair_date(c).alias("close_date"), date_rejected(c).alias("rejected"))


def run_repair_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update timestamp text to UTC wall-clock timestamps."""
    return _deals(spark, data_dir).select("record_id", repair_timestamp(F.col("updated_at")).alias("updated_at"))


def run_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal titles cleaned in four modes."""
    t = F.col("title")
    return _deals(spark, data_dir).select("record_id", newlines_to_spaces(t).alias("newlines"),
                                          collapse_whitespace(t).alias("collapsed"), remove_bullets(t).alias("no_bullets"),
                                          csv_safe(t).alias("csv_safe"))


def run_explode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracketed label lists to one trimmed label per row."""
    return (_deals(spark, data_dir).select("record_id", F.posexplode(split_label_list(F.col("labels"))).alias("_p", "label"))
            .select("record_id", (F.col("_p") + 1).cast("int").alias("piece_seq"), "label"))


def run_stringify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy text form of the label cells."""
    return _deals(spark, data_dir).select("record_id", stringify_cell(F.col("labels")).alias("labels"))


def _stage_of_merged(spark, data_dir):
    merged = merged_deals(spark, data_dir)
    return ops.with_stage_id(merged)


def run_deals_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per deal with stage, pipeline, owner, amount, repaired channel pair and decoded custom fields."""
    d = _stage_of_merged(spark, data_dir)
    stages = read_table(spark, data_dir, "deal_stages").select(
        F.col("stage_id").alias("_sid"), F.col("label").alias("stage_label"), "pipeline_name")
    d = d.join(stages, F.col("stage_id") == F.col("_sid"), "left").drop("_sid")
    d = ops.owner_label(d, read_table(spark, data_dir, "crm_users"), out="owner_name")
    d = ops.repair_swapped_columns(d)
    d = ops.with_field_defs(d, read_table(spark, data_dir, "field_defs"))
    entries = ops.decoded_entries(F.coalesce("custom_fields", F.create_map().cast("map<string,string>")), F.col("_defs"))
    named = F.transform(entries, lambda e: F.struct(F.when(e["known"], F.trim(e["field_name"])).otherwise(e["field_key"]).alias("k"), e["value"].alias("v")))
    d = d.withColumn("_c", named)
    # Fields of a tenant can share a name: the last entry of the stored map stays.
    last = F.filter("_c", lambda x, i: ~F.exists(F.slice("_c", i + 2, F.size("_c")), lambda y: y["k"] == x["k"]))
    custom = F.map_from_entries(last)
    return d.select("deal_id", "account", "title", parse_money(F.col("amount")).alias("amount"), "status", "stage_id",
                    "stage_label", "pipeline_name", "owner_name", "contact_id", "channel", "channel_id",
                    custom.alias("custom"))


def run_wide_deals_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deal with cleaned title, first contact name and email, and five numbered product columns."""
    d = merged_deals(spark, data_dir)
    contacts = read_table(spark, data_dir, "crm_contacts").select(
        F.col("contact_id").alias("_cid"), F.col("name").alias("contact_name"),
        F.trim(F.try_element_at("emails", F.lit(1))["email"]).alias("contact_email"))
    d = d.join(contacts, F.col("contact_id") == F.col("_cid"), "left")
    cols = ["deal_id", "account", newlines_to_spaces(F.col("title")).alias("title"), "status", "contact_id",
            "contact_name", "contact_email", F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("product_count")]
    for k in range(1, 6):
        item = F.try_element_at("products", F.lit(k))
        cols += [item["name"].alias(f"product_name_{k}"), item["quantity"].alias(f"product_quantity_{k}")]
    return d.select(*cols)


def run_deal_funnel_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deals per tenant, pipeline and stage with counts and parsed amount totals."""
    d = _stage_of_merged(spark, data_dir)
    stages = read_table(spark, data_dir, "deal_stages").select(
        F.col("stage_id").alias("_sid"), F.col("label").alias("_label"), F.col("pipeline_name").alias("_pipe"),
        F.col("display_order").alias("_ord"))
    d = d.join(stages, F.col("stage_id") == F.col("_sid"), "left")
    hit = F.col("_sid").isNotNull()
    return (d.groupBy("account",
                      F.when(hit, F.col("_pipe")).otherwise(F.lit("Unknown")).alias("pipeline_name"),
                      F.when(hit, F.col("_label")).otherwise(F.lit("Unknown")).alias("stage_label"),
                      F.when(hit, F.col("_ord")).cast("int").alias("display_order"))
            .agg(F.count(F.lit(1)).alias("deals"),
                 F.sum(parse_money(F.col("amount"))).cast(MONEY_TYPE).alias("amount_total"),
                 F.count_if(F.lower(F.trim("status")) == "won").alias("won")))


def run_won_revenue_by_owner_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly won revenue per owner label, from merged deals with repaired close dates."""
    d = merged_deals(spark, data_dir).filter(F.lower(F.trim("status")) == "won")
    d = d.withColumn("month", F.trunc(repair_date(F.col("close_date")), "month")).filter(F.col("month").isNotNull())
    d = ops.owner_label(d, read_table(spark, data_dir, "crm_users"))
    d = d.withColumn("owner", F.coalesce("owner", F.lit("No Owner")))
    return (d.groupBy("account", "owner", "month")
            .agg(F.count(F.lit(1)).alias("deals"),
                 F.coalesce(F.sum(parse_money(F.col("amount"))), F.lit(0)).cast(MONEY_TYPE).alias("revenue")))


def run_stage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage data-quality summary: coverage of stage ids and labels, top labels, warning under 80%."""
    d = ops.with_stage_id(_deals(spark, data_dir))
    stages = read_table(spark, data_dir, "deal_stages").select(F.col("stage_id").alias("_sid"), F.col("label").alias("_label"))
    d = d.join(stages, F.col("stage_id") == F.col("_sid"), "left")
    real = F.when(F.col("_label").isNotNull() & (F.trim("_label") != ""), F.col("_label"))
    per_stage = d.groupBy("stage_id", real.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    per_label = per_stage.groupBy("label").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("stage_id").isNotNull(), F.col("n"))).alias("with_stage"),
        F.count("stage_id").alias("stages"))
    top = F.slice(F.array_sort(F.collect_list(F.when(F.col("label").isNotNull(), F.struct((-F.col("n")).alias("neg"), "label")))), 1, 5)
    out = per_label.agg(
        F.sum("n").cast("bigint").alias("total"), F.coalesce(F.sum("with_stage"), F.lit(0)).cast("bigint").alias("with_stage"),
        F.coalesce(F.sum(F.when(F.col("label").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("with_label"),
        F.sum("stages").cast("bigint").alias("distinct_stages"),
        F.array_join(F.transform(top, lambda x: x["label"]), ", ").alias("top_labels"))
    return out.withColumn("warning", F.col("with_label") < 0.8 * F.col("total"))


def run_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact median, min, max and sum of the parsed deal amounts."""
    v = _deals(spark, data_dir).select(parse_money(F.col("amount")).alias("v")).filter(F.col("v").isNotNull())
    x = F.col("v").cast("double")
    rest = v.agg(F.count("v").alias("count"), F.avg(x).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max"), F.sum("v").cast(MONEY_TYPE).alias("sum"))
    return rest.join(exact_median(v, "v"), F.lit(True)).select("count", "mean", "median", "min", "max", "sum")


def run_approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, min and max with approximate quartiles (rank error 1e-4 of the count)."""
    v = _deals(spark, data_dir).select(parse_money(F.col("amount")).cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.9], 10000)
    return v.agg(F.count("v").alias("count"), F.min("v").alias("min"), F.max("v").alias("max"), q.alias("q")).select(
        "count", "min", "max", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


PROFILE_COLUMNS = ("deal_id", "account", "contact_id", "owner_id", "hs_deal_stage_id", "dealstage", "title", "amount")


def run_approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fill counts and approximate distinct counts (2% standard error) per deal column."""
    d = _deals(spark, data_dir)
    aggs = []
    for c in PROFILE_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__filled"), F.approx_count_distinct(c, 0.02).alias(f"{c}__distinct")]
    row = d.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__filled").cast("bigint").alias("filled"),
                                 F.col(f"{c}__distinct").cast("bigint").alias("approx_distinct")) for c in PROFILE_COLUMNS])
    return row.select(F.inline(stacked))


ROWS_PER_FILE = 1_000_000


def split_by_tenant(df: DataFrame, path: str, tenant_col: str = "account", rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write rows as one folder per tenant, replacing only the tenants present; rows per tenant read back.

    Rows are counted first: a tenant is dealt over as many tasks, and gets as many files, as its rows need.
    """
    spark = df.sparkSession
    counts = stored(df.groupBy(F.col(tenant_col).alias("_tenant")).agg(F.count("*").alias("_rows")), "tenant-rows")
    parts = F.ceil(F.col("_rows") / rows_per_file)
    tasks = counts.agg(F.sum(parts)).first()[0] or 1
    dealt = df.join(counts, F.col(tenant_col).eqNullSafe(F.col("_tenant"))).withColumn("_part", F.pmod(F.xxhash64(*(c for c, t in df.dtypes if "map" not in t)), parts))
    spread = dealt.repartition(int(tasks), tenant_col, "_part").drop("_tenant", "_rows", "_part")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(tenant_col).parquet(path)
    written = spark.read.schema(df.schema).parquet(path).join(counts.select(F.col("_tenant").alias(tenant_col)), tenant_col)
    return written.groupBy(tenant_col).agg(F.count("*").alias("rows"))


def run_tenant_split_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal records written as one dataset per tenant, with rows per tenant."""
    return split_by_tenant(_deals(spark, data_dir), output_dir(spark, "deals_by_tenant"))


# Fixed vendor code maps: deal status codes to Portuguese labels, and numeric status codes to names.
STATUS_LABELS = {"open": "aberto", "won": "ganho", "lost": "perdido", "deleted": "excluido"}
STATUS_NAMES = {"1": "Em andamento", "2": "Ganha", "3": "Perdida", "4": "Cancelada", "5": "Prorrogada"}


def decode_codes(c, mapping: dict, fallback_prefix: str | None = None):
    """Code to label through a fixed map; unknown codes stay as they are or become '<prefix>{code}'."""
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    fallback = c if fallback_prefix is None else F.concat(F.lit(fallback_prefix), c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(F.try_element_at(table, c), fallback))


def run_decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal status codes replaced by labels from fixed code maps."""
    s = F.col("status")
    return _deals(spark, data_dir).select("record_id", "status", decode_codes(s, STATUS_LABELS).alias("status_label"),
                                          decode_codes(F.trim(s), STATUS_NAMES, "Status ").alias("status_text"))


def select_properties(df: DataFrame, requested, essential=(), exclude=(), rename=None, base=()) -> DataFrame:
    """Keep requested and essential columns that exist, drop names matching an exclusion pattern,
    rename, and order base columns first with the rest sorted."""
    import re
    wanted = [c for c in dict.fromkeys([*essential, *requested]) if c in df.columns]
    kept = [c for c in wanted if c in essential or not any(re.search(p, c) for p in exclude)]
    rename = rename or {}
    names = {c: rename.get(c, c) for c in kept}
    first = [c for c in kept if names[c] in base or c in base]
    rest = sorted((c for c in kept if c not in first), key=lambda c: names[c])
    first.sort(key=lambda c: list(base).index(names[c]) if names[c] in base else list(base).index(c))
    return df.select(*[F.col(c).alias(names[c]) for c in [*first, *rest]])


DEAL_PROPERTIES = ("title", "amount", "currency", "status", "dealstage", "hs_deal_stage_id", "hs_pipeline_stage",
                   "pipeline", "owner_id", "contact_id", "close_date", "lost_reason", "hs_analytics_source")
DEAL_ESSENTIALS = ("record_id", "deal_id", "account", "updated_at")


def run_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal properties: requested and essential ones that exist, without internal stage fields, renamed."""
    return select_properties(_deals(spark, data_dir), DEAL_PROPERTIES, DEAL_ESSENTIALS, exclude=(r"^hs_",),
                             rename={"dealstage": "stage", "owner_id": "owner"}, base=("record_id", "deal_id", "account"))


def stage_history(records: DataFrame) -> DataFrame:
    """Stays of deals in stages from their resolved records: neighbouring records with one stage are one stay.

    A stay begins with its first record's ``updated_at`` and ends when the next one begins. Records without a stage don't count.
    """
    order = Window.partitionBy("deal_id").orderBy("batch_no", "record_id")
    begins = records.where("stage_id is not null").withColumn("_before", F.lag("stage_id").over(order)).where("_before is null or _before != stage_id")
    entered = repair_timestamp(F.col("updated_at"))
    stays = begins.withColumn("entered_at", entered).withColumns({"stay_no": F.row_number().over(order), "left_at": F.lead("entered_at").over(order)})
    return stays.select("deal_id", "stay_no", "account", "stage_id", "stage_label", "entered_at", "left_at", F.datediff("left_at", "entered_at").alias("days"))


def run_deal_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each deal entered and left its stages."""
    return stage_history(ops.resolve_stage(_deals(spark, data_dir), read_table(spark, data_dir, "deal_stages")))
