"""Deal record operators: batch merge, stage resolution, owner labels, custom field decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landform.functions.text import normalize_name

STAGE_FIELDS = ("hs_deal_stage_id", "dealstage", "hs_pipeline_stage")
MERGE_KEY, MERGE_ORDER = "deal_id", "batch_no"


def _nullify_empty(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype.startswith(("array", "map")):
        return F.when(F.size(c) > 0, c)
    return c


def merge_property_groups(batches: DataFrame, key: str = MERGE_KEY, order: str = MERGE_ORDER,
                          tie_break: str = "record_id", columns=None) -> DataFrame:
    """Merge partial property batches into one row per key.

    Each column takes its value from the batch with the highest ``order`` where it is non-null
    (empty lists and maps count as null); arrival order does not matter. One shuffle on the
    key, with map-side partial aggregation of every ``max_by``.
    """
    columns = [c for c in (columns or batches.columns) if c not in (key, order, tie_break)]
    rank = F.struct(F.col(order), F.col(tie_break))
    aggs = []
    for name in columns:
        value = _nullify_empty(batches, name)
        aggs.append(F.max_by(value, F.when(value.isNotNull(), rank)).alias(name))
    return batches.groupBy(key).agg(*aggs, F.max(order).cast("int").alias(f"last_{order}"))


def first_nonblank(*cols: str) -> tuple[Column, Column]:
    """(trimmed value, field name) of the first column that is non-blank after trimming."""
    value, source = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in reversed(cols):
        t = F.trim(F.col(name))
        ok = t.isNotNull() & (t != "")
        value = F.when(ok, t).otherwise(value)
        source = F.when(ok, F.lit(name)).otherwise(source)
    return value, source


def with_stage_id(deals: DataFrame) -> DataFrame:
    stage_id, stage_source = first_nonblank(*STAGE_FIELDS)
    return deals.withColumn("stage_id", stage_id).withColumn("stage_source", stage_source)


def stage_dimension(stages: DataFrame) -> DataFrame:
    return stages.select(F.col("stage_id").alias("_sid"), F.col("label").alias("_label"),
                         F.col("pipeline_name").alias("_pipeline"), F.col("display_order").alias("_order"),
                         F.col("is_closed").alias("_closed"), F.col("probability").alias("_prob"))


def resolve_stage(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Stage of each record from three candidate fields, with labels or fixed defaults on a miss.

    ``dealstage_filled`` keeps a filled ``dealstage``; a blank one takes the stage's label, else its id, else 'No Stage'.
    """
    d = with_stage_id(deals).join(stage_dimension(stages), F.col("stage_id") == F.col("_sid"), "left")
    hit = F.col("_sid").isNotNull()
    blank_ds = F.col("dealstage").isNull() | (F.trim("dealstage") == "")
    return d.select(
        "*",
        F.when(hit, F.col("_label")).otherwise(F.lit("Unknown Stage")).alias("stage_label"),
        F.when(hit, F.col("_pipeline")).otherwise(F.lit("Unknown Pipeline")).alias("pipeline_name"),
        F.when(hit, F.col("_order")).otherwise(F.lit(0)).cast("int").alias("display_order"),
        F.when(hit, F.col("_closed")).otherwise(F.lit(False)).alias("is_closed"),
        F.when(hit, F.col("_prob")).otherwise(F.lit(0.0)).cast("double").alias("probability"),
        F.when(~blank_ds, F.col("dealstage")).when(hit, F.col("_label")).otherwise(F.coalesce("stage_id", F.lit("No Stage"))).alias("dealstage_filled"),
    ).withColumn("stage_source", F.coalesce("stage_source", F.lit("No Source"))).drop("_sid", "_label", "_pipeline", "_order", "_closed", "_prob")


def _nonblank(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def owner_label(deals: DataFrame, users: DataFrame, owner_col: str = "owner_id", out: str = "owner") -> DataFrame:
    """Owner name, else user name, else 'ID {id}'; null when the owner id is null."""
    u = users.select(F.col("user_id").alias("_uid"), F.col("owner_name").alias("_oname"), F.col("user_name").alias("_uname"))
    d = deals.join(u, F.col(owner_col) == F.col("_uid"), "left")
    label = (F.when(F.col(owner_col).isNull(), F.lit(None).cast("string"))
             .when(_nonblank(F.col("_oname")), F.col("_oname"))
             .when(_nonblank(F.col("_uname")), F.col("_uname"))
             .otherwise(F.concat(F.lit("ID "), F.col(owner_col).cast("string"))))
    return d.withColumn(out, label).drop("_uid", "_oname", "_uname")


def field_defs_by_account(field_defs: DataFrame) -> DataFrame:
    """One row per account with its custom field definitions (a small, per-tenant dimension)."""
    return field_defs.groupBy(F.col("account").alias("_fd_account")).agg(
        F.collect_list(F.struct("field_key", "name", "field_type", "options")).alias("_defs"))


def _decode(value: Column, definition: Column) -> Column:
    options = definition["options"]

    def label_of(option_id: Column) -> Column:
        hit = F.filter(options, lambda o: o["id"].cast("string") == option_id)
        return F.coalesce(F.get(hit, 0)["label"], option_id)

    kind = definition["field_type"]
    as_set = F.array_join(F.transform(F.split(value, ","), lambda p: label_of(F.trim(p))), ",")
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(kind == "enum", label_of(value))
            .when(kind == "set", as_set)
            .otherwise(value))


def decoded_entries(custom: Column, defs: Column) -> Column:
    """``array<struct<field_key, field_name, value>>`` decoding a custom field map with its tenant's definitions."""
    def entry(e):
        d = F.get(F.filter(defs, lambda x: x["field_key"] == e["key"]), 0)
        return F.struct(e["key"].alias("field_key"), F.coalesce(d["name"], e["key"]).alias("field_name"),
                        F.when(d.isNull(), e["value"]).otherwise(_decode(e["value"], d)).alias("value"),
                        d.isNotNull().alias("known"))
    return F.transform(F.map_entries(custom), entry)


def with_field_defs(deals: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Attach each record's tenant definitions (broadcast-size dimension, joined on account)."""
    return (deals.join(field_defs_by_account(field_defs), F.col("account") == F.col("_fd_account"), "left")
            .drop("_fd_account").withColumn("_defs", F.coalesce("_defs", F.array().cast(
                "array<struct<field_key:string,name:string,field_type:string,options:array<struct<id:bigint,label:string>>>>"))))


def decode_custom_fields(deals: DataFrame, field_defs: DataFrame) -> DataFrame:
    """One row per (record_id, field_key) with the field name and decoded option labels."""
    d = with_field_defs(deals, field_defs)
    return (d.select("record_id", F.explode(decoded_entries(F.col("custom_fields"), F.col("_defs"))).alias("e"))
            .select("record_id", "e.field_key", "e.field_name", "e.value"))


def swapped_accounts(deals: DataFrame, name_col: str = "channel", id_col: str = "channel_id") -> DataFrame:
    """Accounts whose name/id columns look reversed: over half the names all digits and over
    half the ids present and not all digits (nulls count in both denominators)."""
    digits = r"^[0-9]+$"
    return deals.groupBy("account").agg(
        ((F.count_if(F.col(name_col).rlike(digits)) * 2 > F.count(F.lit(1))) &
         (F.count_if(F.col(id_col).isNotNull() & ~F.col(id_col).rlike(digits)) * 2 > F.count(F.lit(1)))).alias("swapped"))


def repair_swapped_columns(deals: DataFrame, name_col: str = "channel", id_col: str = "channel_id") -> DataFrame:
    """Swap a name/id column pair back for tenants whose values show them reversed."""
    flags = swapped_accounts(deals, name_col, id_col).withColumnRenamed("account", "_acct")
    d = deals.join(flags, F.col("account") == F.col("_acct"), "left").drop("_acct")
    s = F.coalesce(F.col("swapped"), F.lit(False))
    return (d.withColumn("swapped", s)
            .withColumn("_n", F.when(s, F.col(id_col)).otherwise(F.col(name_col)))
            .withColumn(id_col, F.when(s, F.col(name_col)).otherwise(F.col(id_col)))
            .withColumn(name_col, F.col("_n")).drop("_n"))


def column_names_for_keys(deals: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Unique custom field column names per tenant: known keys by normalised field name,
    collisions suffixed '_alt_<key6>', unknown 40-hex keys named 'campo_<key6>'."""
    keys = deals.select("account", F.explode(F.map_keys("custom_fields")).alias("field_key")).distinct()
    defs = field_defs.select(F.col("account").alias("_a"), F.col("field_key").alias("_k"), "name")
    k = keys.join(defs, (F.col("account") == F.col("_a")) & (F.col("field_key") == F.col("_k")), "left")
    known = F.col("_k").isNotNull()
    base = F.when(known, normalize_name(F.col("name")))
    k = k.withColumn("_base", base)
    rank = F.row_number().over(Window.partitionBy("account", "_base").orderBy("field_key"))
    short = F.substring("field_key", 1, 6)
    name = (F.when(known & (rank == 1), F.col("_base"))
            .when(known, F.concat(F.col("_base"), F.lit("_alt_"), short))
            .when(F.col("field_key").rlike("^[0-9a-f]{40}$"), F.concat(F.lit("campo_"), short))
            .otherwise(F.col("field_key")))
    return k.select("account", "field_key", name.alias("column_name"))
