"""End-to-end loads of landed pages: typed raw and gold tables with an audit, relational splits, merged batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landform.operators import flatten as fl
from landform.operators import tables as tb
from landform.operators.batches import merge_batches
from landform.operators.relational import split_relational
from landform.session import output_dir
from landform.sources import pages as pg
from landform.sources.writers import replace_table, stored
from landform.tables import read_table

GROUP = ("account", "source", "entity")


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "_-" else "_" for ch in name)


def all_records(pages: DataFrame) -> DataFrame:
    """Records of accepted pages, id-keyed envelopes included (their key is added as ``id``)."""
    columns = (*GROUP, "page_id", "position", "record")
    keyed = pg.keyed_records(pages).select("*", F.lit(None).cast("int").alias("position"))
    with_id = F.regexp_replace("record", r"^\s*\{\s*(\}?)", F.concat(F.lit('{"id":"'), F.col("id"), F.lit('"'), F.when(F.col("record").rlike(r"^\s*\{\s*\}"), "").otherwise(","), F.lit("$1")))
    return pg.page_records(pages).select(*columns).unionByName(keyed.withColumn("record", with_id).select(*columns))


def load_pages(pages: DataFrame, root: str) -> DataFrame:
    """The whole landing job: quarantine, flatten, infer, write raw and gold tables, audit.

    Raw and gold tables are one dataset per (source, entity), partitioned by account, each replaced through a staging folder. The gold copy leaves
    out columns that hold only nulls or blanks. Returns the audit rows (also written under ``root``): one for each tenant, source and entity.
    """
    spark = pages.sparkSession
    replace_table(pg.rejected_pages(pages), f"{root}/quarantine")
    records = stored(fl.with_leaves(all_records(pages), opaque_keys=fl.HASH_KEYS).drop("record"), "landed-leaves")
    table = ("source", "entity")
    cells = records.select(*table, F.inline("leaves"))
    types = tb.schemas(tb.column_types(cells, table), table)
    empty = tb.schemas(cells.select(*table, "name", F.lit("string").alias("type")).distinct(), table)
    widths = []
    for (source, entity), names in empty.items():
        filled = types.get((source, entity), {})
        part = records.where((F.col("source") == source) & (F.col("entity") == entity))
        # Empty columns come last, so that the gold copy is the raw table's beginning.
        whole = tb.typed_table(part, list(GROUP), list(GROUP), filled | {n: t for n, t in names.items() if n not in filled}, source in fl.PASCAL_CASE_SOURCES)
        name = _safe(f"{source}_{entity}")
        raw = replace_table(whole, f"{root}/raw/{name}", partition_by=["account"])
        gold = spark.read.schema(whole.schema).parquet(raw).select(whole.columns[:len(GROUP) + len(filled)])
        replace_table(gold, f"{root}/gold/{name}_gold", partition_by=["account"])
        widths.append((source, entity, len(filled)))
    counts = pages.groupBy(*GROUP).agg(F.count("*").alias("pages_read"))
    rejected = spark.read.parquet(f"{root}/quarantine").groupBy(*GROUP).agg(F.count("*").alias("pages_rejected"))
    found = records.groupBy(*GROUP).agg(F.count("*").alias("records"))
    audit = (counts.join(rejected, list(GROUP), "left").join(found, list(GROUP), "left").fillna(0, ["pages_rejected", "records"])
             .join(spark.createDataFrame(widths, "source string, entity string, columns int"), list(table), "left"))
    status = F.when(F.col("records") > 0, "success").when(F.col("pages_rejected") == 0, "empty").otherwise("failed")
    columns = F.when(F.col("records") > 0, F.col("columns")).otherwise(0)
    replace_table(audit.select(*GROUP, "pages_read", "pages_rejected", "records", columns.alias("columns"), status.alias("status")), f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")


def run_api_pages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages of every tenant, source and entity to typed raw and gold tables, with a load audit."""
    return load_pages(read_table(spark, data_dir, "landed_pages"), output_dir(spark, "landing"))


def normalize_records(records: DataFrame, keys: tuple[str, ...] = fl.RECORD_KEYS, pascal_case: bool = False) -> DataFrame:
    """JSON records of one endpoint as one flat table: clean names, typed columns, none of them empty."""
    records = stored(fl.with_leaves(records, opaque_keys=fl.HASH_KEYS).select(*keys, "leaves"), "record-leaves")
    types = tb.schemas(tb.column_types(records.select(F.inline("leaves")), ()), ())
    return tb.typed_table(records, list(keys), list(keys), types.get((), {}), pascal_case)


def run_normalize_records(spark: SparkSession, data_dir: str, source: str = "imobrix") -> DataFrame:
    """One source's records as one flat table."""
    records = pg.page_records(read_table(spark, data_dir, "landed_pages").filter(F.col("source") == source))
    return normalize_records(records, pascal_case=source in fl.PASCAL_CASE_SOURCES)


def write_family(records: DataFrame, root: str) -> DataFrame:
    """Split records by tenant, source and entity into parent and child tables, and write each as a typed table of its own.

    A table lies under ``root`` by source and name, partitioned by account, with ``id``, ``{parent}_id`` and the record's ``page_id`` and
    ``position``. Returns the rows of each table and tenant.
    """
    keep = ("account", "source", "page_id", "position")
    rows = stored(split_relational(records, keep=keep), "table-family")
    table = ("source", "table_name")
    types = tb.schemas(tb.column_types(rows.select(*table, F.inline("leaves")), table), table)
    for source, name, parents in rows.groupBy(*table).agg(F.sort_array(F.collect_set("parent_table"))).collect():
        part = rows.where((F.col("source") == source) & (F.col("table_name") == name))
        # Two parents can give their tables one name: a's list b_c and a_b's list c.
        links = [F.when(F.col("parent_table") == p, F.col("parent_id")).alias(f"{p}_id") for p in parents]
        taken = [*keep, "id", *(f"{p}_id" for p in parents)]
        typed = tb.typed_table(part, [*keep, "id", *links], taken, types.get((source, name), {}), source in fl.PASCAL_CASE_SOURCES)
        replace_table(typed, f"{root}/{_safe(source)}/{_safe(name)}", partition_by=["account"])
    return rows.groupBy("account", "source", "table_name").agg(F.first("parent_table", ignorenulls=True).alias("parent_table"), F.count("*").alias("rows"))


def run_relational_split_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records as parent and child tables, one for each list of objects, with their row counts."""
    return write_family(pg.page_records(read_table(spark, data_dir, "landed_pages")), f"{output_dir(spark, 'relational')}/tables")


def run_union_drifting_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pages of each tenant, source and entity into one table with one type for each column, and write all of them.

    The tables are stored cell by cell, partitioned by source and entity, so that one write serves any number of tenants and
    columns; ``wide_batches`` gives one of them with its typed columns.
    """
    cells = fl.flatten_long(pg.page_records(read_table(spark, data_dir, "landed_pages")), keys=(*fl.RECORD_KEYS, *GROUP), with_kind=True)
    merged = merge_batches(stored(cells, "batch-cells"), GROUP)
    path = replace_table(merged, f"{output_dir(spark, 'batches')}/merged", partition_by=["source", "entity"])
    columns = (*fl.RECORD_KEYS, *GROUP, "column_name", "column_type", "long_value", "double_value", "text_value")
    return spark.read.schema(merged.schema).parquet(path).select(*columns)
