"""Jobs over landed API pages: records, flatten variants, names, nested extracts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landform.functions import json_tree
from landform.functions.dates import epoch_to_timestamp
from landform.functions.values import as_long, scalar_key
from landform.operators import flatten as fl
from landform.session import output_dir
from landform.sources import pages as pg
from landform.sources.writers import replace_table
from landform.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_pages")


def _records(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    pages = _pages(spark, data_dir)
    if source:
        pages = pages.filter(F.col("source") == source)
    return pg.page_records(pages)


def run_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages to one row per record, whatever the envelope (id-keyed sources excluded); rejected pages are stored with their reason."""
    replace_table(pg.rejected_pages(_pages(spark, data_dir)), f"{output_dir(spark, 'pages')}/quarantine")
    return _records(spark, data_dir).select("page_id", "position", "account", "source", "entity", "fetched_at", "record")


def run_read_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-keyed response objects to rows; only all-digit keys count."""
    return pg.keyed_records(_pages(spark, data_dir)).select("page_id", "account", "id", "record")


def run_flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf columns named by path, list items numbered from 1, in long form."""
    return fl.flatten_long(_records(spark, data_dir))


def run_flatten_zero_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten with list positions numbered from 0."""
    return fl.flatten_long(_records(spark, data_dir), index_base=0)


def run_flatten_index_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten with list positions after the child field name (phones_number_1)."""
    return fl.flatten_long(_records(spark, data_dir), index_suffix=True)


def run_flatten_keep_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten objects only; lists stay whole as JSON text."""
    return fl.flatten_long(_records(spark, data_dir), expand_arrays=False)


def run_normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source field name at any depth with its snake-case column name, per source."""
    return fl.normalized_names(_records(spark, data_dir))


def run_drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each flattened (source, entity) table that survive dropping empty columns."""
    return fl.surviving_columns(_records(spark, data_dir))


def run_expand_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-level key of a JSON-object body as 'body_<key>'; other bodies give one null row."""
    entries = json_tree.members(F.col("body"))
    none = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"), F.lit(None).cast("string").alias("kind")))
    return (_pages(spark, data_dir).select("page_id", F.inline(F.coalesce(entries, none)))
            .select("page_id", F.concat(F.lit("body_"), F.col("key")).alias("column_name"), "value"))


def run_coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel flag of scheduling records to 1/0: only true-like text, JSON true or number 1 give 1."""
    recs = _records(spark, data_dir, "agendix")
    flag = F.get(F.filter(json_tree.members(F.col("record")), lambda x: x["key"] == "Cancelado"), 0)
    true_like = F.when(flag["kind"] == "string", flag["value"].isin("True", "true", "1")).otherwise((flag["value"] == "true") | (flag["value"].try_cast("double") == 1))
    return recs.select("page_id", "position", F.when(true_like, 1).otherwise(0).cast("int").alias("cancelado"))


def run_convert_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task epoch fields to UTC timestamps: 13+ digits are milliseconds, 0 is null."""
    recs = _records(spark, data_dir, "tarefon")
    return recs.select("page_id", "position", epoch_to_timestamp(pg.field("due_date")).alias("due_date"),
                       epoch_to_timestamp(pg.field("date_created")).alias("date_created"))


ORDER_ITEMS = "array<struct<IdItem:string,Produto:string,Quantidade:string,Opcoes:array<struct<Nome:string,Valor:string>>>>"


def run_split_declared_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items and their options as a three-level child table with sequential keys."""
    recs = _records(spark, data_dir, "pedidox")
    items = F.from_json(pg.field("Itens"), ORDER_ITEMS)
    return (recs.select("page_id", "position", as_long(pg.field("IdPedido")).alias("order_id"),
                        F.posexplode(items).alias("_i", "item"))
            .select("*", F.posexplode("item.Opcoes").alias("_o", "opt"))
            .select("page_id", "position", "order_id", (F.col("_i") + 1).cast("int").alias("item_seq"),
                    as_long(F.col("item.IdItem")).alias("item_id"), F.col("item.Produto").alias("product"),
                    (F.col("_o") + 1).cast("int").alias("option_seq"), F.col("opt.Nome").alias("option_name"),
                    F.col("opt.Valor").alias("option_value")))


ASSIGNEES = "array<struct<id:string,username:string>>"


def run_explode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per task and assignee; tasks without assignees are kept once with nulls."""
    recs = _records(spark, data_dir, "tarefon")
    people = F.from_json(pg.field("assignees"), ASSIGNEES)
    return (recs.select("page_id", "position", pg.field("id").alias("task_id"), pg.field("name").alias("task_name"),
                        F.posexplode_outer(people).alias("_a", "a"))
            .select("page_id", "position", "task_id", "task_name", (F.col("_a") + 1).cast("int").alias("assignee_seq"),
                    as_long(F.col("a.id")).alias("assignee_id"), F.col("a.username").alias("assignee_username")))


def run_first_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of each order's first item, and the customer object reduced to its name."""
    recs = _records(spark, data_dir, "pedidox")
    first = F.try_element_at(F.from_json(pg.field("Itens"), ORDER_ITEMS), F.lit(1))
    return recs.select(
        "page_id", "position", as_long(pg.field("IdPedido")).alias("order_id"),
        F.get_json_object("record", "$.Cliente.NomeFantasia").alias("customer_name"),
        first["Produto"].alias("item_first_product"), as_long(first["Quantidade"]).alias("item_first_quantity"),
        F.when(first.isNotNull(), F.coalesce(F.size(first["Opcoes"]), F.lit(0))).cast("int").alias("item_first_option_count"))


SPLITS = "array<struct<fixedValue:string>>"


def run_sum_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of split fixed values per payment; null or non-numeric entries count as 0."""
    recs = _records(spark, data_dir, "cobrabem")
    splits = F.coalesce(F.from_json(pg.field("split"), SPLITS), F.array().cast(SPLITS))
    zero = F.lit(0).cast("decimal(38,9)")
    total = F.aggregate(splits, zero, lambda acc, s: (acc + F.coalesce(s["fixedValue"].try_cast("decimal(38,9)"), zero)).cast("decimal(38,9)"))
    return recs.select("page_id", "position", pg.field("id").alias("payment_id"),
                       total.cast("decimal(38,9)").alias("split_total"))


COMPANY = "array<struct<company_id:string,company_name:string,parent_id:string,depth:int,position:int,record:string>>"


def _companies(texts: pa.Array) -> pa.Array:
    """Every company object of a response, sub-companies at any depth included."""
    rows = []
    for text in texts.to_pylist():
        value = json_tree.parse(text)
        value = value.get("data", value) if isinstance(value, dict) else None
        waiting, found = [(value, None, 0)], []
        while waiting:
            company, parent, depth = waiting.pop()
            if not isinstance(company, dict):
                continue
            own = json_tree.text_of(company.get("company_id"))
            inner = company.get("sub_companies")
            waiting += reversed([(x, own, depth + 1) for x in inner] if isinstance(inner, list) else [])
            kept = {k: x for k, x in company.items() if k != "sub_companies"}
            found.append((own, json_tree.text_of(company.get("company_name")), parent, depth, len(found), json_tree.text_of(kept)))
        rows.append(found)
    text = pa.string()
    return json_tree.lists(rows, {"company_id": text, "company_name": text, "parent_id": text, "depth": pa.int32(), "position": pa.int32(), "record": text})


def union_parent_children(pages: DataFrame) -> DataFrame:
    """Parent companies and their sub-companies as rows of one table, each company of an account once, as last fetched.

    ``parent_id`` is the company that listed it last, null if none ever did; a company's own page says nothing about its parent. Names are trimmed, blank
    ones are null. Objects without an id can't be told apart and are left out, as are pages that were rejected.
    """
    found = pages.where("http_status = 200").select("account", "page_id", "fetched_at", F.inline(json_tree.in_parts(_companies, COMPANY)(F.col("body"))))
    found = found.withColumns({"company_id": F.trim("company_id"), "parent_id": F.trim("parent_id")}).where("company_id != ''")
    name = F.when(F.trim("company_name") != "", F.trim("company_name"))
    order = F.struct("fetched_at", "page_id", "position")
    listed = F.when(F.col("parent_id") != F.col("company_id"), order)
    return found.groupBy("account", "company_id").agg(
        F.max_by(name, F.when(name.isNotNull(), order)).alias("company_name"), F.max_by("parent_id", listed).alias("parent_id"),
        F.max("fetched_at").alias("fetched_at"), F.max_by("record", order).alias("record"))


def run_union_parent_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """All companies and sub-companies of every account in one table."""
    return union_parent_children(read_table(spark, data_dir, "company_pages"))


def run_receivables_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing payments in their latest state, totalled by account, due month and status."""
    recs = _records(spark, data_dir, "cobrabem")
    latest = F.max_by(F.struct("dueDate", "status", "paymentDate", "value", "netValue"), F.struct("fetched_at", "page_id", "position")).alias("p")
    fields = [pg.field(f).alias(f) for f in ("dueDate", "status", "paymentDate", "value", "netValue")]
    current = (recs.select("account", scalar_key(pg.field("id")).alias("payment"), "fetched_at", "page_id", "position", *fields).where("payment is not null")
               .groupBy("account", "payment").agg(latest).select("account", "p.*"))
    amounts = {c: F.coalesce(F.col(c).try_cast("decimal(38,9)"), F.lit(0).cast("decimal(38,9)")) for c in ("value", "netValue")}
    month = F.trunc(F.when(F.col("dueDate").rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date("dueDate", "yyyy-MM-dd")), "month")
    return current.groupBy("account", month.alias("month"), "status").agg(
        F.count("*").alias("payments"), F.count_if(F.trim("paymentDate") != "").alias("paid"),
        F.sum(amounts["value"]).cast("decimal(38,9)").alias("value"), F.sum(amounts["netValue"]).cast("decimal(38,9)").alias("net_value"))
