"""Landed API response pages to records.

A page is one row ``(page_id, source, entity, account, page_no, fetched_at, http_status, body)``.
Accepted pages have status 200 and a body that parses as JSON; the rest are quarantined with a
reason. Records are the items of the page envelope, as JSON object text in document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landform.functions import json_tree

# Envelope fields that may hold the item list, in the order they are tried.
ENVELOPES = (("data",), ("itens",), ("data", "itens"), ("items",), ("value",), ("Content", "list"))
# Sources whose pages hold an id-keyed object of records instead of a list, and its field.
KEYED_SOURCES = {"membrix": "contacts"}

PAGE_COLUMNS = ["page_id", "account", "source", "entity", "fetched_at"]


def _items() -> Column:
    """A page's items, null for a body that is no JSON; pages of another status aren't parsed."""
    return json_tree.items(F.when(F.col("http_status") == 200, F.col("body")), ENVELOPES)


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Pages with status 200 whose body is valid JSON."""
    return pages.where(_items().isNotNull())


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Quarantine: pages that are not accepted, with the reason."""
    status = F.concat(F.lit("http_status "), F.coalesce(F.col("http_status").cast("string"), F.lit("missing")))
    reason = F.when(F.col("http_status").eqNullSafe(200), F.lit("invalid json")).otherwise(status)
    return (pages.where(_items().isNull())
            .select("page_id", "account", "source", "entity", "page_no", "fetched_at", "http_status", reason.alias("reason"), "body"))


def page_records(pages: DataFrame, include_keyed: bool = False) -> DataFrame:
    """One row per (page_id, position) record of accepted pages; position is 1-based in list order.

    Non-object items are skipped. Sources listed in ``KEYED_SOURCES`` are left to
    :func:`keyed_records` unless ``include_keyed``.
    """
    if not include_keyed:
        pages = pages.filter(~F.col("source").isin(list(KEYED_SOURCES)))
    # inlined as a column of its own, the items would be read a second time, by the filter that Spark adds for empty lists
    return (pages.select(*PAGE_COLUMNS, F.inline(_items()))
            .select("page_id", "position", "account", "source", "entity", "fetched_at", "record"))


def keyed_records(pages: DataFrame, field: str = "contacts") -> DataFrame:
    """Id-keyed envelope to rows: each all-digit key with an object value gives (id, record)."""
    accepted = pages.filter((F.col("http_status") == 200) & F.col("source").isin(list(KEYED_SOURCES)))
    outer = accepted.select(*PAGE_COLUMNS, F.inline(json_tree.members(F.col("body")))).where(F.col("key") == field)
    inner = outer.select(*PAGE_COLUMNS, F.inline(json_tree.members(F.col("value"))))
    return (inner.where(F.col("key").rlike("^[0-9]+$") & (F.col("kind") == "object"))
            .select(*PAGE_COLUMNS, F.col("key").alias("id"), F.col("value").alias("record")))


def records_of(pages: DataFrame, source: str) -> DataFrame:
    """Records of one source's accepted pages."""
    return page_records(pages.filter(F.col("source") == source))


def field(name: str, record: str = "record") -> Column:
    """Top-level field of a record as text (strings unquoted, nested values as JSON text)."""
    return F.get_json_object(F.col(record), f"$.{name}")
