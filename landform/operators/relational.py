"""Nested records to a family of tables: every list of objects, at any depth, becomes a table whose rows point to their parent's."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landform.functions import json_tree
from landform.functions.json_tree import LEAVES, described, text_of
from landform.operators.flatten import HASH_KEYS

ROWS = f"array<struct<table_name:string,parent_table:string,id:string,parent_id:string,leaves:{LEAVES}>>"


def _own_id(item: dict, derived: str) -> str:
    """The record's own id if it has one, 12.0 being 12; else the one derived from its place."""
    value = item.get("id")
    if isinstance(value, float) and value.is_integer():
        return value.text.split(".")[0] if "e" not in value.text.lower() else str(int(value))
    return derived if value in (None, "") or isinstance(value, (dict, list)) else text_of(value)


def family_rows(record: dict, table: str, key: str) -> list[tuple]:
    """A record's rows in all tables: table, parent's table, id, parent's id and leaves."""
    opaque = re.compile(HASH_KEYS)
    rows, waiting = [], [(record, table, None, None, key)]
    while waiting:
        item, table, parent_table, parent_id, derived = waiting.pop()
        own, kept, inside = _own_id(item, derived), {}, [("", "", item)]
        while inside:
            path, key, value = inside.pop()
            if isinstance(value, dict) and not (value and all(map(opaque.match, value))):
                inside += reversed([(f"{path}_{k}" if path else k, k, x) for k, x in value.items()])
            elif isinstance(value, list) and any(isinstance(x, dict) for x in value):
                waiting += [(x, f"{table}_{key}", table, own, f"{own}/{path}/{i}") for i, x in enumerate(value, 1) if isinstance(x, dict)]
            else:
                kept[path] = value
        kept.pop("id", None)
        rows.append((table, parent_table, own, parent_id, described(kept)))
    return rows


def _rows(records: pa.Array) -> pa.Array:
    found = [family_rows(json_tree.parse(x["record"]), x["table"], x["key"]) for x in records.to_pylist()]
    text = pa.string()
    flat = [row for rows in found for row in rows]
    leaves = json_tree.lists([row[4] for row in flat], {"name": text, "value": text, "kind": text})
    columns = [json_tree.strings([row[i] for row in flat]) for i in range(4)]
    offsets = [0]
    for rows in found:
        offsets.append(offsets[-1] + len(rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([*columns, leaves], ["table_name", "parent_table", "id", "parent_id", "leaves"]))


def split_relational(records: DataFrame, table: Column | None = None, key: Column | None = None, keep: tuple[str, ...] = ("account", "source", "page_id", "position")) -> DataFrame:
    """Rows of all tables that JSON object texts in ``record`` spread over, from one parse a record.

    The record itself is a row of ``table``. A list that holds objects becomes table ``{table}_{field}``, named for the list's own field; plain
    objects on the way only lengthen leaf names. Items that are no objects are skipped there, lists without objects stay leaves, as JSON text, as do maps
    keyed by 40-hex ids, whose keys would otherwise become thousands of columns.
    ``id`` is the object's own, else derived: ``key`` for the record, the parent's id and the place for others. ``parent_id`` is the ``id`` of the
    row of ``parent_table`` that held the list. Rows keep the columns ``keep`` of their record. If not given, the table is named by
    ``entity`` and the key made of ``page_id`` and ``position``.
    """
    table = F.col("entity") if table is None else table
    key = F.concat_ws("/", "page_id", "position") if key is None else key
    rows = json_tree.in_parts(_rows, ROWS)(F.struct(F.col("record"), table.alias("table"), key.alias("key")))
    return records.select(*keep, F.inline(rows))
