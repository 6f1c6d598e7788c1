"""Flat typed tables from the leaves of JSON records: types are settled by counts over all cells, then one projection applies them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landform.functions.formats import read_day, read_moment
from landform.functions.text import newlines_to_spaces
from landform.operators import flatten as fl

#: Types a column can get, narrowest first.
TYPES = ("bigint", "double", "decimal(38,9)", "boolean", "timestamp", "date", "string")
PLAIN_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?$"


def cast_to(c: Column, kind: str) -> Column:
    """Text as a value of one of ``TYPES``; null where it is none. 12.0 is a whole number."""
    t = F.trim(c)
    if kind == "bigint":
        return F.when(t.rlike(PLAIN_NUMBER), F.regexp_replace(t, r"\.0+$", "")).try_cast(kind)
    if kind == "boolean":
        return F.when(F.lower(t).isin("true", "false"), F.lower(t) == "true")
    return {"timestamp": read_moment, "date": read_day, "string": lambda _: c}.get(kind, lambda x: F.when(x.rlike(PLAIN_NUMBER), x).try_cast(kind))(t)


def keeps_value(c: Column, kind: str) -> Column:
    """Whether the cast value still says what the text says: all digits, no lost leading zero."""
    value = cast_to(c, kind)
    if kind in ("double", "decimal(38,9)"):
        digits = F.length(F.regexp_extract(F.trim(c), r"\.(\d*?)0*$", 1))
        exact = "decimal(38,15)"
        return F.coalesce((digits <= (15 if kind == "double" else 9)) & (value.try_cast(exact) == F.trim(c).try_cast(exact)), F.lit(False))
    return value.isNotNull()


def column_types(cells: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Type of each column of tables in long form (``by``, ``name``, ``value``): the first that every filled cell fits unchanged.

    Columns with only nulls or only blank cells have no row. One aggregate serves all tables, and its parts merge in any order.
    """
    filled = cells.where(F.trim("value") != "")
    fits = filled.groupBy(*by, "name").agg(F.count("*").alias("cells"), *(F.count_if(keeps_value(F.col("value"), t)).alias(t) for t in TYPES[:-1]))
    kind = F.coalesce(*(F.when(F.col(f"`{t}`") == F.col("cells"), t) for t in TYPES[:-1]), F.lit("string"))
    return fits.select(*by, "name", kind.alias("type"))


def typed(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, str]]:
    """Text columns of a flat table with their types applied, and these types. A column with a cell that no type keeps, even a blank one, stays text."""
    stacked = df.select(F.inline(F.array(*(F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").alias("value")) for n in columns))))
    # A blank cell fits no type but text.
    found = schemas(column_types(stacked.withColumn("value", F.when(F.trim("value") == "", "blank").otherwise(F.col("value"))), ()), ()).get((), {})
    types = {n: found.get(n, "string") for n in columns}
    return df.select(*keep, *(cast_to(F.col(f"`{n}`"), t).alias(n) for n, t in types.items())), types


def typed_table(records: DataFrame, keys: list[str | Column], taken: list[str], types: dict[str, str], pascal_case: bool = False) -> DataFrame:
    """``keys`` and one typed column for each leaf name of ``types``, with clean names that differ from each other and from ``taken``."""
    names = fl.unique_names(types, pascal_case, taken)
    by_name = F.map_from_entries(F.transform("leaves", lambda x: F.struct(x["name"], x["value"])))
    cells = records.select(*keys, by_name.alias("_leaves"))
    return cells.select(*taken, *(cast_to(newlines_to_spaces(F.col("_leaves")[n]), t).alias(names[n]) for n, t in types.items()))


def schemas(types: DataFrame, by: tuple[str, ...]) -> dict[tuple, dict[str, str]]:
    """Column types of every table, by its key; as large as the tables are wide, whatever their rows."""
    found: dict[tuple, dict[str, str]] = {}
    for row in types.orderBy(*by, "name").collect():
        found.setdefault(tuple(row[k] for k in by), {})[row["name"]] = row["type"]
    return found


def conform_schema(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exactly these columns, in this order and of these types, whatever ``df`` has.

    Columns that are missing are null, others go. In number columns, missing, null and unreadable values are 0.
    """
    def conformed(name: str, kind: str) -> Column:
        number = kind.startswith(("bigint", "int", "double", "float", "decimal"))
        value = F.col(f"`{name}`") if name in df.columns else F.lit(None).cast(kind)
        if dict(df.dtypes).get(name) != kind:
            # 3.7 as text is 3 in a whole-number column.
            value = F.trim(value.cast("string")).try_cast("double").try_cast(kind) if kind in ("bigint", "int") else value.try_cast(kind)
        return (F.coalesce(value, F.lit(0).cast(kind)) if number else value).alias(name)

    return df.select(*(conformed(name, kind) for name, kind in columns.items()))
