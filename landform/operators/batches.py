"""Batches whose columns and types drift, merged into one table with one type for each column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a column has held, one bit each: the types of any two batches merge by "or".
WHOLE, FRACTION, TRUTH, TEXT = 1, 2, 4, 8


def whole_number(value: Column) -> Column:
    """JSON number text without a fraction as BIGINT (12.0 and 1.2e1 are 12); null if it has one or doesn't fit."""
    number = value.try_cast("double")
    spelled = F.when((number == F.floor(number)) & (F.abs(number) < 2.0 ** 63), number).try_cast("bigint")
    return F.when(value.rlike("[eE]"), spelled).otherwise(F.regexp_replace(value, r"\.0+$", "").try_cast("bigint"))


def merge_batches(cells: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Give all cells of a column of a table (``by``) one ``column_type``, whatever batch they come in.

    ``cells`` has ``column_name`` and a JSON leaf's ``value`` and ``kind``. Numbers without fractions that fit 64 bits make a bigint column, numbers a
    double, true and false a boolean, and all else a string column. Blank text is null; columns with only nulls go. The value is in ``long_value``,
    ``double_value`` or, as written, ``text_value``.
    """
    filled = F.when(F.trim("value") != "", F.col("value"))
    cells = cells.withColumn("value", F.when(F.col("kind") == "string", F.when(~F.col("value").rlike(r"^(?U)\s*$"), F.col("value"))).otherwise(filled))
    number = F.when(whole_number(F.col("value")).isNotNull(), WHOLE).otherwise(FRACTION)
    held = F.when(F.col("kind") == "number", number).when(F.col("kind") == "boolean", TRUTH).otherwise(TEXT)
    types = cells.where("value is not null").groupBy(*by, "column_name").agg(F.bit_or(held).alias("held"))
    kind = F.when(F.col("held") == WHOLE, "bigint").when(F.col("held") < TRUTH, "double").when(F.col("held") == TRUTH, "boolean").otherwise("string")
    typed = cells.join(types.select(*by, "column_name", kind.alias("column_type")), [*by, "column_name"])
    is_long, is_double = F.col("column_type") == "bigint", F.col("column_type") == "double"
    return typed.withColumns({"long_value": F.when(is_long, whole_number(F.col("value"))), "double_value": F.when(is_double, F.col("value").try_cast("double")),
                              "text_value": F.when(~is_long & ~is_double, F.col("value"))}).drop("value", "kind")


def wide_batches(merged: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One merged table with a typed column for each of its column names."""
    types = dict(sorted(map(tuple, merged.select("column_name", "column_type").distinct().collect())))
    def first(name: str, kind: str) -> Column:
        cell = {"bigint": F.col("long_value"), "double": F.col("double_value"), "boolean": F.col("text_value").cast("boolean")}.get(kind, F.col("text_value"))
        return F.first(F.when(F.col("column_name") == name, cell), ignorenulls=True).alias(name)

    return merged.groupBy(*keys).agg(*(first(n, k) for n, k in types.items()))
