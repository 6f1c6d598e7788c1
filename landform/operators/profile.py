"""Column profiling: cell type classes, dominant types, inferred warehouse schema and quality reports.

Every statistic over the data is gathered in one aggregate pass whose size is
(columns x classes), independent of the row count; only that small result reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landform.functions.formats import is_time, read_day, read_moment
from landform.operators.running import running_total

# Cell classes in priority order; ties in dominance go to the earlier class.
CLASSES = ("integer", "numeric", "float", "boolean", "time", "timestamp", "date", "string")
WAREHOUSE_TYPES = {"integer": "INT64", "numeric": "NUMERIC", "float": "FLOAT64", "boolean": "BOOLEAN",
                   "date": "DATE", "timestamp": "TIMESTAMP", "time": "TIME", "string": "STRING"}
NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"


def classify(c: Column) -> Column:
    """Class of one text cell (trimmed); blank and null give null. Numbers with more than 6 decimals are numeric, others float."""
    t = F.trim(c)
    decimals, digits = F.length(F.substring_index(t, ".", -1)), F.length(F.regexp_replace(t, "[.-]", ""))
    number = F.when(t.try_cast("bigint").isNotNull() & ~t.contains("."), "integer").when(t.contains(".") & ~t.rlike("[eE]") & (decimals > 6) & (digits <= 38), "numeric")
    return (F.when(t != "", F.when(t.rlike(NUMBER), number.otherwise("float")).when(F.lower(t).isin("true", "false"), "boolean").when(is_time(t), "time")
                   .when(read_moment(t).isNotNull(), "timestamp").when(read_day(t).isNotNull(), "date").otherwise("string")))


def _stat_name(i: int, what: str) -> str:
    return f"c{i}__{what}"


def column_stats(df: DataFrame, columns=None) -> tuple[list[str], dict]:
    """One pass: per column, rows, nulls, cells per class and the correction counts.

    Cells are stacked as (column index, text) and classified by a single expression, then
    counted per column with map-side partial aggregation, so the result has one row per
    column whatever the table size.
    """
    columns = list(columns or df.columns)
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{n}`").cast("string").alias("v"))
                                           for i, n in enumerate(columns)])))
    t = F.trim(F.col("v"))
    coord = F.regexp_replace(t, ",", ".").try_cast("double")
    cells = stacked.select("i", classify(F.col("v")).alias("k"), t.rlike(r"^\d{1,2}/\d{1,2}$").alias("dm"),
                           (F.abs(coord) <= 180).alias("co"), t.rlike(r"^[+-]\d{2}:?\d{2}$").alias("of"))
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("k").isNull()).alias("nulls")]
    aggs += [F.count_if(F.col("k") == k).alias(k) for k in CLASSES]
    aggs += [F.count_if("dm").alias("day_month"), F.count_if("co").alias("coord"), F.count_if("of").alias("offset")]
    stats = {"rows": 0}
    for r in cells.groupBy("i").agg(*aggs).collect():
        stats["rows"] = r["rows"]
        for key in ["nulls", *CLASSES, "day_month", "coord", "offset"]:
            stats[_stat_name(r["i"], key)] = r[key]
    for i in range(len(columns)):
        for key in ["nulls", *CLASSES, "day_month", "coord", "offset"]:
            stats.setdefault(_stat_name(i, key), 0)
    return columns, stats


def profile_rows(columns, stats) -> list[dict]:
    """Dominant class, inconsistency and confidence per column from :func:`column_stats`."""
    out = []
    rows = stats["rows"]
    for i, name in enumerate(columns):
        nulls = stats[_stat_name(i, "nulls")]
        non_nulls = rows - nulls
        counts = {k: stats[_stat_name(i, k)] for k in CLASSES}
        dominant = "string"
        if non_nulls:
            dominant = max(CLASSES, key=lambda k: (counts[k], -CLASSES.index(k)))
        inconsistent = non_nulls - counts[dominant] if non_nulls else 0
        pct = round(100.0 * inconsistent / non_nulls, 4) if non_nulls else 0.0
        confidence = round(100.0 - pct, 2) if non_nulls else 0.0
        out.append({"ordinal": i + 1, "column_name": name, "total": rows, "nulls": nulls, "non_nulls": non_nulls,
                    "dominant_type": dominant, "inconsistent": inconsistent, "inconsistent_pct": pct,
                    "confidence": confidence, "day_month": stats[_stat_name(i, "day_month")],
                    "coord": stats[_stat_name(i, "coord")], "offset": stats[_stat_name(i, "offset")]})
    return out


PROFILE_SCHEMA = ("column_name string, total bigint, nulls bigint, non_nulls bigint, dominant_type string, "
                  "inconsistent bigint, inconsistent_pct double, confidence double")


def profile_types(df: DataFrame, columns=None) -> DataFrame:
    """Per column: dominant detected class, null and inconsistent counts, inconsistency % and confidence."""
    cols, stats = column_stats(df, columns)
    rows = [(r["column_name"], r["total"], r["nulls"], r["non_nulls"], r["dominant_type"], r["inconsistent"],
             float(r["inconsistent_pct"]), float(r["confidence"])) for r in profile_rows(cols, stats)]
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)


def infer_types(columns, stats) -> list[tuple[int, str, str]]:
    """(ordinal, column, warehouse type): dominant class only when fully consistent, with corrections."""
    out = []
    for r in profile_rows(columns, stats):
        kind = WAREHOUSE_TYPES[r["dominant_type"]] if r["inconsistent"] == 0 else "STRING"
        name = r["column_name"].lower()
        if kind == "DATE" and r["day_month"] > 0:
            kind = "STRING"
        if kind == "DATE" and ("lat" in name or "lon" in name or "lng" in name) and r["non_nulls"] \
                and r["coord"] >= 0.8 * r["non_nulls"]:
            kind = "FLOAT64"
        if kind == "TIMESTAMP" and r["non_nulls"] and r["offset"] == r["non_nulls"]:
            kind = "STRING"
        out.append((r["ordinal"], r["column_name"], kind))
    return out


def infer_schema(df: DataFrame, columns=None) -> DataFrame:
    """One warehouse type per column (all nullable), in source column order."""
    cols, stats = column_stats(df, columns)
    return df.sparkSession.createDataFrame(infer_types(cols, stats), "ordinal int, column_name string, type string")


def type_offenders(df: DataFrame) -> DataFrame:
    """Every trimmed cell value whose class differs from its column's dominant one, with its class and number of cells.

    Cells are counted by value first, so each different value is classified once and no column gathers in one task.
    """
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.trim(F.col(f"`{n}`").cast("string")).alias("value")) for n in df.columns])))
    values = stacked.where("value != ''").groupBy("column_name", "value").agg(F.count("*").alias("cells")).withColumn("value_type", classify(F.col("value")))
    by_class = values.groupBy("column_name", "value_type").agg(F.sum("cells").alias("cells"))
    order = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("value_type"))
    dominant = by_class.groupBy("column_name").agg(F.max_by("value_type", F.struct("cells", -order)).alias("dominant_type"))
    return (values.join(dominant, "column_name").where("value_type != dominant_type")
            .select("column_name", "dominant_type", "value", "value_type", "cells"))


def most_frequent(offenders: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` values of each column that occur most."""
    order = Window.partitionBy("column_name").orderBy(F.desc("cells"), "value")
    return offenders.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def inconsistency_report(profile: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per dominant type: columns, flagged columns (inconsistent % at or above threshold), bad cells, top-3 rank."""
    per_type = profile.groupBy("dominant_type").agg(
        F.count(F.lit(1)).alias("columns"), F.count_if(F.col("inconsistent_pct") >= threshold).alias("flagged"),
        F.sum("inconsistent").cast("bigint").alias("bad_cells"))
    # one row per type, a handful of rows
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("bad_cells"), "dominant_type")
    rank = F.row_number().over(order)
    return per_type.withColumn("rank", F.when(rank <= 3, rank).cast("int"))


def _round2(numerator: Column, denominator: Column) -> Column:
    exact = numerator.cast("decimal(38,6)") * 100 / denominator.cast("decimal(38,6)")
    return F.round(exact, 2).cast("double")


def completeness(df: DataFrame) -> DataFrame:
    """Filled (non-blank) share per column with quality bands at 90 and 70, ranked by share."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNotNull() & (F.trim(F.col(f"`{c}`").cast("string")) != "")).alias(f"f{i}")
        for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    long = wide.select("_rows", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"f{i}").alias("filled"))
                                                   for i, c in enumerate(cols)])))
    pct = _round2(F.col("filled"), F.col("_rows"))
    band = F.when(F.col("pct") >= 90, "high").when(F.col("pct") >= 70, "medium").otherwise("low")
    # one row per column of the table
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("pct"), "column_name")
    return (long.select("column_name", F.col("filled").cast("bigint").alias("filled"), pct.alias("pct"))
            .withColumn("band", band).withColumn("rank", F.row_number().over(order).cast("int")))


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count per non-null value as a percentage of all rows (nulls included in the base), ranked."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    ranked = running_total(counts.where("value is not null"), [F.desc("rows"), F.col("value")], F.lit(1), "rank")
    return ranked.join(total, F.lit(True)).select("value", "rows", _round2(F.col("rows"), F.col("_total")).alias("pct"), F.col("rank").cast("int"))
