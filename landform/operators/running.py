"""Running totals and ranks over a whole table without one task that holds it: ranges side by side, then their offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landform.sources.writers import stored


def running_total(rows: DataFrame, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows up to each, in the total order ``order``.

    Rows are dealt into ranges and summed there; the only step over all of the table has one row for each range. With an
    amount of 1 the total is the row's rank.
    """
    ranged = stored(rows.withColumn("_amount", amount).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range").agg(F.sum("_amount").alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = F.sum("_amount").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn(name, inside).join(before, "_range").withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_amount", "_before")


def exact_median(values: DataFrame, column: str) -> DataFrame:
    """One row with ``median`` of the non-null values: the middle one, or the mean of the middle two.

    Equal values are counted first, so a value that is everywhere is one row.
    """
    counts = values.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_count"))
    upto = running_total(counts, [F.col("_value")], F.col("_count"), "_upto")
    total = counts.agg(F.sum("_count").alias("_total"))
    # The middle places are floor and ceil of (n + 1) / 2.
    low, high = F.floor((F.col("_total") + 1) / 2), F.ceil((F.col("_total") + 1) / 2)
    middle = upto.join(total, F.col("_upto") >= low)
    first = F.min(F.when(F.col("_upto") >= low, F.col("_value")))
    second = F.min(F.when(F.col("_upto") >= high, F.col("_value")))
    return middle.agg(((first.cast("double") + second.cast("double")) / 2).alias("median"))
