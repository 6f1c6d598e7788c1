"""Table writers: staged replacement, partition overwrite, appends with schema merge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landform.session import new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    fs, target, _ = _fs(spark, path)
    return fs.exists(target)


def replace_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` without deleting it first.

    The new content is written completely to a fresh staging folder beside the target; only
    then is the old table moved aside, the staging folder moved into place, and the old copy
    (created by this call) removed. A failed write leaves the old table untouched.
    """
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("error").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    return _put_in_place(df.sparkSession, staging, path)


def _put_in_place(spark: SparkSession, staging: str, path: str) -> str:
    """Make the folder ``staging`` the table at ``path``; an old table is moved aside first and removed last."""
    fs, target, jvm = _fs(spark, path)
    staged, old = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(f"{path}.previous-{uuid.uuid4().hex[:12]}")
    moved_old = fs.exists(target)
    if moved_old and not fs.rename(target, old):
        raise OSError(f"could not move the old table at {path} aside; the new one is in {staging}")
    if not fs.rename(staged, target):
        if moved_old:
            fs.rename(old, target)
        raise OSError(f"could not move the new table to {path}; it is in {staging}")
    if moved_old:
        fs.delete(old, True)
    return path


def replace_tables(df: DataFrame, table: str, paths: dict[int, str]) -> None:
    """Replace many tables that have the same columns in one write: that at ``paths[n]`` by the rows whose column ``table`` is n.

    Tables without rows become empty ones. As in :func:`replace_table`, all new content is written before an old table is touched.
    """
    spark = df.sparkSession
    staging = f"{next(iter(paths.values()))}.staging-{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", table).write.partitionBy(table).parquet(f"{staging}/filled")
    fs, root, jvm = _fs(spark, staging)
    filled = {s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/filled"))}
    empty = jvm.org.apache.hadoop.fs.Path(f"{staging}/empty")
    names = {n: f"{table}={n}" for n in paths}
    if not filled.issuperset(names.values()):
        df.drop(table).limit(0).write.parquet(f"{staging}/empty")
    for n, name in names.items():
        if name not in filled:
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, empty, fs, jvm.org.apache.hadoop.fs.Path(f"{staging}/filled/{name}"), False, spark.sparkContext._jsc.hadoopConfiguration())
    for n, path in paths.items():
        _put_in_place(spark, f"{staging}/filled/{names[n]}", path)
    fs.delete(root, True)


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written to a new folder under the shared work folder and read again, so that no later step computes it anew."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet") -> str:
    """Overwrite only the partitions present in ``df`` (Spark's dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
     .partitionBy(*partition_by).save(path))
    return path


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the table at ``path`` exists and holds at least one partition of ``column``."""
    fs, target, _ = _fs(spark, path)
    return fs.exists(target) and any(s.getPath().getName().startswith(f"{column}=") for s in fs.listStatus(target))


def refresh_days(df: DataFrame, path: str, first: str, last: str | None = None) -> None:
    """Make ``df`` the content of the days from ``first`` to ``last`` in a table with a partition for each ``date``.

    Only these days are written. A stored day that ``df`` has no rows for is overwritten by an empty file.
    """
    spark = df.sparkSession
    inside = F.col("date") >= first
    if last is not None:
        inside &= F.col("date") <= last
    gone = []
    if has_partitions(spark, path, "date"):
        days = spark.read.schema(df.schema).parquet(path).where(inside).select("date").distinct()
        gone = [r["date"] for r in days.join(df.select("date"), "date", "left_anti").collect()]
    overwrite_partitions(df.where(inside).hint("rebalance", "date"), path, ["date"])
    for day in gone:
        df.sparkSession.createDataFrame([], df.drop("date").schema).write.mode("overwrite").parquet(f"{path}/date={day}")


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Append rows to a stored table; columns may differ between appends."""
    df.write.mode("append").format(fmt).save(path)
    return path


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose files have drifting columns, aligned by name."""
    return spark.read.option("mergeSchema", "true").parquet(path)
