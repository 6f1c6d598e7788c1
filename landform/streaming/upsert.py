"""Exactly-once partition upserts for ``foreachBatch`` sinks (Parquet, no table format needed).

A micro-batch touches some partitions of its target (key buckets or days). Only those are read and merged with the
batch. Their new content is first written whole to a journal beside the stream's checkpoint, then put in place. A
batch that is run again after a failure finds its journal and puts the same content in place once more. So merges may
add up values, and a crash while partitions are being replaced loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landform.session import work_dir
from landform.sources.writers import exists, has_partitions, overwrite_partitions


def upsert_partitions(updates: DataFrame, target: str, partition_col: str, merge: Callable[[DataFrame], DataFrame],
                      journal: str, batch_id: int) -> None:
    """Merge ``updates`` into the partitions of ``target`` they touch, once for each ``batch_id``.

    ``merge`` gets the stored rows of those partitions together with the updates, and returns their new content with the
    same columns. ``journal`` belongs to one stream; it keeps the content that the last two batches wrote.
    """
    spark = updates.sparkSession
    slot = f"{journal}/{batch_id % 2}"
    if not _is_complete(updates, slot, batch_id):
        work_dir(spark)
        updates = updates.checkpoint()
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if not touched:
            return
        rows = updates
        if has_partitions(spark, target, partition_col):
            stored = spark.read.schema(updates.schema).parquet(target).filter(F.col(partition_col).isin(touched))
            rows = stored.select(*updates.columns).unionByName(updates)
        merge(rows).select(*updates.columns).withColumn("_batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(slot)
    ready = spark.read.schema(updates.schema).parquet(slot).hint("rebalance", partition_col)  # few files in each partition
    overwrite_partitions(ready, target, [partition_col])


def _is_complete(updates: DataFrame, slot: str, batch_id: int) -> bool:
    """Whether the journal's ``slot`` holds all content of this batch."""
    spark = updates.sparkSession
    if not exists(spark, f"{slot}/_SUCCESS"):
        return False
    return not spark.read.schema("_batch_id long").parquet(slot).where(F.col("_batch_id") == batch_id).isEmpty()


def latest_per_key(key_cols, order_cols) -> Callable[[DataFrame], DataFrame]:
    """Merge rule: per key, keep the row with the greatest ``order_cols``."""
    def merge(rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c not in key_cols]
        best = F.max_by(F.struct(*cols), F.struct(*order_cols))
        return rows.groupBy(*key_cols).agg(best.alias("_b")).select(*key_cols, "_b.*")
    return merge


def bucket_of(*cols, buckets: int = 64):
    """Stable key bucket used as the partition column of upserted tables."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")
