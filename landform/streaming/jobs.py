"""Streaming jobs over landing folders: latest landed records, daily ads rollup, deal current state.

Each job reads a folder of Parquet files as a stream, keeps its progress in a checkpoint
folder (a restart resumes where it stopped), and writes through an exactly-once upsert, so a
micro-batch that is run again never duplicates or loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landform.functions.ads import EXACT, metric_decimal
from landform.functions.values import scalar_key
from landform.plans.ads import ROLLUP_KEYS
from landform.sources import pages as pg
from landform.sources.writers import overwrite_partitions
from landform.streaming.upsert import bucket_of, latest_per_key, upsert_partitions

# Field holding each source's record key.
RECORD_KEYS = {"vendaflow": "id", "imobrix": "codigo", "leadzor": "leadId", "cobrabem": "id", "pedidox": "IdPedido",
               "tarefon": "id", "agendix": "Id"}
LANDED_KEY = ("account", "source", "record_key")


def _stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def record_key(source: F.Column) -> F.Column:
    expr = F.lit(None).cast("string")
    for name, field in RECORD_KEYS.items():
        expr = F.when(source == name, scalar_key(pg.field(field))).otherwise(expr)
    return expr


def landed_records_batch(pages: DataFrame) -> DataFrame:
    recs = pg.page_records(pages)
    return recs.select("account", "source", record_key(F.col("source")).alias("record_key"), "page_id", "position",
                       "fetched_at", "record").filter(F.col("record_key").isNotNull())


def stream_landed_records(spark: SparkSession, source_dir: str, target: str, checkpoint: str, quarantine: str,
                          files_per_trigger: int | None = None, once: bool = True):
    """Keep the latest copy of every landed record per tenant, source and record key.

    Rejected pages go to ``quarantine``, in a partition for each micro-batch, so a batch that is run again replaces its own.
    """
    schema = spark.read.parquet(source_dir).schema
    merge = latest_per_key(list(LANDED_KEY), ["fetched_at", "page_id", "position"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        overwrite_partitions(pg.rejected_pages(batch).withColumn("batch_id", F.lit(batch_id)), quarantine, ["batch_id"])
        rows = landed_records_batch(batch).withColumn("bucket", bucket_of("account", "source", "record_key"))
        upsert_partitions(rows, target, "bucket", merge, f"{checkpoint}/journal", batch_id)
        batch.unpersist()

    return _run(_stream(spark, source_dir, schema, files_per_trigger).writeStream.foreachBatch(upsert), checkpoint, once)


SUMMED = ("clicks", "impressions", "reach", "spend", "ctr", "frequency")


def ads_sums(rows: DataFrame) -> DataFrame:
    """Insights rows to one row per ad, day, age and gender with exact ``sums``, which can be added to those of other rows."""
    rows = rows.filter(F.col("age").isNotNull() & F.col("gender").isNotNull()).withColumn("date", F.col("date_start"))
    one = F.struct(*(metric_decimal(F.col(c)).alias(c) for c in SUMMED), F.lit(1).cast("bigint").alias("rows"),
                   F.struct("row_id", "account_id").alias("first"))
    return add_sums(rows.withColumn("sums", one))


def add_sums(rows: DataFrame) -> DataFrame:
    """Add up the ``sums`` of each ad, day, age and gender, and derive the rollup's columns from them."""
    total = F.struct(*(F.sum(f"sums.{c}").cast(EXACT).alias(c) for c in SUMMED), F.sum("sums.rows").alias("rows"),
                     F.min("sums.first").alias("first"))
    added = rows.groupBy(*ROLLUP_KEYS).agg(total.alias("sums"))
    sums = F.col("sums")

    def mean(name: str) -> F.Column:
        exact = sums[name].try_cast("decimal(28,10)") / sums["rows"].cast("decimal(10,0)")
        return F.coalesce(exact.cast("decimal(38,14)").cast("double"), sums[name].cast("double") / sums["rows"])

    return added.select(
        *ROLLUP_KEYS, sums["first"]["account_id"].alias("account_id"),
        *(sums[c].cast("bigint").alias(c) for c in ("clicks", "impressions", "reach")),
        sums["spend"].cast("double").alias("totalcost"), mean("ctr").alias("ctr"), mean("frequency").alias("frequency"), "sums")


def stream_ad_insights_daily(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                             files_per_trigger: int | None = None, once: bool = True):
    """Daily ads rollup kept current as insights rows arrive, however late: their sums are added to those of their day.

    The table itself holds the sums, so the stream keeps no state that grows with the ads it has seen.
    """
    schema = spark.read.parquet(source_dir).schema

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(ads_sums(batch), target, "date", add_sums, f"{checkpoint}/journal", batch_id)

    return _run(_stream(spark, source_dir, schema, files_per_trigger).writeStream.foreachBatch(upsert), checkpoint, once)


DEAL_STATE_COLUMNS = ("account", "title", "amount", "status", "hs_deal_stage_id", "dealstage", "owner_id", "contact_id",
                      "close_date")


def deal_versions(batches: DataFrame) -> DataFrame:
    """Property batches to one row per deal, with the ``versions`` that its values come from."""
    newest = [F.when(F.col(c).isNotNull(), F.struct("batch_no", "record_id", F.col(c).alias("value"))).alias(c) for c in DEAL_STATE_COLUMNS]
    return newest_versions(batches.select("deal_id", F.struct(*newest, F.col("batch_no").cast("int").alias("last_batch_no")).alias("versions")))


def newest_versions(rows: DataFrame) -> DataFrame:
    """Per deal, each column's value from the highest batch that holds one."""
    newest = rows.groupBy("deal_id").agg(F.struct(*(F.max(f"versions.{c}").alias(c) for c in (*DEAL_STATE_COLUMNS, "last_batch_no"))).alias("versions"))
    return newest.select("deal_id", *(F.col(f"versions.{c}.value").alias(c) for c in DEAL_STATE_COLUMNS), "versions.last_batch_no",
                         "versions", bucket_of("deal_id").alias("bucket"))


def stream_deals_current_state(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                               files_per_trigger: int | None = None, once: bool = True):
    """Upsert deal property batches into a current-state table; late lower batches never overwrite.

    The table itself holds the batch that each value comes from, so the stream keeps no state that grows with the deals.
    """
    schema = spark.read.parquet(source_dir).schema

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(deal_versions(batch), target, "bucket", newest_versions, f"{checkpoint}/journal", batch_id)

    return _run(_stream(spark, source_dir, schema, files_per_trigger).writeStream.foreachBatch(upsert), checkpoint, once)
