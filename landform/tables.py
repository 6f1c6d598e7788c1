"""Named input tables of a landing folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "landed_pages", "crm_deals", "crm_contacts", "deal_stages", "crm_users", "field_defs",
    "ad_insights", "gads_rows", "geo_targets", "task_export", "export_lines", "lead_fields",
    "company_pages",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table; column pruning and filters push down into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
