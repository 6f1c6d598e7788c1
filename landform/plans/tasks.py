"""Task-board export jobs: tool mart, null tokens, profiling, quality reports, hierarchy, delimited export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landform.functions.dates import format_ymd_no_pad, parse_long_date
from landform.functions.text import null_tokens_to_null, split_label_list, strip_outer_brackets
from landform.operators import profile as prof
from landform.operators.hierarchy import roots_and_depths
from landform.session import output_dir
from landform.sources.writers import replace_table
from landform.tables import read_table

TOOL_COLUMNS = (("tools_labels", "Ferramentas_Principais"), ("support_tools_labels", "Ferramentas_Suporte"))


def _tasks(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "task_export")


def client_tools_mart(tasks: DataFrame) -> DataFrame:
    """One row per task and tool label from the main and support tool lists, with cleaned text and dates."""
    due = format_ymd_no_pad(parse_long_date(F.col("due_date")))
    start = format_ymd_no_pad(parse_long_date(F.col("start_date")))
    def tagged(col: str, kind: str):
        return F.transform(split_label_list(F.col(col)), lambda t: F.struct(t.alias("tool"), F.lit(kind).alias("field_type")))

    tools = F.concat(*[tagged(col, kind) for col, kind in TOOL_COLUMNS])
    return (tasks.select(
        "task_id", "task_name", strip_outer_brackets(F.col("assignee")).alias("assignee"), "priority", "status",
        strip_outer_brackets(F.col("products_labels")).alias("products_labels"),
        F.concat(due, F.lit(", 12:13")).alias("due_date"), F.concat(start, F.lit(", 12:13")).alias("start_date"),
        format_ymd_no_pad(parse_long_date(F.col("date_created"))).alias("date_created"), F.explode(tools).alias("_t"))
        .select("task_id", "task_name", "assignee", "priority", "status", "products_labels", "due_date", "start_date",
                "date_created", "_t.tool", "_t.field_type")
        .orderBy("task_id", "field_type", "tool"))


def run_client_tools_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task export to one row per task and tool, sorted by task, list and tool."""
    return client_tools_mart(_tasks(spark, data_dir))


NULL_TOKEN_COLUMNS = ("task_id", "task_custom_id", "due_date", "start_date", "date_closed", "products_labels",
                      "tools_labels", "support_tools_labels", "month_status")


def run_normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-cell null tokens in the task export become real nulls."""
    t = _tasks(spark, data_dir)
    return t.select(*[null_tokens_to_null(F.col(c)).alias(c) for c in NULL_TOKEN_COLUMNS])


def run_profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant detected type and consistency of every task export column."""
    replace_table(prof.most_frequent(prof.type_offenders(_tasks(spark, data_dir))), f"{output_dir(spark, 'profile')}/offenders")
    return prof.profile_types(_tasks(spark, data_dir))


def run_type_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell value of the task export that keeps its column from being all of one type."""
    return prof.type_offenders(_tasks(spark, data_dir))


def run_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse type of every task export column."""
    return prof.infer_schema(_tasks(spark, data_dir))


def run_inconsistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type inconsistency summary of the task export."""
    return prof.inconsistency_report(prof.profile_types(_tasks(spark, data_dir)))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled share of every task export column, banded and ranked."""
    return prof.completeness(_tasks(spark, data_dir))


def run_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of task status values as a share of all tasks."""
    return prof.value_distribution(_tasks(spark, data_dir), "status")


def run_task_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root task and depth of every task."""
    r = roots_and_depths(_tasks(spark, data_dir), "task_id", "parent_task_id")
    return r.select("task_id", F.col("root_id").alias("root_task_id"), "depth")


CSV_OPTIONS = {"header": "true", "sep": ";", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Write a flat table as a headed ';' file set (replacing the folder) plus a manifest row."""
    seen = Observation(f"write_{table_name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    manifest = df.sparkSession.createDataFrame([(table_name, int(seen.get["rows"]))], "table_name string, rows bigint")
    manifest.coalesce(1).write.mode("overwrite").json(f"{path}_manifest")
    return df.sparkSession.read.schema("table_name string, rows bigint").json(f"{path}_manifest")


def read_delimited(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def run_write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the task table as ';' text with a manifest; re-running leaves one copy."""
    return write_delimited(_tasks(spark, data_dir), output_dir(spark, "task_export_csv"), "task_export")
