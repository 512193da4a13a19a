"""Reading the exported tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The exported tables of one data folder, one Parquet file or folder each.
TABLE_NAMES = (
    "activities",
    "activity_uploads",
    "daily_stats",
    "daily_summary",
    "daily_bundles",
    "bp_payloads",
    "devices",
    "gear",
    "gear_links",
    "activity_types",
    "workouts",
    "activity_edits",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One exported table as a DataFrame; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
