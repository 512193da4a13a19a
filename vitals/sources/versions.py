"""Versioned table folders: a new version is written beside the old ones and becomes visible last.

A Parquet overwrite is not atomic and a job cannot overwrite its own input,
so every replacement goes to a fresh ``v=<label>`` folder. A small pointer
file, written through the Hadoop file system only after the data is
complete, names the current version. Readers follow the pointer and never
see a half-written version; a rerun with the same label rewrites the same
folder with the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitals.session import read_marker, write_marker

POINTER = "_CURRENT"


def version_path(table_dir: str, label: str) -> str:
    return f"{table_dir.rstrip('/')}/v={label}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The folder of the current complete version, or None before the first one."""
    label = read_marker(spark, f"{table_dir.rstrip('/')}/{POINTER}")
    return version_path(table_dir, label.strip()) if label else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, table_dir: str, label: str, publish: bool = True) -> int:
    """Write ``df`` as version ``label`` and return its row count, counted while writing.

    With ``publish`` the pointer moves to the new version once the write has
    finished; otherwise the caller moves it (``publish_version``) when a
    larger unit of work is complete.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(version_path(table_dir, label))
    rows = int(obs.get["rows"])
    if publish:
        publish_version(df.sparkSession, table_dir, label)
    return rows


def replace_table(df: DataFrame, table_dir: str, label: str) -> int:
    """Replace a table with ``df`` as a new version that becomes current once written; returns its rows."""
    return write_version(df, table_dir, label, publish=True)


def write_split(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` in one pass with a folder for each value of the column ``by``, which can be read on their own."""
    df.withColumn("part", F.coalesce(F.col(by).cast("string"), F.lit("none"))).write.partitionBy("part").parquet(path)


def read_split(spark: SparkSession, path: str, value: str = "none") -> DataFrame:
    """The rows that ``write_split`` put apart for one value; ``none`` stands for NULL."""
    return spark.read.parquet(f"{path}/part={value}")


def publish_version(spark: SparkSession, table_dir: str, label: str) -> None:
    """Make version ``label`` the current one."""
    write_marker(spark, f"{table_dir.rstrip('/')}/{POINTER}", label)


__all__ = [
    "POINTER",
    "current_version",
    "publish_version",
    "read_current",
    "read_split",
    "replace_table",
    "version_path",
    "write_split",
    "write_version",
]
