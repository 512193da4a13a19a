"""Month partitioning of the fact tables and the filters that let Spark prune it.

Large fact tables are written partitioned by ``month`` (``YYYY-MM`` of the
event date), never by athlete: a month folder holds every athlete's rows of
that month, so folders stay balanced whatever one account does. Spark
cannot infer a filter on ``month`` from a filter on the event time, so the
date-bounded operators call ``prune_months``; on a table without the column
it does nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMN = "month"

# The column each fact table is partitioned on, by table name.
MONTH_SOURCES = {"activities": "start_time", "daily_stats": "date", "daily_summary": "date"}


def with_month(df: DataFrame, time_col: str) -> DataFrame:
    """``df`` plus the ``month`` partition column derived from ``time_col``."""
    return df.withColumn(PARTITION_COLUMN, F.date_format(F.col(time_col), "yyyy-MM"))


def prune_months(df: DataFrame, start: dt.date | dt.datetime | None, end: dt.date | dt.datetime | None) -> DataFrame:
    """Keep only month partitions that can hold rows from ``start`` to ``end`` (either may be open)."""
    if PARTITION_COLUMN not in df.columns:
        return df
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(start.strftime("%Y-%m")))
    if end is not None:
        cond = cond & (F.col(PARTITION_COLUMN) <= F.lit(end.strftime("%Y-%m")))
    return df.where(cond)


def without_month(df: DataFrame) -> DataFrame:
    """``df`` without the partition column, for outputs that keep a table's own columns."""
    return df.drop(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else df


__all__ = ["MONTH_SOURCES", "PARTITION_COLUMN", "prune_months", "with_month", "without_month"]
