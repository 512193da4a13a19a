"""Dashboard snapshots: each athlete's rows of a view packed into one replaceable document.

A document is ``{athlete_id, view_name, data, updated_at}`` where ``data`` is
the athlete's rows in the view's order, with dates and times as ISO text and
NULL fields kept. Packing is one ``groupBy(athlete_id)`` with
``collect_list`` of small structs, sorted inside the group; a document holds
one athlete's view (a few rows to a few hundred weeks), never a whole table.
Documents are stored as JSON Lines partitioned by view.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.functions import iso_dates
from vitals.sources.json_export import JSON_OPTIONS

# The published views, each with the columns its rows are ordered by and whether descending.
VIEW_ORDER: dict[str, tuple[tuple[str, ...], bool]] = {
    "health_kpis": (("metric",), False),
    "week_progress": (("goal_name",), False),
    "week_history": (("week_start",), True),
}


def pack_documents(
    view: DataFrame,
    view_name: str,
    updated_at: dt.datetime,
    order_by: Sequence[str] | None = None,
    descending: bool | None = None,
) -> DataFrame:
    """One document row per athlete holding the athlete's rows of ``view`` in order.

    An ``updated_at`` without a time zone is in UTC.
    """
    default_order, default_desc = VIEW_ORDER.get(view_name, (("athlete_id",), False))
    order = tuple(order_by or default_order)
    desc = default_desc if descending is None else descending
    value_cols = [c for c in view.columns if c != "athlete_id"]
    row_type = T.StructType([f for f in view.schema.fields if f.name != "athlete_id"])
    row = iso_dates(F.struct(*[F.col(c) for c in value_cols]), row_type)
    keyed = F.struct(F.struct(*[F.col(c) for c in order]).alias("k"), row.alias("r"))
    docs = view.groupBy("athlete_id").agg(F.sort_array(F.collect_list(keyed), asc=not desc).alias("_rows"))
    return docs.select(
        "athlete_id",
        F.lit(view_name).alias("view_name"),
        F.transform("_rows", lambda x: x["r"]).alias("data"),
        F.lit(updated_at if updated_at.tzinfo else updated_at.replace(tzinfo=dt.timezone.utc)).alias("updated_at"),
    )


def write_documents(docs: DataFrame, path: str) -> int:
    """Write documents as JSON Lines partitioned by view; return how many were written."""
    obs = Observation(f"documents_{uuid.uuid4().hex}")
    docs.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").partitionBy("view_name").options(
        **JSON_OPTIONS
    ).json(path)
    return int(obs.get["n"])


def replace_documents(previous: DataFrame | None, new: DataFrame) -> DataFrame:
    """New documents replace those with the same athlete and view; others stay."""
    if previous is None:
        return new
    kept = previous.join(new.select("athlete_id", "view_name"), ["athlete_id", "view_name"], "left_anti")
    return new.unionByName(kept.select(*new.columns), allowMissingColumns=True)


def document_summary(docs: DataFrame) -> DataFrame:
    """One row per document: athlete, view, number of elements in ``data`` and update time."""
    return docs.select(
        "athlete_id", "view_name", F.size("data").cast("int").alias("row_count"), "updated_at"
    )


def read_snapshot(spark: SparkSession, path: str, row_schema: T.StructType) -> DataFrame:
    """Turn the documents in ``path`` back into rows, one per element of ``data``, with its 0-based position.

    A document without ``data`` (or with an empty one) gives no rows.
    """
    schema = T.StructType(
        [
            T.StructField("athlete_id", T.LongType()),
            T.StructField("data", T.ArrayType(row_schema)),
            T.StructField("updated_at", T.TimestampType()),
        ]
    )
    docs = spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
    rows = docs.select("athlete_id", F.posexplode("data").alias("position", "e"))
    return rows.select(
        "athlete_id", F.col("position").cast("int").alias("position"), *[F.col(f"e.{f.name}").alias(f.name) for f in row_schema]
    )


def text_schema(view: DataFrame) -> T.StructType:
    """The element schema of a view's documents: its non-key columns, dates and times as text."""
    fields = []
    for f in view.schema.fields:
        if f.name == "athlete_id":
            continue
        dtype = T.StringType() if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)) else f.dataType
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


__all__ = [
    "VIEW_ORDER",
    "document_summary",
    "pack_documents",
    "read_snapshot",
    "replace_documents",
    "text_schema",
    "write_documents",
]
