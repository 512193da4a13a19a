"""Activity reports: summary lines, type resolution, statistics, pages, latest sessions, devices and exports.

Per-athlete "latest" picks are grouped ``max`` over a struct led by the
ordering columns (hash aggregate, partial on the map side). Pages and the
strength lookback use ``row_number`` with a rank filter, which Spark turns
into a per-partition group limit before the shuffle, so a shared account
holding a large share of the rows sends only its top rows per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions import local_time, to_km, to_minutes
from vitals.operators.goals import as_timestamp
from vitals.operators.kpis import as_date
from vitals.sources.layout import prune_months

ACTIVITY_COLUMNS = (
    "activity_id",
    "athlete_id",
    "start_time",
    "activity_name",
    "activity_type",
    "duration_min",
    "vigorous_minutes",
    "moderate_minutes",
    "duration_s",
    "distance_m",
    "calories",
    "average_hr",
    "device_id",
)

# Export formats and the file extension each one is written with.
EXPORT_EXTENSIONS = {"GPX": "gpx", "TCX": "tcx", "ORIGINAL": "zip", "CSV": "csv", "KML": "kml"}


def activity_summary(activities: DataFrame) -> DataFrame:
    """The report's summary line per activity, with its defaults for missing values."""
    return activities.select(
        "activity_id",
        "athlete_id",
        F.coalesce(F.col("activity_name"), F.lit("Unknown Activity")).alias("name"),
        F.coalesce(F.col("activity_type"), F.lit("Unknown")).alias("type"),
        F.to_date("start_time").alias("date"),
        to_minutes("duration_s").alias("minutes"),
        to_km("distance_m").alias("km"),
        F.coalesce(F.col("calories"), F.lit(0.0)).alias("calories"),
        F.coalesce(F.col("average_hr"), F.lit(0.0)).alias("average_hr"),
    )


def resolved_types(activity_types: DataFrame) -> DataFrame:
    """The type catalogue with each type's parent; a top-level type is its own parent."""
    parents = activity_types.select(
        F.col("type_id").alias("_pid"), F.col("type_key").alias("parent_type_key")
    )
    t = activity_types.select(
        "type_id", "type_key", F.coalesce(F.col("parent_type_id"), F.col("type_id")).alias("parent_type_id")
    )
    return t.join(parents, t.parent_type_id == parents._pid, "left").drop("_pid")


def resolve_activity_types(activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Each activity with its type id and parent type; an unknown type keeps its row with NULLs.

    The catalogue is a small fixed dimension; Catalyst broadcasts it by its
    measured size and falls back to a shuffle join past the threshold.
    """
    types = resolved_types(activity_types)
    a = activities.select("activity_id", "athlete_id", "activity_type", F.lower("activity_type").alias("_key"))
    return a.join(types, a._key == types.type_key, "left").select(
        "activity_id", "athlete_id", "activity_type", "type_id", "type_key", "parent_type_id", "parent_type_key"
    )


def activity_stats_by_parent_type(
    activities: DataFrame, activity_types: DataFrame, start, end, grain: str = "range"
) -> DataFrame:
    """Count, total duration and distance per athlete, parent type and day (or the whole range)."""
    if grain not in ("day", "range"):
        raise ValueError("grain is 'day' or 'range'")
    inside = between_dates(activities, start, end)
    s = as_date(start)
    types = resolved_types(activity_types).select("type_key", "parent_type_key")
    a = inside.select(
        "athlete_id", "start_time", "duration_s", "distance_m", F.lower("activity_type").alias("_key")
    )
    joined = a.join(types, a._key == types.type_key, "left")
    period = F.to_date("start_time") if grain == "day" else F.lit(s)
    return joined.groupBy(
        "athlete_id",
        period.alias("period_start"),
        F.coalesce(F.col("parent_type_key"), F.lit("unknown")).alias("parent_type_key"),
    ).agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("duration_s"), F.lit(0.0)).alias("duration_s"),
        F.coalesce(F.sum("distance_m"), F.lit(0.0)).alias("distance_m"),
    )


def personal_records(activities: DataFrame, activity_types: DataFrame, as_of) -> DataFrame:
    """Per athlete and parent type, the longest distance and duration up to ``as_of`` and the activity that holds each.

    Only values above 0 count. Of equal values the earliest holds the record,
    then the one with the smallest id. Types not in the catalogue count as ``unknown``.
    """
    end = as_timestamp(as_of)
    done = prune_months(activities, None, end).where(F.col("start_time") <= local_time(end))
    types = resolved_types(activity_types).select("type_key", "parent_type_key")
    typed = done.join(types, F.lower("activity_type") == F.col("type_key"), "left")
    measures = F.array(*(F.struct(F.lit(name).alias("record"), F.col(c).alias("value")) for name, c in (("distance", "distance_m"), ("duration", "duration_s"))))
    values = typed.select("athlete_id", F.coalesce("parent_type_key", F.lit("unknown")).alias("parent_type_key"), "start_time", "activity_id", F.inline(measures))
    best = F.min(F.struct((-F.col("value")).alias("less"), "start_time", "activity_id")).alias("best")
    held = values.where((F.col("value") > 0) & ~F.isnan("value")).groupBy("athlete_id", "parent_type_key", "record").agg(best)
    return held.select("athlete_id", "parent_type_key", "record", (-F.col("best.less")).alias("value"), "best.activity_id", "best.start_time")


def activity_counts(activities: DataFrame) -> DataFrame:
    """Activities per athlete, every stored row counted."""
    return activities.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("activities"))


def _newest_first() -> Window:
    return Window.partitionBy("athlete_id").orderBy(F.col("start_time").desc(), F.col("activity_id").desc())


def _days_between_ranks(activities: DataFrame, first: int, last: int) -> DataFrame:
    """Activities of the days that hold each athlete's ranks after ``first`` up to ``last``, newest first.

    ``newer`` counts the athlete's activities on later days. It comes from the
    number of activities per day, so only the days of the page are sorted.
    """
    dated = activities.withColumn("day", F.to_date("start_time"))
    per_day = dated.groupBy("athlete_id", "day").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("athlete_id").orderBy(F.col("day").desc()))
    held = per_day.withColumn("newer", so_far - F.col("n")).where((F.col("newer") < last) & (F.col("newer") + F.col("n") > first))
    return dated.join(held.drop("n"), ["athlete_id", "day"])


def recent_activities(activities: DataFrame, as_of, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of each athlete's activities up to ``as_of``, newest first (ranks offset+1 to offset+limit)."""
    end = as_timestamp(as_of)
    done = prune_months(activities, None, end).where(F.col("start_time") <= local_time(end))
    if offset:
        done = _days_between_ranks(done, offset, offset + limit)
        in_day = Window.partitionBy("athlete_id", "day").orderBy(F.col("start_time").desc(), F.col("activity_id").desc())
        rank = F.col("newer") + F.row_number().over(in_day)
    else:
        rank = F.row_number().over(_newest_first())
    ranked = done.select("athlete_id", rank.cast("int").alias("rank"), "activity_id", "start_time", "activity_name", "activity_type")
    return ranked.where(F.col("rank") <= offset + limit).where(F.col("rank") > offset)


def latest_activity(activities: DataFrame, as_of) -> DataFrame:
    """Each athlete's most recent activity at or before ``as_of`` (ties to the larger id)."""
    end = as_timestamp(as_of)
    best = (
        prune_months(activities, None, end)
        .where(F.col("start_time") <= local_time(end))
        .groupBy("athlete_id")
        .agg(F.max(F.struct("start_time", "activity_id", "activity_name", "activity_type")).alias("_a"))
    )
    return best.select("athlete_id", "_a.activity_id", "_a.start_time", "_a.activity_name", "_a.activity_type")


def latest_strength_session(activities: DataFrame, as_of, lookback: int = 20) -> DataFrame:
    """Among each athlete's ``lookback`` newest activities, the newest strength or training session.

    The limit comes before the type test, so an athlete whose recent rows
    hold none gets no row even when older rows would qualify.
    """
    end = as_timestamp(as_of)
    ranked = prune_months(activities, None, end).where(F.col("start_time") <= local_time(end)).select(
        "athlete_id", "activity_id", "start_time", "activity_type", F.row_number().over(_newest_first()).alias("_rank")
    )
    recent = ranked.where(F.col("_rank") <= lookback)
    t = F.lower("activity_type")
    hits = recent.where(t.contains("strength") | t.contains("training"))
    best = hits.groupBy("athlete_id").agg(F.min(F.struct("_rank", "activity_id", "start_time", "activity_type")).alias("_s"))
    return best.select(
        "athlete_id", "_s.activity_id", "_s.start_time", "_s.activity_type", F.col("_s._rank").cast("int").alias("recent_rank")
    )


def device_label() -> F.Column:
    """A device's name, or ``Device <id>`` when it has none."""
    return F.coalesce(F.col("name"), F.concat(F.lit("Device "), F.col("device_id").cast("string")))


def device_usage(devices: DataFrame, activities: DataFrame) -> DataFrame:
    """Per device: display name, model, software version, activity count and latest start.

    Activities are reduced to one row per device before the join.
    """
    per_device = (
        activities.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("activities"), F.max("start_time").alias("last_start"))
    )
    return devices.join(per_device, "device_id", "left").select(
        "device_id",
        "athlete_id",
        device_label().alias("display_name"),
        "model",
        "software_version",
        F.coalesce(F.col("activities"), F.lit(0)).cast("bigint").alias("activities"),
        "last_start",
    )


def last_used_device(devices: DataFrame) -> DataFrame:
    """Per athlete, the device with the latest ``last_used_at`` (ties to the larger id)."""
    best = (
        devices.where(F.col("last_used_at").isNotNull())
        .groupBy("athlete_id")
        .agg(F.max(F.struct("last_used_at", "device_id", device_label().alias("display_name"))).alias("_d"))
    )
    return best.select("athlete_id", "_d.device_id", "_d.display_name", "_d.last_used_at")


def between_dates(df: DataFrame, start, end, ts_col: str = "start_time") -> DataFrame:
    """Rows whose timestamp falls on a day from ``start`` to ``end`` inclusive."""
    s, e = as_date(start), as_date(end)
    return prune_months(df, s, e).where(
        (F.col(ts_col) >= local_time(dt.datetime.combine(s, dt.time())))
        & (F.col(ts_col) < local_time(dt.datetime.combine(e + dt.timedelta(days=1), dt.time())))
    )


def export_activity_files(activities: DataFrame, start, end, formats: Sequence[str] = tuple(EXPORT_EXTENSIONS)) -> DataFrame:
    """One export entry per activity in the date range and requested format, with its file name.

    ``<start as YYYY-MM-DD HH-MM-SS>_<activity_id>_ACTIVITY.<ext>``; ORIGINAL
    files are zips. Rows without an id are skipped.
    """
    unknown = [f for f in formats if f not in EXPORT_EXTENSIONS]
    if unknown:
        raise ValueError(f"unknown export formats: {unknown}")
    wanted = F.array(*[F.struct(F.lit(f).alias("format"), F.lit(EXPORT_EXTENSIONS[f]).alias("ext")) for f in formats])
    rows = between_dates(activities, start, end).where(F.col("activity_id").isNotNull())
    entries = rows.select("activity_id", "athlete_id", "start_time", F.inline(wanted))
    name = F.concat(
        F.date_format("start_time", "yyyy-MM-dd HH-mm-ss"),
        F.lit("_"),
        F.col("activity_id").cast("string"),
        F.lit("_ACTIVITY."),
        F.col("ext"),
    )
    return entries.select("activity_id", "athlete_id", "format", name.alias("file_name"))


__all__ = [
    "ACTIVITY_COLUMNS",
    "EXPORT_EXTENSIONS",
    "activity_counts",
    "activity_stats_by_parent_type",
    "activity_summary",
    "between_dates",
    "device_label",
    "device_usage",
    "export_activity_files",
    "last_used_device",
    "latest_activity",
    "latest_strength_session",
    "personal_records",
    "recent_activities",
    "resolve_activity_types",
    "resolved_types",
]
