"""The per-athlete health report and the generic report building blocks.

The report is one nested row per athlete: today's summary and health
metrics, the last seven daily rows, the newest activities and the devices.
Each section is reduced to one row per athlete on its own (a bounded list
per athlete: seven days, a page of activities, the athlete's devices) and
left-joined to the roster, so a missing section is empty and never fails
the report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions import format_count, local_time
from vitals.operators.activities import activity_summary, device_label
from vitals.operators.daily import daily_report
from vitals.operators.kpis import as_date
from vitals.sources.snapshots import VIEW_ORDER

# The report shows the five newest activities and the last seven days.
REPORT_ACTIVITIES = 5
REPORT_DAYS = 7


def latest_per_athlete(df: DataFrame, order_by: Sequence[str], key: str = "athlete_id") -> DataFrame:
    """Each athlete's row with the greatest ``order_by`` columns (a grouped ``max`` over a struct)."""
    others = [c for c in df.columns if c != key and c not in order_by]
    best = df.groupBy(key).agg(F.max(F.struct(*order_by, *others)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in [*order_by, *others]])


def activity_children(activities: DataFrame, child: DataFrame) -> DataFrame:
    """Rows of a child table (splits, zones, sets, weather, gear…) that belong to the chosen activities."""
    return child.join(activities.select("activity_id"), "activity_id", "left_semi")


def device_details(devices: DataFrame, child: DataFrame) -> DataFrame:
    """Devices with their settings or readings; the name falls back to ``Device <id>``."""
    return devices.select("device_id", "athlete_id", device_label().alias("display_name"), "model").join(
        child, "device_id", "left"
    )


def daily_rollup(readings: DataFrame, ts_col: str, start, end, aggs: Mapping[str, Column]) -> DataFrame:
    """A daily series of ``readings`` from ``start`` to ``end``: one row per athlete and day with ``aggs``."""
    s, e = as_date(start), as_date(end)
    day = F.to_date(ts_col)
    return (
        readings.where(day.between(F.lit(s), F.lit(e)))
        .groupBy("athlete_id", day.alias("date"))
        .agg(*[c.alias(n) for n, c in aggs.items()])
    )


def ordered(view: DataFrame, view_name: str) -> DataFrame:
    """A published view in its dashboard order: KPIs by metric, goals by name, weeks newest first."""
    cols, desc = VIEW_ORDER[view_name]
    keys = [F.col("athlete_id")] + [F.col(c).desc() if desc else F.col(c).asc() for c in cols]
    return view.orderBy(*keys)


def health_report(latest: DataFrame, activities: DataFrame, devices: DataFrame, as_of) -> DataFrame:
    """One nested report row per athlete known to any source, at ``as_of``."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=REPORT_DAYS - 1)
    day = daily_report(latest)
    today = day.where(F.col("date") == F.lit(end)).select(
        "athlete_id",
        F.struct(
            "steps",
            format_count("steps").alias("steps_text"),
            "goal",
            "goal_pct",
            "band",
            "calories",
            "active_calories",
            "distance_km",
        ).alias("summary"),
        F.struct(
            "sleep_hours", "deep_sleep_hours", "resting_heart_rate", "max_heart_rate", "average_stress", "max_stress"
        ).alias("health"),
    )
    week = (
        day.where(F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("athlete_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("date", "steps", "calories", "distance_km", "sleep_hours", "resting_heart_rate"))
            ).alias("last_days")
        )
    )
    newest = Window.partitionBy("athlete_id").orderBy(F.col("start_time").desc(), F.col("activity_id").desc())
    recent = (
        activities.where(F.col("start_time") < local_time(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= REPORT_ACTIVITIES)
    )
    acts = (
        activity_summary(recent.drop("_rank")).join(recent.select("activity_id", "_rank"), "activity_id")
        .groupBy("athlete_id")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_rank", "activity_id", "name", "type", "date", "minutes", "km", "calories", "average_hr"))),
                lambda x: x.dropFields("_rank"),
            ).alias("recent_activities")
        )
    )
    devs = (
        devices.groupBy("athlete_id")
        .agg(F.sort_array(F.collect_list(F.struct("device_id", device_label().alias("display_name"), "model", "software_version"))).alias("devices"))
    )
    roster = (
        latest.select("athlete_id")
        .unionByName(activities.select("athlete_id"))
        .unionByName(devices.select("athlete_id"))
        .distinct()
    )
    out = roster.join(today, "athlete_id", "left").join(week, "athlete_id", "left").join(acts, "athlete_id", "left").join(
        devs, "athlete_id", "left"
    )
    empty_days = F.array().cast(week.schema["last_days"].dataType)
    empty_acts = F.array().cast(acts.schema["recent_activities"].dataType)
    empty_devs = F.array().cast(devs.schema["devices"].dataType)
    return out.select(
        "athlete_id",
        F.lit(end).alias("report_date"),
        "summary",
        "health",
        F.coalesce("last_days", empty_days).alias("last_days"),
        F.coalesce("recent_activities", empty_acts).alias("recent_activities"),
        F.coalesce("devices", empty_devs).alias("devices"),
    )


__all__ = [
    "REPORT_ACTIVITIES",
    "REPORT_DAYS",
    "activity_children",
    "daily_rollup",
    "device_details",
    "health_report",
    "latest_per_athlete",
    "ordered",
]
