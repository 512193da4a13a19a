"""Sessions stored under several activity ids, and monthly standings that count each session once.

A session is all activities of one athlete with the same start time. Merging keeps
the smallest id; every other column takes its first value in the order of the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions import local_time
from vitals.operators.activities import resolved_types
from vitals.operators.goals import as_timestamp
from vitals.sources.layout import prune_months, without_month

SESSION = ("athlete_id", "start_time")
#: Standings are ranked within bands of this many metres, so no task sorts all athletes of a month.
BAND_M = 1000


def repeated_sessions(activities: DataFrame) -> DataFrame:
    """Sessions with two or more activities: their number ``copies``, and the smallest id as ``kept_id``."""
    sessions = activities.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("copies"), F.min("activity_id").alias("kept_id"))
    return sessions.where(F.col("copies") >= 2)


def duplicate_sessions(activities: DataFrame) -> DataFrame:
    """Sessions stored under two or more activity ids, with all their ids.

    Only the activities of such sessions reach the aggregate that lists ids.
    """
    copies = activities.select("activity_id", *SESSION).join(repeated_sessions(activities), [*SESSION])
    ids = F.sort_array(F.collect_list("activity_id")).alias("activity_ids")
    return copies.groupBy(*SESSION, "copies", "kept_id").agg(ids).select(*SESSION, "copies", "activity_ids", "kept_id")


def merged_away(activities: DataFrame) -> DataFrame:
    """Activities that merging removes: ``activity_id``, ``start_time`` and the ``kept_id`` that stands for it."""
    copies = activities.select("activity_id", *SESSION).join(repeated_sessions(activities), [*SESSION])
    return copies.where(F.col("activity_id") != F.col("kept_id")).select("activity_id", "kept_id", "start_time")


def merged_sessions(activities: DataFrame) -> DataFrame:
    """One activity per session, with the columns of ``activities``."""
    columns = without_month(activities).columns
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("activity_id"))).alias(c)
    others = [first(c) for c in columns if c not in ("activity_id", *SESSION)]
    return activities.groupBy(*SESSION).agg(F.min("activity_id").alias("activity_id"), *others).select(columns)


def followed_links(gear_links: DataFrame, replaced: DataFrame) -> DataFrame:
    """Gear links that follow merged activities to the ids kept for them, each pair once."""
    moved = gear_links.join(replaced.select("activity_id", "kept_id"), "activity_id", "left")
    return moved.select("gear_id", F.coalesce("kept_id", "activity_id").alias("activity_id")).distinct()


def with_copies_and_gear(activities: DataFrame, gear_links: DataFrame, replaced: DataFrame) -> DataFrame:
    """Merged activities with the number of ``copies`` each stands for and its ``gear_ids``, ascending."""
    copies = replaced.groupBy(F.col("kept_id").alias("activity_id")).agg((F.count(F.lit(1)) + 1).alias("copies"))
    gear = gear_links.groupBy("activity_id").agg(F.sort_array(F.collect_set("gear_id")).alias("gear_ids"))
    found = activities.join(copies, "activity_id", "left").join(gear, "activity_id", "left")
    none = F.array().cast("array<string>")
    return found.select(*activities.columns, F.coalesce("copies", F.lit(1).cast("bigint")).alias("copies"), F.coalesce("gear_ids", none).alias("gear_ids"))


def challenge_standings(activities: DataFrame, activity_types: DataFrame, as_of) -> DataFrame:
    """All athletes ranked by distance, per month and parent activity type.

    A session stored twice counts once. Distances count in whole metres, from one
    metre on. Athletes with equal sums share a place and the next places are skipped.
    """
    end = as_timestamp(as_of)
    done = prune_months(activities, None, end).where(F.col("start_time") <= local_time(end))
    sessions = merged_sessions(done.select("activity_id", *SESSION, "activity_type", "distance_m"))
    types = resolved_types(activity_types).select("type_key", "parent_type_key")
    typed = sessions.join(types, F.lower("activity_type") == F.col("type_key"))
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    counted = typed.select(month, "parent_type_key", "athlete_id", F.col("distance_m").try_cast("bigint").alias("metres")).where(F.col("metres") >= 1)
    sums = counted.groupBy("month", "parent_type_key", "athlete_id").agg(F.sum("metres").alias("distance_m"), F.count(F.lit(1)).alias("sessions"))
    sums = sums.withColumn("band", F.floor(F.col("distance_m") / BAND_M))

    group = ["month", "parent_type_key"]
    bands = sums.groupBy(*group, "band").agg(F.count(F.lit(1)).alias("inside"))
    down = Window.partitionBy(*group).orderBy(F.col("band").desc())
    all_bands = Window.partitionBy(*group)
    bands = bands.select(*group, "band", (F.sum("inside").over(down) - F.col("inside")).alias("ahead"), F.sum("inside").over(all_bands).alias("athletes"))
    in_band = F.rank().over(Window.partitionBy(*group, "band").orderBy(F.col("distance_m").desc()))
    ranked = sums.withColumn("in_band", in_band).join(bands, [*group, "band"])
    return ranked.select(*group, "athlete_id", "distance_m", "sessions", (F.col("ahead") + F.col("in_band")).alias("place"), "athletes")


__all__ = [
    "challenge_standings",
    "duplicate_sessions",
    "followed_links",
    "merged_away",
    "merged_sessions",
    "repeated_sessions",
    "with_copies_and_gear",
]
