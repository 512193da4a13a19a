"""Uploaded activity files: quarantine, parsing to activity rows, heart-rate zones and exercise sets.

Each payload is one JSON object. It is parsed once with a declared schema
(``from_json``, JVM-side); ids and intensity minutes are read as text so that
a fractional or non-numeric value can be told apart from a missing one. When
several uploads carry one activity, the one received last wins, chosen with a
grouped ``max`` over a struct led by ``(received_at, upload_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.operators.activities import ACTIVITY_COLUMNS

_EXERCISE_SET = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("reps", T.IntegerType()),
        T.StructField("sets", T.IntegerType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("maxWeight", T.DoubleType()),
    ]
)

# The fields of an uploaded activity that the jobs read. Ids and intensity
# minutes are text so that their form can be checked.
ACTIVITY_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("activityId", T.StringType()),
        T.StructField("ownerId", T.StringType()),
        T.StructField("activityName", T.StringType()),
        T.StructField("startTimeLocal", T.StringType()),
        T.StructField("startTimeGMT", T.StringType()),
        T.StructField(
            "activityType",
            T.StructType(
                [
                    T.StructField("typeId", T.IntegerType()),
                    T.StructField("typeKey", T.StringType()),
                    T.StructField("parentTypeId", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("distance", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("elapsedDuration", T.DoubleType()),
        T.StructField("movingDuration", T.DoubleType()),
        T.StructField("averageSpeed", T.DoubleType()),
        T.StructField("maxSpeed", T.DoubleType()),
        T.StructField("calories", T.DoubleType()),
        T.StructField("averageHR", T.DoubleType()),
        T.StructField("avgHR", T.DoubleType()),
        T.StructField("maxHR", T.DoubleType()),
        T.StructField("steps", T.LongType()),
        T.StructField("deviceId", T.LongType()),
        T.StructField("lapCount", T.IntegerType()),
        T.StructField("beginTimestamp", T.LongType()),
        T.StructField("moderateIntensityMinutes", T.StringType()),
        T.StructField("vigorousIntensityMinutes", T.StringType()),
        T.StructField("differenceBodyBattery", T.IntegerType()),
        *[T.StructField(f"hrTimeInZone_{z}", T.DoubleType()) for z in range(1, 6)],
        T.StructField("summarizedExerciseSets", T.ArrayType(_EXERCISE_SET)),
    ]
)

# Quarantine reasons, in the order they are tested.
REASONS = ("not_json", "missing_id", "missing_owner", "missing_start")

_LOCAL_START = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def integer_text(c: Column) -> Column:
    """Text holding a whole number (no fraction, no exponent) as bigint, else NULL."""
    return F.when(F.trim(c).rlike(r"^-?\d+$"), F.trim(c).try_cast("bigint"))


def whole_number(c: Column) -> Column:
    """A number given as text, as bigint when it is whole (12 or 12.0), else NULL."""
    d = F.trim(c).try_cast("double")
    return F.when(d.isNotNull() & (d == F.round(d, 0)), d.try_cast("bigint"))


def local_start(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (space or ``T``) as ``timestamp_ntz``; any other form gives NULL."""
    return F.when(c.rlike(_LOCAL_START), F.regexp_replace(c, "T", " ").try_cast(T.TimestampNTZType()))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Every upload with its parsed payload ``p``, typed ids, start time and quarantine ``reason``."""
    p = F.from_json(F.col("payload"), ACTIVITY_PAYLOAD_SCHEMA)
    parsed = uploads.select(
        "upload_id",
        "received_at",
        # In brackets, anything after the object makes the text invalid or a second element.
        (F.json_object_keys("payload").isNotNull() & F.coalesce(F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1, F.lit(False))).alias("_is_object"),
        p.alias("p"),
    )
    aid = integer_text(F.col("p.activityId"))
    owner = integer_text(F.col("p.ownerId"))
    start = local_start(F.col("p.startTimeLocal"))
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(aid.isNull(), F.lit("missing_id"))
        .when(owner.isNull(), F.lit("missing_owner"))
        .when(start.isNull(), F.lit("missing_start"))
    )
    return parsed.select(
        "upload_id",
        "received_at",
        reason.alias("reason"),
        aid.alias("activity_id"),
        owner.alias("athlete_id"),
        start.alias("start_time"),
        "p",
    )


def quarantine_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that cannot become an activity, each with its first failing reason."""
    return parse_uploads(uploads).where(F.col("reason").isNotNull()).select("upload_id", "received_at", "reason")


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that pass quarantine, parsed."""
    return parse_uploads(uploads).where(F.col("reason").isNull()).drop("reason")


def latest_uploads(accepted: DataFrame) -> DataFrame:
    """Per activity id, the row received last (then the larger upload id), and when the first one arrived.

    Select the fields needed before, so that no more than these are shuffled.
    """
    others = [c for c in accepted.columns if c not in ("activity_id", "received_at", "upload_id")]
    best = F.max(F.struct("received_at", "upload_id", *others)).alias("_u")
    latest = accepted.groupBy("activity_id").agg(best, F.min("received_at").alias("first_received_at"))
    return latest.select("activity_id", "_u.*", "first_received_at")


def activity_columns(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed uploads (with ``activity_id``, ``athlete_id``, ``start_time`` and ``p``) to canonical
    activity columns, plus the ``keep`` columns as they are."""
    return parsed.select(
        *keep,
        "activity_id",
        "athlete_id",
        "start_time",
        F.col("p.activityName").alias("activity_name"),
        F.col("p.activityType.typeKey").alias("activity_type"),
        (F.col("p.duration") / F.lit(60.0)).alias("duration_min"),
        whole_number(F.col("p.vigorousIntensityMinutes")).alias("vigorous_minutes"),
        whole_number(F.col("p.moderateIntensityMinutes")).alias("moderate_minutes"),
        F.col("p.duration").alias("duration_s"),
        F.col("p.distance").alias("distance_m"),
        F.col("p.calories").alias("calories"),
        F.coalesce(F.col("p.averageHR"), F.col("p.avgHR")).alias("average_hr"),
        F.col("p.deviceId").alias("device_id"),
    )


def uploaded_activities(uploads: DataFrame) -> DataFrame:
    """``flatten_activities`` with ``first_received_at``, when the activity's first upload arrived."""
    rows = activity_columns(accepted_uploads(uploads), keep=("received_at", "upload_id"))
    return latest_uploads(rows).select(*ACTIVITY_COLUMNS, "first_received_at")


def flatten_activities(uploads: DataFrame) -> DataFrame:
    """One canonical activity row per distinct activity id in the accepted uploads."""
    return uploaded_activities(uploads).select(*ACTIVITY_COLUMNS)


def activity_hr_zones(uploads: DataFrame) -> DataFrame:
    """One row per activity and heart-rate zone present in its latest upload, with the seconds in it."""
    zones = F.array(
        *[F.struct(F.lit(z).alias("zone"), F.col(f"p.hrTimeInZone_{z}").alias("seconds")) for z in range(1, 6)]
    )
    read = accepted_uploads(uploads).select("activity_id", "received_at", "upload_id", "athlete_id", zones.alias("zones"))
    return latest_uploads(read).select("activity_id", "athlete_id", F.inline("zones")).where(F.col("seconds").isNotNull())


def activity_exercise_sets(uploads: DataFrame) -> DataFrame:
    """One row per summarized exercise set of each activity's latest upload, in list order."""
    read = accepted_uploads(uploads).select("activity_id", "received_at", "upload_id", "athlete_id", F.col("p.summarizedExerciseSets").alias("exercises"))
    sets = latest_uploads(read).select("activity_id", "athlete_id", F.posexplode("exercises").alias("position", "s"))
    return sets.select(
        "activity_id",
        "athlete_id",
        F.col("position").cast("int").alias("position"),
        F.col("s.category").alias("category"),
        F.col("s.reps").alias("reps"),
        F.col("s.sets").alias("sets"),
        F.col("s.volume").alias("volume"),
        F.col("s.duration").alias("duration_ms"),
        F.col("s.maxWeight").alias("max_weight_g"),
    )


def latest_strength_sets(exercise_sets: DataFrame, strength_sessions: DataFrame) -> DataFrame:
    """The exercise sets of the chosen strength sessions only."""
    return exercise_sets.join(strength_sessions.select("activity_id"), "activity_id", "left_semi")


__all__ = [
    "ACTIVITY_PAYLOAD_SCHEMA",
    "REASONS",
    "accepted_uploads",
    "activity_columns",
    "activity_exercise_sets",
    "activity_hr_zones",
    "flatten_activities",
    "integer_text",
    "latest_strength_sets",
    "latest_uploads",
    "local_start",
    "parse_uploads",
    "quarantine_uploads",
    "uploaded_activities",
    "whole_number",
]
