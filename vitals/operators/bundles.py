"""Daily bundles: body composition and fitness age payloads keyed ``<kind>_<YYYY-MM-DD>``.

A bundle is parsed once into ``map<string,string>`` (each value keeps its
JSON text), exploded into one row per kind and day, and the day is taken from
the key. Bundles overlap and are re-sent, so each (athlete, day) or (athlete,
weigh-in) keeps the entry of the latest received bundle, chosen with a
grouped ``max_by`` keyed by ``(received_at, bundle_id)``; the typed payload
is parsed only after that reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.functions import first_present, parse_instant, round_half_up
from vitals.operators.daily import date_spine
from vitals.operators.kpis import as_date

# Bundle keys: the payload kind, an underscore and the ISO day it covers.
KEY_PATTERN = r"^(body_comp|fitness_age)_(\d{4}-\d{2}-\d{2})$"

FITNESS_COMPONENT = T.StructType(
    [
        T.StructField("value", T.DoubleType()),
        T.StructField("targetValue", T.DoubleType()),
        T.StructField("improvementValue", T.DoubleType()),
        T.StructField("potentialAge", T.DoubleType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("stale", T.BooleanType()),
        T.StructField("lastMeasurementDate", T.DateType()),
        T.StructField("numOfWeeksForIm", T.IntegerType()),
    ]
)

FITNESS_AGE_SCHEMA = T.StructType(
    [
        T.StructField("chronologicalAge", T.DoubleType()),
        T.StructField("fitnessAge", T.DoubleType()),
        T.StructField("achievableFitnessAge", T.DoubleType()),
        T.StructField("previousFitnessAge", T.DoubleType()),
        T.StructField("components", T.MapType(T.StringType(), FITNESS_COMPONENT)),
        T.StructField("lastUpdated", T.StringType()),
    ]
)

# Fields a weigh-in may carry its id in, in the order they are tried.
WEIGH_IN_ID_FIELDS = ("samplePk", "id", "weightPk", "pk", "weightId", "uuid")
# Fields a weigh-in may carry its time in, in the order they are tried.
WEIGH_IN_TIME_FIELDS = ("timestampGMT", "timestamp", "date")

WEIGH_IN = T.StructType(
    [
        *[T.StructField(f, T.StringType()) for f in WEIGH_IN_ID_FIELDS],
        T.StructField("calendarDate", T.StringType()),
        *[T.StructField(f, T.StringType()) for f in WEIGH_IN_TIME_FIELDS],
        T.StructField("weight", T.DoubleType()),
        T.StructField("weightValue", T.DoubleType()),
        T.StructField("unitKey", T.StringType()),
        T.StructField("bmi", T.DoubleType()),
        T.StructField("bodyFat", T.DoubleType()),
        T.StructField("bodyWater", T.DoubleType()),
        T.StructField("boneMass", T.DoubleType()),
        T.StructField("muscleMass", T.DoubleType()),
        T.StructField("sourceType", T.StringType()),
    ]
)

BODY_COMP_SCHEMA = T.StructType(
    [
        T.StructField("startDate", T.StringType()),
        T.StructField("endDate", T.StringType()),
        T.StructField("dateWeightList", T.ArrayType(WEIGH_IN)),
    ]
)

FITNESS_AGE_COLUMNS = (
    "athlete_id",
    "date",
    "chronological_age",
    "fitness_age",
    "achievable_fitness_age",
    "previous_fitness_age",
    "youth_bonus",
)

WEIGH_IN_COLUMNS = (
    "athlete_id",
    "sample_id",
    "date",
    "measured_at",
    "weight",
    "unit",
    "bmi",
    "body_fat",
    "body_water",
    "bone_mass_g",
    "muscle_mass_g",
)


def split_daily_bundles(bundles: DataFrame) -> DataFrame:
    """One row per ``body_comp_<date>`` or ``fitness_age_<date>`` key of every parsable bundle.

    ``payload`` is the key's value as JSON text; the date comes from the key.
    """
    parsable = bundles.where(F.json_object_keys("bundle").isNotNull())
    entries = parsable.select(
        "bundle_id",
        "athlete_id",
        "received_at",
        F.explode(F.from_json("bundle", T.MapType(T.StringType(), T.StringType()))).alias("key", "payload"),
    )
    matched = entries.where(F.col("key").rlike(KEY_PATTERN))
    return matched.select(
        "bundle_id",
        "athlete_id",
        "received_at",
        F.regexp_extract("key", KEY_PATTERN, 1).alias("kind"),
        F.regexp_extract("key", KEY_PATTERN, 2).try_cast("date").alias("date"),
        "payload",
    ).where(F.col("date").isNotNull())


def _latest_entries(entries: DataFrame, kind: str) -> DataFrame:
    """Per athlete and day, the ``kind`` entry of the latest received bundle (then larger id)."""
    order = F.struct("received_at", "bundle_id")
    return (
        entries.where(F.col("kind") == kind)
        .groupBy("athlete_id", "date")
        .agg(F.max_by(F.struct("bundle_id", "received_at", "payload"), order).alias("_e"))
        .select("athlete_id", "date", "_e.bundle_id", "_e.received_at", "_e.payload")
    )


def fitness_age_entries(entries: DataFrame) -> DataFrame:
    """The latest fitness-age entry per athlete and day, parsed as ``f``."""
    latest = _latest_entries(entries, "fitness_age")
    return latest.select("athlete_id", "date", F.from_json("payload", FITNESS_AGE_SCHEMA).alias("f"))


def fitness_age_daily(entries: DataFrame) -> DataFrame:
    """Ages per athlete and day and the youth bonus, chronological minus fitness age."""
    f = fitness_age_entries(entries)
    return f.select(
        "athlete_id",
        "date",
        F.col("f.chronologicalAge").alias("chronological_age"),
        F.col("f.fitnessAge").alias("fitness_age"),
        F.col("f.achievableFitnessAge").alias("achievable_fitness_age"),
        F.col("f.previousFitnessAge").alias("previous_fitness_age"),
        (F.col("f.chronologicalAge") - F.col("f.fitnessAge")).alias("youth_bonus"),
    )


def fitness_age_components(entries: DataFrame) -> DataFrame:
    """One row per athlete, day and fitness-age component of the latest entry."""
    f = fitness_age_entries(entries)
    comps = f.select("athlete_id", "date", F.explode("f.components").alias("component", "c"))
    return comps.select(
        "athlete_id",
        "date",
        "component",
        F.col("c.value").alias("value"),
        F.col("c.targetValue").alias("target_value"),
        F.col("c.improvementValue").alias("improvement_value"),
        F.col("c.potentialAge").alias("potential_age"),
        F.col("c.priority").alias("priority"),
        F.col("c.stale").alias("stale"),
        F.col("c.lastMeasurementDate").alias("last_measurement_date"),
    )


def weight_in_kg(raw) -> F.Column:
    """Weights above 1000 are grams: divided by 1000 and rounded half up to one decimal."""
    return F.when(raw > 1000, round_half_up(raw / F.lit(1000.0), 1)).otherwise(raw)


def weigh_in_rows(entries: DataFrame) -> DataFrame:
    """Every weigh-in with an id in the body-composition entries, with its bundle's order columns."""
    body = entries.where(F.col("kind") == "body_comp").select(
        "bundle_id",
        "athlete_id",
        "received_at",
        F.col("date").alias("key_date"),
        F.posexplode(F.from_json("payload", BODY_COMP_SCHEMA).getField("dateWeightList")).alias("pos", "w"),
    )
    def w(field: str) -> F.Column:
        return F.col(f"w.{field}")

    sample_id = first_present(*[w(f) for f in WEIGH_IN_ID_FIELDS])
    raw_weight = F.coalesce(w("weight"), w("weightValue"))
    rows = body.select(
        "bundle_id",
        "received_at",
        "key_date",
        "pos",
        "athlete_id",
        sample_id.alias("sample_id"),
        F.coalesce(w("calendarDate").try_cast("date"), F.col("key_date")).alias("date"),
        parse_instant(first_present(*[w(f) for f in WEIGH_IN_TIME_FIELDS])).alias("measured_at"),
        weight_in_kg(raw_weight).alias("weight"),
        F.coalesce(w("unitKey"), F.lit("kg")).alias("unit"),
        w("bmi").alias("bmi"),
        w("bodyFat").alias("body_fat"),
        w("bodyWater").alias("body_water"),
        w("boneMass").alias("bone_mass_g"),
        w("muscleMass").alias("muscle_mass_g"),
    )
    return rows.where(F.col("sample_id").isNotNull())


def normalize_weigh_ins(entries: DataFrame) -> DataFrame:
    """One row per athlete and weigh-in id, from the latest received bundle holding it."""
    rows = weigh_in_rows(entries)
    order = F.struct("received_at", "bundle_id", "key_date", "pos")
    best = rows.groupBy("athlete_id", "sample_id").agg(
        F.max_by(F.struct(*[c for c in WEIGH_IN_COLUMNS if c not in ("athlete_id", "sample_id")]), order).alias("_w")
    )
    return best.select("athlete_id", "sample_id", *[F.col(f"_w.{c}").alias(c) for c in WEIGH_IN_COLUMNS[2:]])


# Accepted weigh-ins: weight from 30 to 300 inclusive, in kg or lbs; blanks become these defaults.
WEIGHT_RANGE = (30.0, 300.0)
WEIGHT_UNITS = ("kg", "lbs")
DEFAULT_WEIGHT = 85.1
DEFAULT_UNIT = "kg"


def validate_weigh_ins(weigh_ins: DataFrame) -> DataFrame:
    """Each weigh-in with defaults for blanks and the first failing check, or NULL when it passes."""
    weight = F.coalesce(F.col("weight"), F.lit(DEFAULT_WEIGHT))
    unit = F.coalesce(F.col("unit"), F.lit(DEFAULT_UNIT))
    reason = F.when(~weight.between(*WEIGHT_RANGE), F.lit("weight")).when(
        ~F.lower(unit).isin(*WEIGHT_UNITS), F.lit("unit")
    )
    return weigh_ins.select(
        "athlete_id", "sample_id", weight.alias("weight"), unit.alias("unit"), reason.alias("reject_reason")
    )


def body_composition_daily(weigh_ins: DataFrame, start, end) -> DataFrame:
    """Per athlete with weigh-ins and each day from ``start`` to ``end``: the day's mean of each measure."""
    s, e = as_date(start), as_date(end)
    athletes = weigh_ins.select("athlete_id").distinct()
    days = (
        weigh_ins.where(F.col("date").between(F.lit(s), F.lit(e)))
        .groupBy("athlete_id", "date")
        .agg(
            F.count(F.lit(1)).alias("weigh_ins"),
            F.avg("weight").alias("weight"),
            F.avg("bmi").alias("bmi"),
            F.avg("body_fat").alias("body_fat"),
            F.avg("body_water").alias("body_water"),
            F.avg("bone_mass_g").alias("bone_mass_g"),
            F.avg("muscle_mass_g").alias("muscle_mass_g"),
        )
    )
    return date_spine(athletes, s, e).join(days, ["athlete_id", "date"], "left").select(
        "athlete_id",
        "date",
        F.coalesce(F.col("weigh_ins"), F.lit(0)).cast("bigint").alias("weigh_ins"),
        "weight",
        "bmi",
        "body_fat",
        "body_water",
        "bone_mass_g",
        "muscle_mass_g",
    )


__all__ = [
    "BODY_COMP_SCHEMA",
    "FITNESS_AGE_COLUMNS",
    "FITNESS_AGE_SCHEMA",
    "KEY_PATTERN",
    "WEIGH_IN_COLUMNS",
    "body_composition_daily",
    "fitness_age_components",
    "fitness_age_daily",
    "fitness_age_entries",
    "normalize_weigh_ins",
    "split_daily_bundles",
    "validate_weigh_ins",
    "weigh_in_rows",
    "weight_in_kg",
]
