"""Blood-pressure fetches: one row per reading, its label, and range checks.

Fetch windows overlap, so a reading (its ``version`` is the entry id) comes
back in several fetches; the copy from the latest fetch wins, chosen with a
grouped ``max_by`` keyed by ``(fetched_at, fetch_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.functions import parse_local_timestamp

BP_COLUMNS = (
    "athlete_id",
    "entry_id",
    "date",
    "measured_at",
    "systolic",
    "diastolic",
    "pulse",
    "notes",
    "label",
)

# Accepted ranges, inclusive, tested in this order; blanks default to 120/80 pulse 60.
BP_RANGES = (("systolic", 50, 300), ("diastolic", 30, 200), ("pulse", 30, 250))
BP_DEFAULTS = {"systolic": 120, "diastolic": 80, "pulse": 60}


def measurements(bp_payloads: DataFrame) -> DataFrame:
    """Every measurement of every summary of every fetch, with the fetch's order columns."""
    summaries = bp_payloads.select(
        "fetch_id", "athlete_id", "fetched_at", F.explode("measurementSummaries").alias("s")
    )
    rows = summaries.select(
        "fetch_id", "athlete_id", "fetched_at", F.col("s.startDate").alias("start_date"),
        F.explode("s.measurements").alias("m"),
    )
    local = F.col("m.measurementTimestampLocal")
    has_local = local.isNotNull() & (local != "")
    return rows.select(
        "fetch_id",
        "athlete_id",
        "fetched_at",
        F.col("m.version").alias("entry_id"),
        F.when(has_local, F.substring_index(local, "T", 1).try_cast("date"))
        .otherwise(F.col("start_date"))
        .alias("date"),
        parse_local_timestamp(local).alias("measured_at"),
        F.col("m.systolic").alias("systolic"),
        F.col("m.diastolic").alias("diastolic"),
        F.col("m.pulse").alias("pulse"),
        F.col("m.notes").alias("notes"),
        local.alias("local_text"),
    )


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def reading_label() -> Column:
    """``<systolic>/<diastolic>``, then ``pulse <p>``, ``at <local time>`` and ``(<notes>)`` when present."""
    local = F.col("local_text")
    notes = F.col("notes")
    return F.concat_ws(
        " ",
        F.concat(F.col("systolic").cast("string"), F.lit("/"), F.col("diastolic").cast("string")),
        F.when(_present(F.col("pulse")), F.concat(F.lit("pulse "), F.col("pulse").cast("string"))),
        F.when(local.isNotNull() & (local != ""), F.concat(F.lit("at "), local)),
        F.when(notes.isNotNull() & (notes != ""), F.concat(F.lit("("), notes, F.lit(")"))),
    )


def latest_copy(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Per athlete and entry, the copy from the latest fetch (then the larger fetch id)."""
    best = rows.groupBy("athlete_id", "entry_id").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("_r")
    )
    return best.select("athlete_id", "entry_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def complete_readings(bp_payloads: DataFrame) -> DataFrame:
    """Measurements with a non-zero id, systolic and diastolic and a known date, labelled."""
    m = measurements(bp_payloads)
    kept = m.where(
        _present(F.col("entry_id")) & _present(F.col("systolic")) & _present(F.col("diastolic")) & F.col("date").isNotNull()
    )
    return kept.withColumn("label", reading_label())


def flatten_blood_pressure(bp_payloads: DataFrame) -> DataFrame:
    """One row per athlete and reading, from the latest fetch, with its date and display label."""
    return latest_copy(complete_readings(bp_payloads), list(BP_COLUMNS[2:]))


def validate_blood_pressure(bp_payloads: DataFrame) -> DataFrame:
    """Every reading with an id, blanks defaulted, and the first range it fails (NULL when it passes)."""
    m = measurements(bp_payloads).where(_present(F.col("entry_id")))
    latest = latest_copy(m, ["systolic", "diastolic", "pulse"])
    values = {k: F.coalesce(F.col(k), F.lit(v)).cast("int") for k, v in BP_DEFAULTS.items()}
    reason = None
    for name, lo, hi in BP_RANGES:
        fails = ~values[name].between(lo, hi)
        reason = F.when(fails, F.lit(name)) if reason is None else reason.when(fails, F.lit(name))
    return latest.select(
        "athlete_id",
        "entry_id",
        values["systolic"].alias("systolic"),
        values["diastolic"].alias("diastolic"),
        values["pulse"].alias("pulse"),
        reason.alias("reject_reason"),
    )


__all__ = [
    "BP_COLUMNS",
    "BP_DEFAULTS",
    "BP_RANGES",
    "complete_readings",
    "flatten_blood_pressure",
    "latest_copy",
    "measurements",
    "reading_label",
    "validate_blood_pressure",
]
