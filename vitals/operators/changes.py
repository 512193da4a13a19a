"""Applying requested changes to the activity and gear tables.

Requests arrive as a table of edits. Exact client retries share an
``edit_id`` and count once. Edits apply only to an activity of the same
athlete and in ``(requested_at, edit_id)`` order, so "the last applicable
edit wins" is a grouped ``max_by`` per activity (or link), not a loop. The
changes are reduced to one row per key before they meet the large table,
which keeps the join to one shuffle (or a broadcast Catalyst picks by size).
Every function returns the new table; writing it as a new version is the
caller's step (``vitals.sources.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.functions import blank_to_null, parse_local_timestamp
from vitals.operators.activities import ACTIVITY_COLUMNS

# Defaults for a manual activity's missing fields.
MANUAL_DEFAULTS = {
    "activity_name": "Manual Activity",
    "activity_type": "running",
    "duration_min": 60.0,
    "distance_m": 5000.0,
    "time_zone": "UTC",
}


def present_in(table: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` rows of ``candidates`` that also occur in ``table``.

    The large table is streamed past the candidate keys (a semi-join whose
    build side is the candidates), so when the candidates are small Catalyst
    broadcasts them by measured size and the table is never shuffled; past
    the threshold it falls back to a shuffle join.
    """
    wanted = candidates.select(*keys).distinct()
    return table.select(*keys).join(wanted, keys, "left_semi").distinct()


def append_records(table: DataFrame, new: DataFrame, defaults: dict | None = None) -> DataFrame:
    """``table`` plus ``new`` rows, matched by column name; columns ``new`` lacks take ``defaults`` (else NULL)."""
    filled = new
    for name, value in (defaults or {}).items():
        if name in filled.columns:
            filled = filled.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
        else:
            filled = filled.withColumn(name, F.lit(value))
    typed = filled.select(
        *[
            (F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema.fields
        ]
    )
    return table.unionByName(typed)


def delete_records(table: DataFrame, keys: DataFrame) -> DataFrame:
    """``table`` minus the rows whose key columns (the columns of ``keys``) match a row of ``keys``."""
    return table.join(keys.distinct(), list(keys.columns), "left_anti")


def distinct_edits(edits: DataFrame) -> DataFrame:
    """Edits with exact retries (same ``edit_id``) counted once.

    Retries are exact copies, so a plain ``distinct`` (a hash aggregate on the
    row) removes them; no per-column ``first`` is needed.
    """
    return edits.distinct()


def applicable_edits(edits: DataFrame, activities: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    """Distinct edits of the given actions that name an existing activity of the same athlete."""
    chosen = distinct_edits(edits).where(F.col("action").isin(*actions))
    owned = present_in(activities, chosen, ["activity_id", "athlete_id"])
    return chosen.join(owned, ["activity_id", "athlete_id"], "left_semi")


def _order() -> F.Column:
    return F.struct("requested_at", "edit_id")


def update_activities(activities: DataFrame, edits: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Apply renames and type changes; the last applicable one of each kind wins.

    A blank name, or a type key not in the catalogue, changes nothing and so
    never overrides an earlier valid edit. Both kinds come from one pass over
    the applicable edits and one aggregate per activity.
    """
    e = applicable_edits(edits, activities, ("rename", "retype")).select(
        "activity_id",
        "action",
        "requested_at",
        "edit_id",
        blank_to_null("new_name").alias("_name"),
        F.lower(F.trim("new_type_key")).alias("_want"),
    )
    keys = activity_types.select(F.col("type_key").alias("_key"))
    e = e.join(keys, e._want == keys._key, "left")
    is_rename = (F.col("action") == "rename") & F.col("_name").isNotNull()
    is_retype = (F.col("action") == "retype") & F.col("_key").isNotNull()
    last = e.groupBy("activity_id").agg(
        F.max_by(F.col("_name"), F.when(is_rename, _order())).alias("_new_name"),
        F.max_by(F.col("_key"), F.when(is_retype, _order())).alias("_new_type"),
    )
    out = activities.join(last, "activity_id", "left")
    return out.select(
        *[
            F.coalesce(F.col("_new_name"), F.col("activity_name")).alias(c)
            if c == "activity_name"
            else F.coalesce(F.col("_new_type"), F.col("activity_type")).alias(c)
            if c == "activity_type"
            else F.col(c)
            for c in ACTIVITY_COLUMNS
        ]
    )


def delete_activities(activities: DataFrame, edits: DataFrame) -> DataFrame:
    """Activities minus those a delete request names with the same athlete."""
    doomed = edits.where(F.col("action") == "delete").select("activity_id", "athlete_id").distinct()
    return activities.join(doomed, ["activity_id", "athlete_id"], "left_anti").select(*ACTIVITY_COLUMNS)


def apply_gear_changes(gear_links: DataFrame, edits: DataFrame, activities: DataFrame) -> DataFrame:
    """Links after the last applicable link or unlink per (gear, activity); untouched pairs keep their state."""
    e = applicable_edits(edits, activities, ("link_gear", "unlink_gear")).where(F.col("gear_id").isNotNull())
    last = e.groupBy("gear_id", "activity_id").agg(F.max_by(F.col("action"), _order()).alias("_last"))
    untouched = gear_links.select("gear_id", "activity_id").join(last, ["gear_id", "activity_id"], "left_anti")
    linked = last.where(F.col("_last") == "link_gear").select("gear_id", "activity_id")
    return untouched.unionByName(linked).distinct()


def apply_gear_defaults(defaults: DataFrame, requests: DataFrame, gear: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Default gear per athlete and activity type after all requests, in order of ``requested_at`` and ``request_id``.

    Switching an item on makes it the default, if the athlete owns it and the
    type exists. Switching it off removes it only if it is the default at that
    moment. So the last valid switch-on decides the item (the stored default, if
    there is none), and a later switch-off of that same item removes it.
    """
    key = ["athlete_id", "type_id"]
    order = F.struct("requested_at", "request_id")
    asked = requests.dropDuplicates(["request_id"]).where("action = 'set_default' AND type_id IS NOT NULL AND gear_id IS NOT NULL")
    on = asked.where("coalesce(default_gear, true)").join(gear.select("gear_id", "athlete_id"), ["gear_id", "athlete_id"], "left_semi")
    on = on.join(activity_types.select("type_id"), "type_id", "left_semi").groupBy(*key).agg(F.max(order).alias("_on"), F.max_by("gear_id", order).alias("_gear_id"))
    off = asked.where("NOT default_gear").groupBy(*key, "gear_id").agg(F.max(order).alias("_off"))
    current = defaults.select(*key, "gear_id").distinct().join(on, key, "full").select(*key, F.coalesce("_gear_id", "gear_id").alias("gear_id"), "_on")
    kept = current.join(off, [*key, "gear_id"], "left").where("_off IS NULL OR _off < _on")
    return kept.select(F.col("athlete_id").cast("bigint"), F.col("type_id").cast("bigint"), "gear_id")


def manual_activities(edits: DataFrame) -> DataFrame:
    """Requested manual activities as activity rows, with defaults for missing fields."""
    creates = distinct_edits(edits).where(F.col("action") == "create")
    minutes = F.coalesce(F.col("duration_min"), F.lit(MANUAL_DEFAULTS["duration_min"]))
    return creates.select(
        "edit_id",
        "athlete_id",
        parse_local_timestamp(F.trim("start_local")).alias("start_time"),
        F.coalesce(blank_to_null("new_name"), F.lit(MANUAL_DEFAULTS["activity_name"])).alias("activity_name"),
        F.coalesce(blank_to_null("new_type_key"), F.lit(MANUAL_DEFAULTS["activity_type"])).alias("activity_type"),
        minutes.alias("duration_min"),
        (minutes * F.lit(60.0)).alias("duration_s"),
        F.coalesce(F.col("distance_km") * F.lit(1000.0), F.lit(MANUAL_DEFAULTS["distance_m"])).alias("distance_m"),
        F.coalesce(blank_to_null("time_zone"), F.lit(MANUAL_DEFAULTS["time_zone"])).alias("time_zone"),
    )


def append_manual_activities(activities: DataFrame, manual: DataFrame) -> DataFrame:
    """Activities plus the manual rows under fresh ids."""
    return activities.select(*ACTIVITY_COLUMNS).unionByName(numbered_activities(activities, manual))


def numbered_activities(activities: DataFrame, manual: DataFrame) -> DataFrame:
    """The manual rows as activities with ids that ``activities`` does not use.

    A new id is the largest existing id plus the edit's offset from the
    smallest create edit id: unique, stable across reruns, and computed from
    two scalar aggregates instead of a global row numbering.
    """
    top = activities.agg(F.max("activity_id")).first()[0] or 0
    base = manual.agg(F.min("edit_id")).first()[0] or 0
    return manual.select(
        (F.lit(top) + F.col("edit_id") - F.lit(base) + F.lit(1)).cast("bigint").alias("activity_id"),
        "athlete_id",
        "start_time",
        "activity_name",
        "activity_type",
        "duration_min",
        F.lit(None).cast("bigint").alias("vigorous_minutes"),
        F.lit(None).cast("bigint").alias("moderate_minutes"),
        "duration_s",
        "distance_m",
        F.lit(None).cast("double").alias("calories"),
        F.lit(None).cast("double").alias("average_hr"),
        F.lit(None).cast("bigint").alias("device_id"),
    )


def new_activity_candidates(activities: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Uploaded activities, marked with why a row is rejected (or NULL)."""
    existing_keys = present_in(activities, uploaded, ["athlete_id", "start_time"]).withColumn("_taken", F.lit(True))
    existing_ids = present_in(activities, uploaded, ["activity_id"]).withColumn("_known", F.lit(True))
    c = uploaded.join(existing_keys, ["athlete_id", "start_time"], "left").join(existing_ids, "activity_id", "left")
    return c.withColumn(
        "reject_reason",
        F.when(F.col("_taken"), F.lit("identity_exists")).when(F.col("_known"), F.lit("id_exists")),
    ).drop("_taken", "_known")


def append_new_activities(activities: DataFrame, uploaded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Activities plus the new uploaded ones, and the rejected uploads with their identity.

    A new activity is rejected when its (athlete, start time) is already
    stored (or its id is). Among new rows sharing an identity, the one whose
    first upload arrived first (then the smaller id) is kept. Running it again
    over its own output adds nothing. ``uploaded`` is from ``uploaded_activities``
    and is used several times, so store it first if there are many uploads.
    """
    cand = new_activity_candidates(activities, uploaded)
    fresh = cand.where(F.col("reject_reason").isNull())
    winner = fresh.groupBy("athlete_id", "start_time").agg(
        F.min(F.struct("first_received_at", "activity_id")).getField("activity_id").alias("activity_id")
    )
    kept = fresh.join(winner, ["athlete_id", "start_time", "activity_id"], "left_semi")
    losers = fresh.join(winner, ["athlete_id", "start_time", "activity_id"], "left_anti").withColumn(
        "reject_reason", F.lit("duplicate_upload")
    )
    rejected = cand.where(F.col("reject_reason").isNotNull()).unionByName(losers).select(
        "activity_id", "athlete_id", "start_time", "reject_reason"
    )
    out = activities.select(*ACTIVITY_COLUMNS, F.lit(False).alias("added")).unionByName(
        kept.select(*ACTIVITY_COLUMNS, F.lit(True).alias("added"))
    )
    return out, rejected


__all__ = [
    "MANUAL_DEFAULTS",
    "append_manual_activities",
    "append_records",
    "apply_gear_defaults",
    "append_new_activities",
    "applicable_edits",
    "apply_gear_changes",
    "delete_activities",
    "delete_records",
    "distinct_edits",
    "manual_activities",
    "new_activity_candidates",
    "numbered_activities",
    "present_in",
    "update_activities",
]
