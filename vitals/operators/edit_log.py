"""Replaying the log of requested edits: what becomes of each one, and the tables after all of them.

Edits apply in order of ``requested_at`` and then ``edit_id``. An edit can fail
only by its own fields or because its activity is missing or was deleted before,
so the first deletion of each activity decides the rest, and no edit has to wait
for another one's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.functions import blank_to_null, parse_local_timestamp
from vitals.operators.activities import ACTIVITY_COLUMNS
from vitals.operators.changes import manual_activities, numbered_activities, present_in

ACTIONS = ("rename", "retype", "delete", "link_gear", "unlink_gear", "create")
OUTCOME_COLUMNS = ("edit_id", "athlete_id", "activity_id", "action", "outcome", "in_force")


def _order() -> Column:
    return F.struct("requested_at", "edit_id")


def edit_outcomes(edits: DataFrame, activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Each distinct edit with its ``outcome`` and whether it is still ``in_force`` after all others.

    The outcome is ``applied`` or the first reason why not: ``unknown_action``,
    ``unknown_activity`` (none of that athlete has the id, or it was deleted
    before), ``no_name``, ``unknown_type``, ``no_gear`` or ``no_start``. An
    applied edit is no longer in force once a later one deletes its activity or
    sets the same name, type or gear link again.
    """
    e = edits.dropDuplicates(["edit_id"])
    key = ["activity_id", "athlete_id"]
    owned = present_in(activities, e.where("action <> 'create'"), key).withColumn("_owned", F.lit(True))
    e = e.join(owned, key, "left")
    deleted = e.where("action = 'delete' AND _owned").groupBy(*key).agg(F.min(_order()).alias("_deleted"))
    types = activity_types.select(F.col("type_key").alias("_type_key")).distinct()
    e = e.join(deleted, key, "left").join(types, F.lower(F.trim("new_type_key")) == F.col("_type_key"), "left")
    action = F.col("action")
    gone = F.col("_owned").isNull() | F.coalesce(F.col("_deleted") < _order(), F.lit(False))
    outcome = (
        F.when(~action.isin(*ACTIONS), "unknown_action")
        .when((action != "create") & gone, "unknown_activity")
        .when((action == "rename") & blank_to_null("new_name").isNull(), "no_name")
        .when((action == "retype") & F.col("_type_key").isNull(), "unknown_type")
        .when(action.isin("link_gear", "unlink_gear") & F.col("gear_id").isNull(), "no_gear")
        .when((action == "create") & parse_local_timestamp(F.trim("start_local")).isNull(), "no_start")
        .otherwise("applied")
    )
    sets = F.when(action == "rename", "name").when(action == "retype", "type").when(action.isin("link_gear", "unlink_gear"), F.concat(F.lit("gear "), "gear_id"))
    e = e.withColumn("outcome", outcome).withColumn("_sets", F.when(F.col("outcome") == "applied", sets))
    last = e.where("_sets IS NOT NULL").groupBy("activity_id", "_sets").agg(F.max(_order()).alias("_last"))
    e = e.join(last, ["activity_id", "_sets"], "left")
    lasting = action.isin("create", "delete") | (F.col("_deleted").isNull() & (F.col("_last") == _order()))
    return e.withColumn("in_force", (F.col("outcome") == "applied") & lasting).select(*edits.columns, "outcome", "in_force")


def edited_activities(activities: DataFrame, decided: DataFrame) -> DataFrame:
    """``activities`` after the edits in force, without created ones. ``decided`` is from ``edit_outcomes``."""
    set_by = lambda action, value: F.max(F.when(F.col("action") == action, value))
    changes = decided.where("in_force AND action IN ('rename', 'retype', 'delete')").groupBy("activity_id").agg(
        set_by("rename", blank_to_null("new_name")).alias("_name"),
        set_by("retype", F.lower(F.trim("new_type_key"))).alias("_type"),
        set_by("delete", F.lit(True)).alias("_gone"),
    )
    new = {"activity_name": F.coalesce("_name", "activity_name"), "activity_type": F.coalesce("_type", "activity_type")}
    kept = activities.join(changes, "activity_id", "left").where("_gone IS NULL")
    return kept.select(*(new.get(c, F.col(c)).alias(c) for c in ACTIVITY_COLUMNS))


def created_activities(activities: DataFrame, decided: DataFrame) -> DataFrame:
    """The activities that the edits create, under ids above all in ``activities``."""
    return numbered_activities(activities, manual_activities(decided.where("action = 'create' AND in_force")))


def edited_links(gear_links: DataFrame, decided: DataFrame) -> DataFrame:
    """``gear_links`` after the edits in force. A deleted activity loses its links."""
    gear = decided.where("in_force AND action IN ('link_gear', 'unlink_gear')").select("gear_id", "activity_id", "action")
    gone = decided.where("in_force AND action = 'delete'").select("activity_id")
    kept = gear_links.select("gear_id", "activity_id").distinct().join(gear, ["gear_id", "activity_id"], "left_anti").join(gone, "activity_id", "left_anti")
    return kept.select("gear_id", "activity_id").union(gear.where("action = 'link_gear'").select("gear_id", "activity_id"))


__all__ = ["ACTIONS", "OUTCOME_COLUMNS", "created_activities", "edit_outcomes", "edited_activities", "edited_links"]
