"""Changes to the stored activities that last: replayed edits and newly uploaded sessions.

Activities are stored by month, together with gear links and the log of edits.
A change reads and rewrites only the months that it touches, and all tables
switch to their new versions at once. An edit that is in the log is not applied
again, so repeating a call changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.operators.activities import ACTIVITY_COLUMNS
from vitals.operators.changes import append_new_activities
from vitals.operators.edit_log import OUTCOME_COLUMNS, created_activities, edit_outcomes, edited_activities, edited_links
from vitals.operators.sessions import followed_links, merged_away, merged_sessions, with_copies_and_gear
from vitals.operators.uploads import quarantine_uploads, uploaded_activities
from vitals.session import new_work_dir
from vitals.sources.store import TableStore, months_of

MONTHLY = {"activities": "start_time", "edit_log": "requested_at", "rejected_edits": "requested_at"}


def open_store(spark: SparkSession, root: str, activities: DataFrame, gear_links: DataFrame) -> TableStore:
    """The activity store under ``root``, filled with these tables if it is new."""
    store = TableStore(spark, root, MONTHLY)
    if not store.parts("activities"):
        store.update({"activities": activities.select(*ACTIVITY_COLUMNS), "gear_links": gear_links.select("gear_id", "activity_id")})
    return store


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once, because several results are made from it."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_activity_edits(store: TableStore, edits: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Apply all edits not in the log yet, and return what became of each edit in ``edits``.

    See ``edit_outcomes`` for the columns. Edits that did not apply are also kept
    apart, in ``rejected_edits``. ``in_force`` tells the state after the call that
    applied the edit.
    """
    log, activities = store.read("edit_log"), store.read("activities")
    fresh = edits if log is None else edits.join(log.select("edit_id"), "edit_id", "left_anti").select(edits.columns)
    decided = _kept(edit_outcomes(fresh, activities, activity_types), "edit-outcomes")
    if not decided.isEmpty():
        changed = decided.where("in_force AND action IN ('rename', 'retype', 'delete')").select("activity_id")
        created = created_activities(activities, decided)
        months = sorted({*months_of(activities.join(changed, "activity_id", "left_semi"), "start_time"), *months_of(created, "start_time")})
        outcomes = decided.select(*OUTCOME_COLUMNS, "requested_at")
        requested = months_of(outcomes, "requested_at")
        added = {"edit_log": outcomes, "rejected_edits": outcomes.where("outcome <> 'applied'")}
        for name, rows in added.items():
            earlier = store.read(name, requested)
            added[name] = rows if earlier is None else earlier.unionByName(rows)
        rows = edited_activities(store.read("activities", months), decided).unionByName(created)
        links = edited_links(store.read("gear_links"), decided)
        store.update({"activities": rows, "gear_links": links, **added}, {"activities": months, "edit_log": requested, "rejected_edits": requested})
    return store.read("edit_log").join(edits.select("edit_id").distinct(), "edit_id", "left_semi").select(*OUTCOME_COLUMNS)


def add_uploads(store: TableStore, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append newly uploaded sessions; return them, and the rejected uploads with their reason.

    The rows are those of ``append_new_activities``, which needs only the months
    of the uploads to find an athlete's session at the same time, and the ids of
    all. Files that hold no activity are kept in ``quarantine``.
    """
    flat = _kept(uploaded_activities(uploads), "uploads")
    months = months_of(flat, "start_time")
    around = store.read("activities", months)
    same_id = store.read("activities").join(flat.select("activity_id"), "activity_id", "left_semi")
    known = reduce(DataFrame.unionByName, (around, same_id)).distinct()
    table, rejected = append_new_activities(known, flat)
    added = _kept(table.where("added").drop("added"), "new-activities")
    rejected = _kept(rejected, "rejected-uploads")
    bad = quarantine_uploads(uploads)
    earlier = store.read("quarantine")
    changes = {"quarantine": bad if earlier is None else earlier.union(bad).distinct()}
    touched = months_of(added, "start_time")
    if touched:
        changes["activities"] = store.read("activities", touched).unionByName(added)
    store.update(changes, {"activities": touched})
    return added, rejected


def merge_duplicate_sessions(store: TableStore) -> DataFrame:
    """Merge the activities of each session into one, and return all sessions with their copies and gear.

    Only months that hold repeated sessions are rewritten. Gear links follow the
    kept ids. ``merged_ids`` lists every id ever merged away with the id that
    stands for it now, so a second call changes nothing.
    """
    activities, earlier = store.read("activities"), store.read("merged_ids")
    replaced = _kept(merged_away(activities), "merged-away")
    months = months_of(replaced, "start_time")
    if months or earlier is None:
        ids = replaced.select("activity_id", "kept_id")
        if earlier is not None:
            newest = replaced.select(F.col("activity_id").alias("kept_id"), F.col("kept_id").alias("newest_id"))
            ids = earlier.join(newest, "kept_id", "left").select("activity_id", F.coalesce("newest_id", "kept_id").alias("kept_id")).unionByName(ids)
        changes = {"activities": merged_sessions(store.read("activities", months)), "gear_links": followed_links(store.read("gear_links"), replaced), "merged_ids": ids}
        store.update(changes, {"activities": months})
    return with_copies_and_gear(store.read("activities"), store.read("gear_links"), store.read("merged_ids"))


__all__ = ["MONTHLY", "add_uploads", "apply_activity_edits", "merge_duplicate_sessions", "open_store"]
