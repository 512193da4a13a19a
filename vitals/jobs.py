"""Ready-to-run jobs over a folder of exported tables.

Each ``run_*`` function takes a ``SparkSession`` and the folder holding the
tables (``<name>.parquet`` each), reads what it needs and returns the result
DataFrame with the default parameters below. They are the entry points a
scheduler or notebook calls; the operators they wrap take DataFrames and
explicit parameters for any other use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitals.operators import activities as acts, training, training_load
from vitals.operators import blood_pressure, bundles, changes, daily, gear, goals, kpis, readings, reports, sessions, uploads, workouts
from vitals.plans import activity_store, refresh
from vitals.session import new_work_dir, use_utc
from vitals.sources import csv_staging, json_export
from vitals.sources.store import TableStore
from vitals.sources.tables import TABLE_NAMES, read_table, table_path
from vitals.sources.versions import read_current, replace_table, write_split
from vitals.streaming import upserts
from vitals.streaming.state import run_available
from vitals.streaming.uploads import UploadIngest, accepted_activities

# Default evaluation point: a Wednesday noon inside the exported period, so
# week-to-date views see a partial week and the KPI periods are full.
AS_OF = dt.datetime(2024, 12, 18, 12, 0, 0)
AS_OF_DATE = AS_OF.date()
# Default reporting range for range-based reports: the last quarter of the exports.
RANGE_START = dt.date(2024, 10, 1)
RANGE_END = dt.date(2024, 12, 31)
# Update time stamped on published documents by default.
UPDATED_AT = dt.datetime(2024, 12, 18, 12, 5, 0)
# Default backfill range: every Sunday of the exported period.
BACKFILL_START = dt.date(2023, 1, 1)
BACKFILL_END = dt.date(2024, 12, 31)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _replaced(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as the new version of a table, and read back from it."""
    folder = new_work_dir(df.sparkSession, name)
    replace_table(df, folder, refresh.run_label(UPDATED_AT))
    return read_current(df.sparkSession, folder)


def _split(df: DataFrame, name: str, by: str) -> DataFrame:
    """``df`` written apart by the values of a column, and read back as a whole."""
    folder = new_work_dir(df.sparkSession, name)
    write_split(df, folder, by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def run_health_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.health_kpis(_t(spark, tables_dir, "daily_stats"), AS_OF_DATE)


def run_kpi_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_dashboard(_t(spark, tables_dir, "daily_stats"), AS_OF_DATE)


def run_kpi_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_trends(run_kpi_dashboard(spark, tables_dir))


def run_health_kpis_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.health_kpis_backfill(_t(spark, tables_dir, "daily_stats"), BACKFILL_START, BACKFILL_END)


def run_population_kpi_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.population_kpi_quantiles(run_health_kpis(spark, tables_dir))


def run_week_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goals.week_progress(_t(spark, tables_dir, "activities"), AS_OF)


def run_week_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goals.week_history(_t(spark, tables_dir, "activities"), AS_OF)


def run_goal_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goals.goal_status(run_week_progress(spark, tables_dir))


def run_history_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goals.history_status(run_week_history(spark, tables_dir), AS_OF)


def _latest_days(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return daily.daily_summary_latest(_t(spark, tables_dir, "daily_summary"), start, end)


def run_daily_summary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the merged days as the new version of the table, and returns them."""
    return _replaced(_latest_days(spark, tables_dir), "daily-summary")


def run_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_totals(_latest_days(spark, tables_dir))


def run_wellness_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.wellness_metrics(_latest_days(spark, tables_dir))


def run_step_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.step_progress(_latest_days(spark, tables_dir))


def run_hydration_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.hydration_progress(_latest_days(spark, tables_dir))


def run_daily_step_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_step_series(_latest_days(spark, tables_dir, RANGE_START, RANGE_END), RANGE_START, RANGE_END)


def run_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.weekly_rollup(
        _latest_days(spark, tables_dir, AS_OF_DATE - dt.timedelta(weeks=52), AS_OF_DATE), _t(spark, tables_dir, "activities"), AS_OF_DATE
    )


def run_latest_body_battery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.latest_body_battery(_latest_days(spark, tables_dir), AS_OF_DATE)


def run_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.activity_summary(_t(spark, tables_dir, "activities"))


def run_resolve_activity_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.resolve_activity_types(_t(spark, tables_dir, "activities"), _t(spark, tables_dir, "activity_types"))


def run_activity_stats_by_parent_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.activity_stats_by_parent_type(
        _t(spark, tables_dir, "activities"), _t(spark, tables_dir, "activity_types"), RANGE_START, RANGE_END, "day"
    )


def run_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.activity_counts(_t(spark, tables_dir, "activities"))


def run_recent_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.recent_activities(_t(spark, tables_dir, "activities"), AS_OF)


def run_latest_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.latest_activity(_t(spark, tables_dir, "activities"), AS_OF)


def run_latest_strength_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.latest_strength_session(_t(spark, tables_dir, "activities"), AS_OF)


def run_duplicate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.duplicate_sessions(_t(spark, tables_dir, "activities"))


def run_device_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.device_usage(_t(spark, tables_dir, "devices"), _t(spark, tables_dir, "activities"))


def run_last_used_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.last_used_device(_t(spark, tables_dir, "devices"))


def run_export_activity_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(acts.export_activity_files(_t(spark, tables_dir, "activities"), RANGE_START, RANGE_END), "export-activity-files", "format")


def run_gear_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gear.gear_usage(
        _t(spark, tables_dir, "gear"), _t(spark, tables_dir, "gear_links"), _t(spark, tables_dir, "activities")
    )


def run_gear_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gear.gear_activities(
        _t(spark, tables_dir, "gear"), _t(spark, tables_dir, "gear_links"), _t(spark, tables_dir, "activities")
    )


def run_preferred_gear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gear.preferred_gear(_t(spark, tables_dir, "gear"))


def run_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.health_report(
        _latest_days(spark, tables_dir), _t(spark, tables_dir, "activities"), _t(spark, tables_dir, "devices"),
        AS_OF_DATE,
    )


def run_quarantine_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(uploads.quarantine_uploads(_t(spark, tables_dir, "activity_uploads")), "quarantine-uploads", "reason")


def run_flatten_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.flatten_activities(_t(spark, tables_dir, "activity_uploads"))


def run_activity_hr_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.activity_hr_zones(_t(spark, tables_dir, "activity_uploads"))


def run_activity_exercise_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.activity_exercise_sets(_t(spark, tables_dir, "activity_uploads"))


def run_latest_strength_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exercise sets of the latest strength session among the stored activities and the new uploads."""
    uploaded = uploads.uploaded_activities(_t(spark, tables_dir, "activity_uploads"))
    known, _rejected = changes.append_new_activities(_t(spark, tables_dir, "activities"), uploaded)
    return uploads.latest_strength_sets(run_activity_exercise_sets(spark, tables_dir), acts.latest_strength_session(known, AS_OF))


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundles.split_daily_bundles(_t(spark, tables_dir, "daily_bundles"))


def run_split_daily_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entries(spark, tables_dir)


def run_fitness_age_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundles.fitness_age_daily(_entries(spark, tables_dir))


def run_fitness_age_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundles.fitness_age_components(_entries(spark, tables_dir))


def run_normalize_weigh_ins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundles.normalize_weigh_ins(_entries(spark, tables_dir))


def run_validate_weigh_ins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(bundles.validate_weigh_ins(run_normalize_weigh_ins(spark, tables_dir)), "validate-weigh-ins", "reject_reason")


def run_body_composition_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundles.body_composition_daily(run_normalize_weigh_ins(spark, tables_dir), RANGE_START, RANGE_END)


def run_build_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = _entries(spark, tables_dir)
    return daily.build_daily_stats(
        _latest_days(spark, tables_dir),
        bundles.normalize_weigh_ins(entries),
        bundles.fitness_age_daily(entries),
    )


def run_kpis_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.health_kpis(run_build_daily_stats(spark, tables_dir), AS_OF_DATE)


def run_flatten_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blood_pressure.flatten_blood_pressure(_t(spark, tables_dir, "bp_payloads"))


def run_validate_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(blood_pressure.validate_blood_pressure(_t(spark, tables_dir, "bp_payloads")), "validate-blood-pressure", "reject_reason")


def run_update_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replaced(changes.update_activities(
        _t(spark, tables_dir, "activities"), _t(spark, tables_dir, "activity_edits"), _t(spark, tables_dir, "activity_types")
    ), "activities")


def run_delete_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replaced(changes.delete_activities(_t(spark, tables_dir, "activities"), _t(spark, tables_dir, "activity_edits")), "activities")


def run_apply_gear_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replaced(changes.apply_gear_changes(
        _t(spark, tables_dir, "gear_links"), _t(spark, tables_dir, "activity_edits"), _t(spark, tables_dir, "activities")
    ), "gear-links")


def run_append_manual_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the requested activities to a new version of the table; returns the requests as they were filled in."""
    manual = changes.manual_activities(_t(spark, tables_dir, "activity_edits"))
    _replaced(changes.append_manual_activities(_t(spark, tables_dir, "activities"), manual), "activities")
    return manual


def _activity_store(spark: SparkSession, tables_dir: str) -> TableStore:
    root = new_work_dir(spark, "activity-store")
    return activity_store.open_store(spark, root, _t(spark, tables_dir, "activities"), _t(spark, tables_dir, "gear_links"))


def run_append_new_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the uploads to a new activity store; returns the stored activities, marked if added."""
    added, _rejected = activity_store.add_uploads(_activity_store(spark, tables_dir), _t(spark, tables_dir, "activity_uploads"))
    return accepted_activities(_t(spark, tables_dir, "activities"), added)


def run_apply_activity_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the log of edits over a new activity store; returns what became of each edit."""
    store = _activity_store(spark, tables_dir)
    return activity_store.apply_activity_edits(store, _t(spark, tables_dir, "activity_edits"), _t(spark, tables_dir, "activity_types"))


def run_clone_workouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workouts.clone_workouts(_t(spark, tables_dir, "workouts"), AS_OF)


def run_export_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes activities as JSON Lines under the shared working folder; returns the write summary."""
    out = new_work_dir(spark, "json-lines")
    rows, keys = json_export.export_json_lines(_t(spark, tables_dir, "activities"), out)
    return spark.createDataFrame([(rows, keys)], "rows_written bigint, keys_per_line int")


def run_export_staging_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every exported table to a CSV staging folder; returns rows written per table."""
    out = new_work_dir(spark, "staging")
    counts = csv_staging.export_staging_csv({n: _t(spark, tables_dir, n) for n in TABLE_NAMES}, out)
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def run_publish_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the three dashboard views as documents; returns one summary row per document."""
    root = new_work_dir(spark, "snapshots")
    views = refresh.evaluate_views(_t(spark, tables_dir, "daily_stats"), _t(spark, tables_dir, "activities"), AS_OF)
    return refresh.publish_snapshots(spark, views, root, refresh.run_label(UPDATED_AT), UPDATED_AT)


def run_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a full refresh into a new folder; returns rows written per loaded table."""
    root = new_work_dir(spark, "refresh")
    loaded = refresh.refresh_run(spark, {n: _t(spark, tables_dir, n) for n in TABLE_NAMES}, root, AS_OF, UPDATED_AT)
    return spark.createDataFrame(loaded, "table_name string, rows_written bigint")


def run_upload_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the upload table into the activities table under a new folder; returns the final table."""
    base = _t(spark, tables_dir, "activities")
    ingest = UploadIngest(new_work_dir(spark, "upload-stream"))
    run_available(ingest.start(spark, table_path(tables_dir, "activity_uploads"), base))
    return ingest.result(spark, base)


def run_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the uploads, republishing goals after each batch; returns week progress over the result."""
    base = _t(spark, tables_dir, "activities")
    ingest = UploadIngest(new_work_dir(spark, "refresh-stream"))
    run_available(ingest.start(spark, table_path(tables_dir, "activity_uploads"), base, publish_as_of=AS_OF))
    return goals.week_progress(ingest.result(spark, base).drop("added"), AS_OF)


def _upsert(spark: SparkSession, tables_dir: str, spec: upserts.Upsert, table: str) -> DataFrame:
    stream = upserts.UpsertStream(spec, new_work_dir(spark, f"{spec.name}-stream"))
    schema = _t(spark, tables_dir, table).schema
    run_available(stream.start(spark, table_path(tables_dir, table), schema))
    return stream.result(spark)


def run_bundle_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, upserts.FITNESS_AGE, "daily_bundles")


def run_weigh_in_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, upserts.WEIGH_INS, "daily_bundles")


def run_bp_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, upserts.BLOOD_PRESSURE, "bp_payloads")


def sql_params() -> dict[str, str]:
    """The default job parameters as SQL literal text."""
    return {
        "as_of": AS_OF.strftime("%Y-%m-%d %H:%M:%S"),
        "as_of_date": AS_OF_DATE.isoformat(),
        "week_start": goals.monday_of(AS_OF).isoformat(),
        "range_start": RANGE_START.isoformat(),
        "range_end": RANGE_END.isoformat(),
        "backfill_start": BACKFILL_START.isoformat(),
        "backfill_end": BACKFILL_END.isoformat(),
        "updated_at": UPDATED_AT.strftime("%Y-%m-%d %H:%M:%S"),
    }


def run_weekly_training_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_load.weekly_training_load(_t(spark, tables_dir, "activities"), AS_OF)


def run_active_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.select_goals_by_status(_t(spark, tables_dir, "goals"), "active", AS_OF)


def run_personal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acts.personal_records(_t(spark, tables_dir, "activities"), _t(spark, tables_dir, "activity_types"), AS_OF)


def run_apply_gear_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (_t(spark, tables_dir, name) for name in ("gear_defaults", "athlete_requests", "gear", "activity_types"))
    return _replaced(changes.apply_gear_defaults(*tables), "gear-defaults")


def run_resolve_training_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.resolve_training_plans(_t(spark, tables_dir, "athlete_requests"), _t(spark, tables_dir, "training_plans"))


def run_merge_duplicate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges repeated sessions in a new activity store; returns all sessions with their copies and gear."""
    return activity_store.merge_duplicate_sessions(_activity_store(spark, tables_dir))


def run_challenge_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.challenge_standings(_t(spark, tables_dir, "activities"), _t(spark, tables_dir, "activity_types"), AS_OF)


def run_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.missing_days(_t(spark, tables_dir, "daily_summary"), _entries(spark, tables_dir), AS_OF_DATE)


def run_unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.unusual_readings(_t(spark, tables_dir, "daily_stats"), AS_OF_DATE)


def run_training_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.training_response(_t(spark, tables_dir, "activities"), _t(spark, tables_dir, "daily_stats"), AS_OF_DATE)
