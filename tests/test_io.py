"""Sources and sinks: JSON Lines, the CSV staging area, snapshots and the refresh run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitals.operators.goals import week_progress
from vitals.plans import refresh
from vitals.sources import csv_staging, json_export
from vitals.sources.snapshots import read_snapshot, text_schema
from vitals.sources.versions import read_split, write_split, write_version

TS = dt.datetime
ACTS = (
    "activity_id bigint, athlete_id bigint, start_time timestamp_ntz, activity_name string, activity_type string, "
    "duration_min double, vigorous_minutes bigint"
)
# Names made up for the test: commas, quotes, a newline, Unicode, spaces and NULL.
ROWS = [
    (1, 10, TS(2024, 1, 8, 6, 30), 'Run, "easy"', "running", 30.5, 10),
    (2, 10, TS(2024, 1, 9, 7, 0, 0, 250000), "Line one\nline two", "Strength_Training", 45.0, None),
    (3, 20, TS(2024, 1, 10, 8, 0), "Kōhoku  Pool Swim ", "lap_swimming", None, 3),
    (4, 20, TS(2024, 1, 10, 9, 0), None, "other", 10.0, 0),
    (5, 20, TS(2024, 1, 10, 9, 0), "", "other", 10.0, 0),
]


@pytest.fixture()
def acts(spark):
    return spark.createDataFrame(ROWS, ACTS)


def test_json_lines_round_trip(spark, acts, scratch):
    path = f"{scratch}/json"
    rows, keys = json_export.export_json_lines(acts, path)
    assert (rows, keys) == (5, 7)
    lines = [line for f in sorted(os.listdir(path)) if f.startswith("part") for line in open(f"{path}/{f}", encoding="utf-8")]
    assert len(lines) == 5 and all(line.count('":') == 7 for line in lines)
    assert any('"activity_name":null' in line for line in lines)
    back = json_export.read_json_lines(spark, path, acts.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, acts.collect()), key=str)


def test_csv_staging_round_trip(spark, acts, scratch):
    nested = spark.createDataFrame([(1, [1, 2], {"a": "x"})], "id bigint, xs array<int>, m map<string,string>")
    counts = csv_staging.export_staging_csv({"activities": acts, "nested": nested}, f"{scratch}/stage")
    assert counts == [("activities", 5), ("nested", 1)]
    loaded = {}

    def load(name, df):
        loaded[name] = df
        return write_version(df, f"{scratch}/tables/{name}", "1")

    report = csv_staging.ingest_csv_dir(spark, f"{scratch}/stage", load)
    assert [(t, n) for t, n, _ in report] == [("activities", 5), ("nested", 1)]
    names = {r["activity_id"]: r["activity_name"] for r in loaded["activities"].collect()}
    assert names[1] == 'Run, "easy"' and names[2] == "Line one\nline two" and names[3] == "Kōhoku  Pool Swim "
    assert names[4] is None and names[5] == ""
    assert loaded["activities"].schema == acts.schema
    assert sorted(map(tuple, loaded["activities"].collect())) == ROWS
    assert loaded["nested"].collect()[0]["xs"] == "[1,2]"


def test_rows_written_apart_are_read_on_their_own(spark, acts, scratch):
    write_split(acts, f"{scratch}/apart", "activity_name")
    assert [r.activity_id for r in read_split(spark, f"{scratch}/apart").collect()] == [4]
    write_split(acts, f"{scratch}/types", "activity_type")
    assert sorted(r.activity_id for r in read_split(spark, f"{scratch}/types", "other").collect()) == [4, 5]


def test_header_names_are_normalized():
    assert csv_staging.normalize_names(["a b", "a_b", "a-b", "ok", "é"]) == ["a_b", "a_b_2", "a_b_3", "ok", "_"]


def test_malformed_record_fails_the_load(spark, scratch):
    folder = f"{scratch}/bad"
    os.makedirs(folder)
    with open(f"{folder}/t.csv", "w", encoding="utf-8") as f:
        f.write("x,y\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        csv_staging.ingest_csv_dir(spark, folder, lambda name, df: df.count())


def test_empty_staging_folder_warns(spark, scratch, caplog):
    os.makedirs(f"{scratch}/empty")
    assert csv_staging.ingest_csv_dir(spark, f"{scratch}/empty", lambda n, d: 0) == []
    assert "no staged CSV files" in caplog.text


def test_snapshot_round_trip_follows_document_order(spark, acts, scratch):
    view = week_progress(acts, TS(2024, 1, 10, 12))
    root = f"{scratch}/snap"
    summary = refresh.publish_snapshots(spark, {"week_progress": view}, root, "r1", TS(2024, 1, 10, 12, 5))
    assert {r["row_count"] for r in summary.collect()} == {4}
    back = read_snapshot(spark, refresh.published_path(spark, root, "week_progress"), text_schema(view))
    expected = sorted(
        (r["athlete_id"], r["goal_name"], r["progress"], r["target"],
         r["last_recorded"].strftime("%Y-%m-%dT%H:%M:%S") if r["last_recorded"] else None, r["percentage"])
        for r in view.collect()
    )
    got = sorted((r["athlete_id"], r["goal_name"], r["progress"], r["target"], r["last_recorded"], r["percentage"])
                 for r in back.collect())
    assert got == expected
    order = [r["goal_name"] for r in back.where("athlete_id = 10").orderBy("position").collect()]
    assert order == sorted(order)


def _daily(spark):
    return spark.createDataFrame(
        [(10, dt.date(2024, 1, 9), 45.0, None, 60, 1.0, 20, 80)],
        "athlete_id bigint, date date, vo2_max double, body_fat double, resting_heart_rate bigint, "
        "youth_bonus double, average_stress bigint, sleep_score bigint",
    )


def test_refresh_run_publishes_and_reruns_identically(spark, acts, scratch):
    root = f"{scratch}/refresh"
    as_of, at = TS(2024, 1, 10, 12), TS(2024, 1, 10, 12, 5)
    staged = {"activities": acts, "daily_stats": _daily(spark)}
    first = refresh.refresh_run(spark, staged, root, as_of, at)
    assert first == [("activities", 5), ("daily_stats", 1)]
    run = refresh.current_run(spark, root)
    assert sorted(run.views) == ["health_kpis", "week_history", "week_progress"]
    rows = sorted(map(tuple, refresh.published_elements(spark, root).collect()))
    second = refresh.refresh_run(spark, staged, root, as_of, at)
    again = refresh.current_run(spark, root)
    assert second == first and again.label == run.label and again.folder != run.folder
    assert sorted(map(tuple, refresh.published_elements(spark, root).collect())) == rows


def test_reruns_keep_documents_and_tables_of_earlier_runs(spark, acts, scratch):
    root = f"{scratch}/carried"
    days = [TS(2024, 1, d, 12) for d in (10, 11)]
    refresh.refresh_run(spark, {"activities": acts, "daily_stats": _daily(spark)}, root, days[0], days[0])
    only = acts.where("athlete_id = 20")
    for _ in range(3):
        refresh.refresh_run(spark, {"activities": only}, root, days[1], days[1])
        published = refresh.read_published(spark, root, "week_progress", "athlete_id long, updated_at timestamp")
        assert {(r.athlete_id, r.updated_at.day) for r in published.collect()} == {(10, 10), (20, 11)}
        assert spark.table("daily_stats").count() == 1 and spark.table("activities").count() == 3
    broken = acts.where("athlete_id = 20").selectExpr("*", "assert_true(false) AS v")
    before = refresh.current_run(spark, root)
    with pytest.raises(refresh.LoadFailed):
        refresh.refresh_run(spark, {"activities": broken}, root, days[1], days[1])
    assert refresh.current_run(spark, root) == before


def test_refresh_from_a_folder_of_csv_files(spark, acts, scratch, caplog):
    stage, root = f"{scratch}/csv", f"{scratch}/from-csv"
    as_of = TS(2024, 1, 10, 12)
    # Versions and codes made up for the test.
    devices = spark.createDataFrame([(1, "12.10", "007"), (2, "12.1", ""), (3, None, None)], "device_id long, software_version string, code string")
    tables = {"activities": acts, "daily_stats": _daily(spark), "devices": devices}
    csv_staging.export_staging_csv(tables, stage)
    assert refresh.refresh_from_staging(spark, stage, root, as_of, as_of) == [("activities", 5), ("daily_stats", 1), ("devices", 3)]
    assert sorted(map(tuple, spark.table("devices").collect())) == sorted(map(tuple, devices.collect()))
    views = refresh.evaluate_views(_daily(spark), acts, as_of)
    expected = [(r["athlete_id"], name, str(r[label]), r[value]) for name, (label, value) in refresh.ELEMENTS.items() for r in views[name].collect()]
    found = refresh.published_elements(spark, root).collect()
    assert sorted(expected, key=str) == sorted(((r.athlete_id, r.view_name, r.label, r.value) for r in found), key=str)

    os.makedirs(f"{scratch}/none")
    assert refresh.refresh_from_staging(spark, f"{scratch}/none", root, as_of, TS(2024, 1, 11)) == []
    assert "publishing from the tables of run" in caplog.text and refresh.published_elements(spark, root).count() == len(found)
    before = refresh.current_run(spark, root)
    with open(f"{scratch}/none/activities.csv", "w", encoding="utf-8") as f:
        f.write("x,y\n1,2\n3,4,5\n")
    with pytest.raises(refresh.LoadFailed):
        refresh.refresh_from_staging(spark, f"{scratch}/none", root, as_of, TS(2024, 1, 12))
    assert refresh.current_run(spark, root) == before


def test_column_types_lose_nothing(spark):
    rows = [("1", "1.5", "1.50", "2024-01-02", "2024-01-02T03:04:05", "true", "-1", "", None), (None, "2.0E10", "2", "2023-12-31", "2024-01-02T03:04:05.250000", "false", "01", "7", None)]
    found = csv_staging.lossless_types(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in "abcdefghi")))
    assert list(found.values()) == ["bigint", "double", "string", "date", "timestamp_ntz", "boolean", "string", "string", "bigint"]


def test_finding_types_takes_no_more_casts_for_more_columns(spark, monkeypatch):
    column, casts = type(F.lit(1)), []
    cast = column.try_cast
    monkeypatch.setattr(column, "try_cast", lambda self, to: casts.append(to) or cast(self, to))
    for n in (2, 30):
        texts = spark.range(3).select(*[F.col("id").cast("string").alias(f"c{i}") for i in range(n)])
        assert set(csv_staging.lossless_types(texts).values()) == {"bigint"}
    assert len(casts) == 2 * len(set(casts))


def test_one_value_of_another_form_makes_a_column_text(spark):
    values = {"a": ("NaN", "-Infinity", "1.5"), "b": ("1", "2.5", "3"), "c": ("true", "yes", "false"), "d": ("12:30", "2024-01-02", "x"), "e": ("2024-01-02T03:04:05Z", None, "2024-01-02T03:04:05.250000Z"), "f": ("9" * 30, "1", "2")}
    texts = spark.createDataFrame(list(zip(*values.values(), strict=True)), ", ".join(f"{c} string" for c in values))
    assert list(csv_staging.lossless_types(texts).values()) == ["double", "string", "string", "string", "timestamp", "string"]


def test_line_breaks_are_looked_for_in_all_parts_at_once(spark, scratch):
    sc, path = spark.sparkContext, f"{scratch}/many.csv"
    spark.range(0, 64, 1, 16).selectExpr("concat('\"a\",', id) AS value").write.text(path)
    sc.setJobGroup(path, "line breaks")
    try:
        assert not csv_staging._spans_lines(spark, path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    first = tracker.getJobInfo(min(tracker.getJobIdsForGroup(path)))
    assert max(tracker.getStageInfo(i).numTasks for i in first.stageIds) > 1
    spark.createDataFrame([('1,"one',), ('two"',)], "value string").write.mode("append").text(path)
    assert csv_staging._spans_lines(spark, path)


def test_failed_load_keeps_the_previous_run(spark, acts, scratch):
    root = f"{scratch}/refresh-fail"
    refresh.refresh_run(spark, {"activities": acts, "daily_stats": _daily(spark)}, root, TS(2024, 1, 10, 12), TS(2024, 1, 10))
    before = refresh.current_run(spark, root)
    broken = spark.createDataFrame([("x",)], "v string").selectExpr("assert_true(v = 'y') AS v")
    with pytest.raises(refresh.LoadFailed):
        refresh.refresh_run(spark, {"activities": acts, "broken": broken}, root, TS(2024, 1, 11, 12), TS(2024, 1, 11))
    assert refresh.current_run(spark, root) == before


def test_no_staged_tables_publishes_from_the_previous_run(spark, acts, scratch, caplog):
    root = f"{scratch}/refresh-empty"
    refresh.refresh_run(spark, {"activities": acts, "daily_stats": _daily(spark)}, root, TS(2024, 1, 10, 12), TS(2024, 1, 10))
    assert refresh.refresh_run(spark, {}, root, TS(2024, 1, 11, 12), TS(2024, 1, 11)) == []
    assert "publishing from the tables of run" in caplog.text
    assert refresh.current_run(spark, root).label == refresh.run_label(TS(2024, 1, 11))


def test_loaded_tables_and_views_are_queryable_by_name(spark, acts):
    refresh.register_views(spark, {"activities": acts, "daily_stats": _daily(spark)}, TS(2024, 1, 10, 12))
    assert spark.sql("SELECT count(*) AS n FROM activities").collect()[0]["n"] == 5
    goals = spark.sql("SELECT DISTINCT goal_name FROM week_progress ORDER BY goal_name").collect()
    assert [r["goal_name"] for r in goals] == ["Cardio", "Flexibility", "Sauna", "Strength"]
    assert spark.sql("SELECT * FROM health_kpis WHERE athlete_id = 10").count() == 6
    assert spark.sql("SELECT * FROM week_history").count() > 0


def test_month_partitions_are_pruned_and_results_unchanged(spark, scratch):
    from tests.test_kpis import ROWS, SCHEMA

    from vitals.operators.kpis import health_kpis
    from vitals.sources.layout import with_month

    daily = spark.createDataFrame(ROWS, SCHEMA)
    with_month(daily, "date").write.partitionBy("month").parquet(f"{scratch}/daily")
    stored = spark.read.parquet(f"{scratch}/daily")
    as_of = dt.date(2024, 3, 31)
    view = health_kpis(stored, as_of)
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-01" in plan
    assert sorted(map(tuple, view.collect()), key=str) == sorted(map(tuple, health_kpis(daily, as_of).collect()), key=str)


def test_refresh_with_month_partitions_publishes_the_same_documents(spark, acts, scratch):
    as_of, at = TS(2024, 1, 10, 12), TS(2024, 1, 10, 12, 5)
    staged = {"activities": acts, "daily_stats": _daily(spark)}
    plain = refresh.refresh_run(spark, staged, f"{scratch}/plain", as_of, at)
    parted = refresh.refresh_run(spark, staged, f"{scratch}/parted", as_of, at, partition_facts=True)
    assert plain == parted
    for view in refresh.VIEWS:
        a, b = (spark.read.json(refresh.published_path(spark, f"{scratch}/{name}", view)).drop("updated_at") for name in ("plain", "parted"))
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
