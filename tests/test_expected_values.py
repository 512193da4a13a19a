"""Activity, device, gear and daily reports on small tables, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_changes import ACTS
from vitals.operators import activities as acts
from vitals.operators import bundles, daily, uploads, workouts

TS, D = dt.datetime, dt.date
AS_OF = TS(2024, 12, 18, 12)
TYPES = "type_id int, type_key string, parent_type_id int"
SUMMARY = (
    "athlete_id bigint, date date, steps bigint, calories double, active_calories double, distance_m double, sleep_s bigint, deep_sleep_s bigint, "
    "resting_heart_rate bigint, max_heart_rate bigint, average_stress bigint, max_stress bigint, battery_charged bigint, battery_drained bigint"
)
SETS = "activity_id bigint, athlete_id bigint, position int, category string, reps int, sets int, volume double, duration_ms double, max_weight_g double"
WEIGH_INS = (
    "athlete_id bigint, sample_id string, date date, measured_at timestamp, weight double, unit string, bmi double, body_fat double, "
    "body_water double, bone_mass_g double, muscle_mass_g double"
)
WORKOUTS = (
    "workoutId bigint, ownerId bigint, workoutName string, createdDate string, updatedDate string, sportType string, "
    "workoutSegments array<struct<segmentOrder:int,workoutSteps:array<struct<stepId:bigint,stepOrder:int,stepType:string,endConditionValue:double,"
    "workoutSteps:array<struct<stepId:bigint,stepOrder:int,stepType:string,endConditionValue:double>>>>>>"
)

# Every row below is made up for the test.


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def activities(spark):
    return spark.createDataFrame(
        [
            (1, 10, TS(2024, 12, 16, 7), "Run", "Running", 30.0, 5, 10, 1803.0, 5005.0, 300.0, 140.0, 9),
            (2, 10, TS(2024, 12, 16, 7), None, "Strength_Training", None, None, None, None, None, None, None, None),
            (3, 10, TS(2024, 12, 10, 23, 59), "", "running", 61.0, 0, 7, 3661.9, 0.0, 0.0, None, 9),
            (4, 20, TS(2024, 12, 18, 12, 0, 1), "Too late", "training", 1.0, 1, 1, 60.0, 10.0, 1.0, 1.0, 8),
            (5, 20, TS(2024, 12, 1, 6), "Circus", "juggling", 10.0, 1, None, 600.0, None, None, None, 7),
        ],
        ACTS,
    )


@pytest.fixture()
def types(spark):
    return spark.createDataFrame([(1, "running", None), (2, "strength_training", 3), (3, "fitness", None)], TYPES)


def test_summary_lines_and_counts(activities):
    assert rows(acts.activity_summary(activities))[:3] == [
        (1, 10, "Run", "Running", D(2024, 12, 16), 30.1, 5.01, 300.0, 140.0),
        (2, 10, "Unknown Activity", "Strength_Training", D(2024, 12, 16), 0.0, 0.0, 0.0, 0.0),
        (3, 10, "", "running", D(2024, 12, 10), 61.0, 0.0, 0.0, 0.0),
    ]
    assert rows(acts.activity_counts(activities)) == [(10, 3), (20, 2)]


def test_types_and_their_statistics(activities, types):
    assert rows(acts.resolve_activity_types(activities, types)) == [
        (1, 10, "Running", 1, "running", 1, "running"), (2, 10, "Strength_Training", 2, "strength_training", 3, "fitness"),
        (3, 10, "running", 1, "running", 1, "running"), (4, 20, "training", None, None, None, None), (5, 20, "juggling", None, None, None, None),
    ]
    first = D(2024, 12, 1)
    assert rows(acts.activity_stats_by_parent_type(activities, types, first, D(2024, 12, 16))) == [
        (10, first, "fitness", 1, 0.0, 0.0), (10, first, "running", 2, 5464.9, 5005.0), (20, first, "unknown", 1, 600.0, 0.0),
    ]
    by_day = rows(acts.activity_stats_by_parent_type(activities, types, D(2024, 12, 2), D(2024, 12, 10), "day"))
    assert by_day == [(10, D(2024, 12, 10), "running", 1, 3661.9, 0.0)]


def test_latest_sessions(spark, activities):
    assert [(r.athlete_id, r.activity_id) for r in acts.latest_activity(activities, AS_OF).orderBy("athlete_id").collect()] == [(10, 2), (20, 5)]
    session = acts.latest_strength_session(activities, AS_OF)
    assert rows(session) == [(10, 2, TS(2024, 12, 16, 7), "Strength_Training", 1)]
    assert rows(acts.latest_strength_session(activities.where("activity_id <> 2"), AS_OF)) == []
    older = activities.withColumn("activity_type", F.when(F.col("activity_id") == 3, "Strength").otherwise("running"))
    assert [(r.activity_id, r.recent_rank) for r in acts.latest_strength_session(older, AS_OF).collect()] == [(3, 3)]
    assert rows(acts.latest_strength_session(older, AS_OF, lookback=2)) == []
    sets = spark.createDataFrame([(2, 10, 1, "SQUAT", 8, 3, 960.0, 1000.0, 40000.0), (3, 10, 1, "ROW", 5, 1, None, None, None)], SETS)
    assert [r.category for r in uploads.latest_strength_sets(sets, session).collect()] == ["SQUAT"]


def test_devices(spark, activities):
    used = TS(2024, 12, 1)
    devices = spark.createDataFrame(
        [(7, 20, None, "M1", "1.0", used), (9, 10, "", "M2", None, None), (11, 20, "Watch", "M3", "12.10", used), (12, 30, "Old", "M", "1", None)],
        "device_id bigint, athlete_id bigint, name string, model string, software_version string, last_used_at timestamp",
    )
    assert rows(acts.device_usage(devices, activities)) == [
        (11, 20, "Watch", "M3", "12.10", 0, None), (12, 30, "Old", "M", "1", 0, None),
        (7, 20, "Device 7", "M1", "1.0", 1, TS(2024, 12, 1, 6)), (9, 10, "", "M2", None, 2, TS(2024, 12, 16, 7)),
    ]
    assert [r[:3] for r in rows(acts.last_used_device(devices))] == [(20, 11, "Watch")]


def test_export_names(activities):
    found = rows(acts.export_activity_files(activities, D(2024, 12, 10), D(2024, 12, 10), ["GPX", "ORIGINAL"]))
    assert found == [(3, 10, "GPX", "2024-12-10 23-59-00_3_ACTIVITY.gpx"), (3, 10, "ORIGINAL", "2024-12-10 23-59-00_3_ACTIVITY.zip")]
    with pytest.raises(ValueError):
        acts.export_activity_files(activities, D(2024, 12, 10), D(2024, 12, 10), ["FIT"])


def test_daily_reports(spark, activities):
    days = spark.createDataFrame(
        [
            (10, D(2024, 12, 16), 1000, 2000.5, None, 1005.0, 27180, None, 50, 150, 20, 90, None, 30),
            (10, D(2024, 12, 18), None, None, 5.0, None, 0, 5400, None, None, 31, None, None, None),
            (10, D(2024, 12, 19), 7, None, None, None, None, None, None, None, None, None, 1, 1),
            (30, D(2024, 12, 8), 5, None, None, None, None, None, None, None, None, None, None, None),
        ],
        SUMMARY,
    )
    assert rows(daily.daily_totals(days))[:2] == [(10, D(2024, 12, 16), 1000, 2000.5, 0.0, 1.01), (10, D(2024, 12, 18), 0, 0.0, 5.0, 0.0)]
    assert rows(daily.wellness_metrics(days))[:2] == [(10, D(2024, 12, 16), 7.6, 0.0, 50, 150, 20, 90), (10, D(2024, 12, 18), 0.0, 1.5, None, None, 31, None)]
    assert rows(daily.latest_body_battery(days, AS_OF)) == [(10, D(2024, 12, 16), None, 30)]
    assert rows(daily.weekly_rollup(days, activities, AS_OF, weeks=2)) == [
        (10, D(2024, 12, 16), 2, 1000, 25.5, 2, 10, 5), (10, D(2024, 12, 9), 0, None, None, 1, 7, 0), (20, D(2024, 12, 16), 0, None, None, 1, 1, 1),
    ]


def test_body_composition_means(spark):
    day = D(2024, 12, 2)
    weigh_ins = spark.createDataFrame(
        [(1, "a", day, None, 80.0, "kg", 25.0, None, None, None, 3.0), (1, "b", day, None, 81.0, "kg", None, None, None, None, 4.0), (2, "c", D(2023, 1, 1), None, 60.0, "kg", 20.0, None, None, None, None)],
        WEIGH_INS,
    )
    assert rows(bundles.body_composition_daily(weigh_ins, day, D(2024, 12, 3))) == [
        (1, day, 2, 80.5, 25.0, None, None, None, 3.5), (1, D(2024, 12, 3), 0, *[None] * 6), (2, day, 0, *[None] * 6), (2, D(2024, 12, 3), 0, *[None] * 6),
    ]


def test_workout_copies_lose_their_ids(spark):
    step = (11, 1, "repeat", 3.0, [(12, 1, "interval", None), (13, 2, "rest", 60.0)])
    source = spark.createDataFrame([(5, 1, None, "2024-01-01 00:00:00.0", None, "running", [(1, [step])]), (6, 1, "", "x", "y", "cycling", [])], WORKOUTS)
    first, second = sorted(workouts.clone_workouts(source, AS_OF).collect())
    assert first[:5] == (5, "Uploaded Workout - 2024-12-18 12:00:00", "2024-12-18T12:00:00.0", "2024-12-18T12:00:00.0", "running")
    assert first.workoutSegments == [(1, [(1, "repeat", 3.0, [(1, "interval", None), (2, "rest", 60.0)])])]
    assert second.workoutName == "Uploaded  - 2024-12-18 12:00:00" and second.workoutSegments == []
