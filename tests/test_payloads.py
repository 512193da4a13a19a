"""Uploaded activity payloads, daily bundles and blood-pressure fetches on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from vitals.operators.blood_pressure import flatten_blood_pressure
from vitals.operators.bundles import (
    fitness_age_components,
    fitness_age_daily,
    normalize_weigh_ins,
    split_daily_bundles,
)
from vitals.operators.uploads import (
    activity_exercise_sets,
    activity_hr_zones,
    flatten_activities,
    quarantine_uploads,
)

TS = dt.datetime
UPLOADS = "upload_id bigint, received_at timestamp, file_name string, payload string"
# Every payload below is made up for the test.


def _upload(i, received, payload):
    return (i, received, f"f{i}.json", payload if isinstance(payload, str) else json.dumps(payload))


def _activity(aid, owner=7, start="2024-01-08 06:30:00", **extra):
    body = {"activityId": aid, "ownerId": owner, "startTimeLocal": start, "activityName": "Run",
            "activityType": {"typeId": 1, "typeKey": "running", "parentTypeId": None}, "duration": 1800.0}
    body.update(extra)
    return body


def test_quarantine_reasons_in_order(spark):
    # Broken payloads made up for the test.
    rows = [
        _upload(1, TS(2024, 1, 1), ""),
        _upload(2, TS(2024, 1, 1), "null"),
        _upload(3, TS(2024, 1, 1), '{"activityId": 1, "ownerId"'),
        _upload(4, TS(2024, 1, 1), {"ownerId": 7, "startTimeLocal": "2024-01-08 06:30:00"}),
        _upload(5, TS(2024, 1, 1), _activity(1.5)),
        _upload(6, TS(2024, 1, 1), _activity(6, owner=None)),
        _upload(7, TS(2024, 1, 1), _activity(7, start="2024-01-08")),
        _upload(8, TS(2024, 1, 1), _activity(8, start="2024-01-08T06:30:00")),
        _upload(9, TS(2024, 1, 1), "not json at all"),
    ]
    got = {r["upload_id"]: r["reason"] for r in quarantine_uploads(spark.createDataFrame(rows, UPLOADS)).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "not_json", 4: "missing_id", 5: "missing_id",
                   6: "missing_owner", 7: "missing_start", 9: "not_json"}


def test_flatten_takes_the_latest_upload(spark):
    rows = [
        _upload(1, TS(2024, 1, 1), _activity(10, activityName="Old", avgHR=120.0, vigorousIntensityMinutes=12.5)),
        _upload(2, TS(2024, 1, 2), _activity(10, activityName="New", avgHR=121.0, vigorousIntensityMinutes=12,
                                              moderateIntensityMinutes=3.0)),
        _upload(3, TS(2024, 1, 1), _activity(11, start="2024-01-09T07:00:00", averageHR=150.0, avgHR=1.0)),
    ]
    out = {r["activity_id"]: r for r in flatten_activities(spark.createDataFrame(rows, UPLOADS)).collect()}
    assert out[10]["activity_name"] == "New" and out[10]["average_hr"] == 121.0
    assert (out[10]["vigorous_minutes"], out[10]["moderate_minutes"]) == (12, 3)
    assert out[10]["duration_min"] == 30.0 and out[10]["activity_type"] == "running"
    assert out[11]["start_time"] == TS(2024, 1, 9, 7) and out[11]["average_hr"] == 150.0


def test_fractional_minutes_are_unknown(spark):
    rows = [_upload(1, TS(2024, 1, 1), _activity(10, vigorousIntensityMinutes=12.5))]
    assert flatten_activities(spark.createDataFrame(rows, UPLOADS)).collect()[0]["vigorous_minutes"] is None


def test_zones_and_exercise_sets(spark):
    sets = [{"category": "Squat", "reps": 5, "sets": 3, "volume": 100.0, "duration": 60000.0, "maxWeight": 80000.0},
            {"category": "PLANK", "duration": 30000.0}]
    rows = [
        _upload(1, TS(2024, 1, 1), _activity(10, hrTimeInZone_1=60.0, hrTimeInZone_3=None, hrTimeInZone_5=5.5)),
        _upload(2, TS(2024, 1, 1), _activity(11, summarizedExerciseSets=sets)),
        _upload(3, TS(2024, 1, 1), _activity(12, summarizedExerciseSets=[])),
    ]
    df = spark.createDataFrame(rows, UPLOADS)
    zones = sorted((r["activity_id"], r["zone"], r["seconds"]) for r in activity_hr_zones(df).collect())
    assert zones == [(10, 1, 60.0), (10, 5, 5.5)]
    got = sorted((r["activity_id"], r["position"], r["category"], r["reps"], r["max_weight_g"]) for r in activity_exercise_sets(df).collect())
    assert got == [(11, 0, "Squat", 5, 80000.0), (11, 1, "PLANK", None, None)]


BUNDLES = "bundle_id bigint, athlete_id bigint, received_at timestamp, bundle string"


def _bundle(i, received, body):
    return (i, 1, received, body if isinstance(body, str) else json.dumps(body))


def test_bundles_split_and_latest_wins(spark):
    def fa(age):
        return {"chronologicalAge": 40.0, "fitnessAge": age, "components": {"rhr": {"value": 50.0, "priority": 2}}}

    rows = [
        _bundle(1, TS(2024, 1, 5), {"fitness_age_2024-01-01": fa(38.0), "body_comp_2024-01-01": {"dateWeightList": []},
                                    "other_key": {}}),
        _bundle(2, TS(2024, 1, 6), {"fitness_age_2024-01-01": fa(41.0), "fitness_age_2024-01-02": fa(None)}),
        _bundle(3, TS(2024, 1, 7), '{"fitness_age_2024-01-03": {"chronologicalAge": 4'),
    ]
    df = spark.createDataFrame(rows, BUNDLES)
    entries = split_daily_bundles(df)
    assert sorted((r["bundle_id"], r["kind"], r["date"].day) for r in entries.collect()) == [
        (1, "body_comp", 1), (1, "fitness_age", 1), (2, "fitness_age", 1), (2, "fitness_age", 2)]
    daily = {r["date"].day: r for r in fitness_age_daily(entries).collect()}
    assert daily[1]["fitness_age"] == 41.0 and daily[1]["youth_bonus"] == -1.0
    assert daily[2]["youth_bonus"] is None
    comps = fitness_age_components(entries).collect()
    assert sorted((r["date"].day, r["component"], r["priority"]) for r in comps) == [(1, "rhr", 2), (2, "rhr", 2)]


def test_weigh_ins_resolve_ids_times_and_units(spark):
    w1 = {"samplePk": None, "id": "0", "weightPk": "", "pk": "p1", "timestampGMT": 1704096000000, "weight": 72460.0}
    w2 = {"uuid": "u2", "timestamp": "2024-01-01T12:00:00.0", "weightValue": 1000.0, "unitKey": "lbs", "calendarDate": "2023-12-31"}
    w3 = {"weight": 70.0}
    rows = [
        _bundle(1, TS(2024, 1, 2), {"body_comp_2024-01-01": {"dateWeightList": [w1, w2, w3]}}),
        _bundle(2, TS(2024, 1, 3), {"body_comp_2024-01-01": {"dateWeightList": [dict(w1, weight=80000.0)]}}),
    ]
    out = {r["sample_id"]: r for r in normalize_weigh_ins(split_daily_bundles(spark.createDataFrame(rows, BUNDLES))).collect()}
    assert set(out) == {"p1", "u2"}
    assert out["p1"]["weight"] == 80.0 and out["p1"]["unit"] == "kg"
    assert out["p1"]["measured_at"] == TS(2024, 1, 1, 8, 0)
    assert out["u2"]["weight"] == 1000.0 and out["u2"]["unit"] == "lbs"
    assert out["u2"]["date"] == dt.date(2023, 12, 31) and out["u2"]["measured_at"] == TS(2024, 1, 1, 12)


def test_blood_pressure_keeps_complete_readings_from_the_latest_fetch(spark):
    schema = (
        "fetch_id bigint, athlete_id bigint, fetched_at timestamp, measurementSummaries array<struct<startDate date, "
        "measurements array<struct<version bigint, systolic int, diastolic int, pulse int, "
        "measurementTimestampLocal string, notes string>>>>"
    )
    d = dt.date(2024, 3, 1)
    rows = [
        (1, 1, TS(2024, 3, 2), [(d, [(5, 120, 80, 60, "2024-03-01T07:25:26.0", "after coffee"), (6, 0, 80, 60, None, None)])]),
        (2, 1, TS(2024, 3, 3), [(d, [(5, 121, 81, 0, "2024-03-01T07:25:26.0", ""), (7, 130, 85, None, "", None)])]),
        (3, 1, TS(2024, 3, 4), [(None, [(8, 130, 85, None, None, None)])]),
    ]
    out = {r["entry_id"]: r for r in flatten_blood_pressure(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {5, 7}
    assert out[5]["label"] == "121/81 at 2024-03-01T07:25:26.0" and out[5]["measured_at"] == TS(2024, 3, 1, 7, 25, 26)
    assert out[7]["label"] == "130/85" and out[7]["date"] == d and out[7]["measured_at"] is None


def test_out_of_range_numbers_do_not_fail_the_job(spark):
    # A hostile payload made up for the test: numbers far outside any real range.
    rows = [_upload(1, TS(2024, 1, 1), _activity(10, vigorousIntensityMinutes=1e20, moderateIntensityMinutes=-3.0))]
    row = flatten_activities(spark.createDataFrame(rows, UPLOADS)).collect()[0]
    assert row["vigorous_minutes"] is None and row["moderate_minutes"] == -3
