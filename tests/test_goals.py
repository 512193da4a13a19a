"""Weekly goal views on hand-built activities covering the Monday boundary, overlaps and NULL names."""

from __future__ import annotations

import datetime as dt

import pytest

from vitals.operators.goals import goal_status, history_status, week_history, week_progress

SCHEMA = (
    "athlete_id bigint, activity_id bigint, start_time timestamp_ntz, activity_name string, "
    "activity_type string, duration_min double, vigorous_minutes bigint"
)
T = dt.datetime
# Sessions made up for the test.
ROWS = [
    (1, 1, T(2024, 1, 7, 23, 59, 59), "Run", "running", 40.0, 30),
    (1, 2, T(2024, 1, 8, 0, 0, 0), "Run", "running", 45.0, 40),
    (1, 3, T(2024, 1, 8, 18, 0, 0), "MARTIAL ARTS", "other", 75.0, 15),
    (1, 4, T(2024, 1, 9, 7, 0, 0), "Gym", "strength_training", 30.0, 5),
    (1, 5, T(2024, 1, 9, 19, 0, 0), None, "Pilates", 50.0, 10),
    (1, 6, T(2024, 1, 10, 8, 0, 0), "Walk", "walking", 20.0, 0),
    (2, 7, T(2024, 1, 2, 9, 0, 0), "Run", "running", 30.0, 9),
]
AS_OF = T(2024, 1, 10, 12, 0, 0)


@pytest.fixture()
def activities(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_week_progress_golden(activities):
    got = {r["goal_name"]: r for r in week_progress(activities, AS_OF).where("athlete_id = 1").collect()}
    assert (got["Cardio"]["progress"], got["Cardio"]["percentage"]) == (45.0, 0.5)
    assert got["Cardio"]["last_recorded"] == T(2024, 1, 9, 7, 0, 0)
    assert (got["Flexibility"]["progress"], got["Flexibility"]["percentage"]) == (1.0, 0.3333)
    assert got["Flexibility"]["last_recorded"] == T(2024, 1, 9, 19, 0, 0)
    assert (got["Sauna"]["progress"], got["Sauna"]["target"], got["Sauna"]["percentage"]) == (75.0, 60, 1.25)
    assert (got["Strength"]["progress"], got["Strength"]["percentage"]) == (1.0, 0.3333)


def test_idle_athlete_gets_four_zero_rows(activities):
    rows = week_progress(activities, AS_OF).where("athlete_id = 2").collect()
    assert sorted(r["goal_name"] for r in rows) == ["Cardio", "Flexibility", "Sauna", "Strength"]
    assert all(r["progress"] == 0.0 and r["last_recorded"] is None for r in rows)


def test_week_history_totals_and_gap_free_weeks(activities):
    hist = {(r["athlete_id"], r["week_start"]): r for r in week_history(activities, AS_OF).collect()}
    assert hist[(1, dt.date(2024, 1, 8))]["total_completion_pct"] == 0.5417
    assert hist[(1, dt.date(2024, 1, 1))]["total_completion_pct"] == 0.0833
    assert {k[1] for k in hist if k[0] == 2} == {dt.date(2024, 1, 1), dt.date(2024, 1, 8)}
    assert hist[(2, dt.date(2024, 1, 8))]["cardio_pct"] == 0.0


def test_newest_history_week_equals_week_progress(activities):
    prog = {(r["athlete_id"], r["goal_name"]): r["percentage"] for r in week_progress(activities, AS_OF).collect()}
    newest = week_history(activities, AS_OF).where("week_start = date'2024-01-08'").collect()
    for r in newest:
        assert r["cardio_pct"] == prog[(r["athlete_id"], "Cardio")]
        assert r["sauna_pct"] == prog[(r["athlete_id"], "Sauna")]
        assert r["flexibility_pct"] == prog[(r["athlete_id"], "Flexibility")]
        assert r["strength_pct"] == prog[(r["athlete_id"], "Strength")]


def test_goal_status_cards(spark):
    prog = spark.createDataFrame(
        [(1, "Cardio", 90.0, 90, 1.0), (1, "Sauna", 75.0, 60, 1.25), (1, "Strength", 7.5, 3, 2.5), (1, "Flexibility", 0.5, 3, 0.1667)],
        "athlete_id bigint, goal_name string, progress double, target int, percentage double",
    )
    cards = {r["goal_name"]: r for r in goal_status(prog).collect()}
    assert (cards["Cardio"]["fill_pct"], cards["Cardio"]["complete"], cards["Cardio"]["overflow_pct"]) == (100.0, True, 0.0)
    assert cards["Sauna"]["overflow_pct"] == 25.0 and cards["Sauna"]["unit"] == "minutes"
    assert cards["Strength"]["overflow_pct"] == 100.0 and cards["Strength"]["unit"] == "sessions"
    assert cards["Strength"]["units_label"] == "8 / 3 sessions"
    assert cards["Flexibility"]["units_label"] == "1 / 3 sessions" and not cards["Flexibility"]["complete"]


def test_history_status_headline_only_on_newest_week(activities):
    status = history_status(week_history(activities, AS_OF), AS_OF).where("athlete_id = 1").collect()
    by_week = {r["week_start"]: r for r in status}
    assert by_week[dt.date(2024, 1, 8)]["headline_pct"] == 54
    assert by_week[dt.date(2024, 1, 1)]["headline_pct"] is None
    assert by_week[dt.date(2024, 1, 8)]["sauna_bar"] == 100.0


def test_include_future_counts_rows_after_as_of(spark, activities):
    later = spark.createDataFrame([(1, 99, T(2030, 1, 1), "Run", "strength_training", 10.0, 60)], SCHEMA)
    both = activities.unionByName(later)
    bounded = {r["goal_name"]: r["progress"] for r in week_progress(both, AS_OF).where("athlete_id = 1").collect()}
    open_ended = {
        r["goal_name"]: r["progress"] for r in week_progress(both, AS_OF, include_future=True).where("athlete_id = 1").collect()
    }
    assert bounded["Strength"] == 1.0 and open_ended["Strength"] == 2.0
    assert open_ended["Cardio"] == bounded["Cardio"] + 60
