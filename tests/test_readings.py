"""Missing days, unusual readings and the response to training, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_changes import ACTS
from vitals.operators.readings import missing_days, training_response, unusual_readings

STATS = "athlete_id bigint, date date, vo2_max double, body_fat double, resting_heart_rate bigint, youth_bonus double, average_stress bigint, sleep_score bigint"
FIRST = dt.date(2024, 3, 1)

# Readings below are made up for the test.


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n - 1)


def test_missing_days_are_whole_ranges(spark):
    summary = spark.createDataFrame([(1, day(n)) for n in (1, 2, 2, 5, 9)] + [(2, day(8)), (3, day(9))], "athlete_id bigint, date date")
    entries = spark.createDataFrame([(1, "fitness_age", day(7)), (1, "fitness_age", day(7)), (1, "body_comp", day(6)), (1, "body_comp", day(8))], "athlete_id bigint, kind string, date date")
    found = missing_days(summary, entries, day(8)).collect()
    assert sorted(map(tuple, found)) == [
        (1, "body_comp", day(7), day(7), 1), (1, "fitness_age", day(8), day(8), 1), (1, "summary", day(3), day(4), 2), (1, "summary", day(6), day(8), 3),
    ]


def test_unusual_readings_need_enough_earlier_ones(spark):
    usual = [(1, day(n), None, None, 50 + 2 * (n % 2), float("nan"), 30, 80 + n % 2) for n in range(1, 15)]
    # Fourteen readings of 50 and 52 have the mean 51 and the sample standard deviation 1.0377.
    rows = [*usual, (1, day(15), None, None, 55, 1.0, 99, 70), (1, day(15), None, None, 40, None, None, None), (1, day(70), None, None, 99, None, None, None)]
    rows += [(2, d, *rest) for _, d, *rest in usual[1:]] + [(2, day(15), None, None, 55, None, None, None)]
    found = {(r.athlete_id, r.metric, r.date): (r.value, r.usual, r.deviation, r.status) for r in unusual_readings(spark.createDataFrame(rows, STATS), day(90)).collect()}
    assert found == {
        (1, "Resting Heart Rate", day(15)): (55.0, 51.0, 3.85, "bad"),
        (1, "Sleep Score", day(15)): (70.0, 80.5, -20.24, "bad"),
    }


def test_readings_follow_the_load_of_the_day_before(spark):
    trained = [n for n in range(1, 15) if n % 2]
    act = lambda i, n, moderate, vigorous: (i, 1, dt.datetime.combine(day(n), dt.time(18)), None, "running", None, vigorous, moderate, None, None, None, None, None)
    acts = [act(n, n, 20, None) for n in trained] + [act(100 + n, n, None, 10) for n in trained] + [act(200, 2, None, None)]
    stats = [(1, day(n + 1), None, None, 60 if n in trained else 50, None, 7, 10 if n == 1 else None) for n in range(1, 15)] + [(1, day(30), None, None, 99, None, None, None)]
    found = {r.metric: r[2:] for r in training_response(spark.createDataFrame(acts, ACTS), spark.createDataFrame(stats, STATS), day(20)).collect()}
    assert found["Resting Heart Rate"][:3] == (14, 50.0, 60.0) and found["Resting Heart Rate"][3] == pytest.approx(1.0)
    assert found["Stress"] == (14, 7.0, 7.0, None)
    assert found["Sleep Score"] == (1, None, 10.0, None)
    assert len(found) == 3
