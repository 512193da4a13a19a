"""Time bounds mean the same on a machine set to any time zone."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from vitals.functions import local_time
from vitals.operators.activities import between_dates
from vitals.operators.goals import week_to_date


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def machine_zone(request, monkeypatch):
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield request.param
    monkeypatch.undo()
    time.tzset()


def test_bounds_ignore_the_machine_zone(spark, machine_zone):
    starts = ["2024-12-16 00:00:00", "2024-12-17 23:59:59.5", "2024-12-18 11:59:59", "2024-12-18 12:00:01"]
    rows = spark.sql("SELECT 1L AS athlete_id, activity_id, CAST(s AS timestamp_ntz) AS start_time FROM VALUES " + ", ".join(f"({i}L, '{s}')" for i, s in enumerate(starts)) + " AS t(activity_id, s)")
    ids = lambda df: sorted(r.activity_id for r in df.select("activity_id").collect())
    noon = dt.datetime(2024, 12, 18, 12)
    assert ids(rows.where(rows.start_time <= local_time(noon))) == [0, 1, 2]
    assert ids(week_to_date(rows, noon)) == [0, 1, 2]
    assert ids(between_dates(rows, "2024-12-17", "2024-12-17")) == [1]
