"""Plan resolution and goal selection on small made-up plan and goal lists."""

from __future__ import annotations

import datetime as dt

import pytest

from vitals.operators.training import resolve_training_plans, select_goals_by_status


def test_plans_by_id_last_and_unknown(spark):
    plans = spark.createDataFrame(
        [(1, 10, " Base 5k ", "fbt_adaptive", 7), (1, 12, "Half", "RUN", 3), (2, 20, "  ", None, 1)],
        "athlete_id bigint, plan_id bigint, name string, category string, position int",
    )
    asked = [(100, 1, 12), (101, 1, None), (102, 1, 99), (103, 3, None), (104, 2, 20), (104, 2, 20), (105, 2, 10)]
    rows = [(*r, "open_plan") for r in asked] + [(106, 1, 10, "set_default")]
    requests = spark.createDataFrame(rows, "request_id bigint, athlete_id bigint, plan_id bigint, action string")
    out = {r["request_id"]: r for r in resolve_training_plans(requests, plans).collect()}
    assert sorted(out) == [100, 101, 102, 103, 104, 105]
    assert (out[100]["plan_name"], out[100]["adaptive"]) == ("Half", False)
    assert (out[101]["plan_id"], out[101]["plan_name"], out[101]["adaptive"]) == (10, "Base 5k", True)
    assert (out[104]["plan_name"], out[104]["known"]) == ("Plan 20", True)
    assert (out[105]["plan_name"], out[105]["known"]) == ("Plan 10", False)
    assert (out[102]["plan_name"], out[102]["known"]) == ("Plan 99", False)
    assert out[103]["plan_name"] is None


def test_goals_by_status(spark):
    d = dt.date
    goals = spark.createDataFrame(
        [(1, 1, d(2024, 1, 1), d(2024, 1, 31)), (1, 2, d(2024, 3, 1), None), (1, 3, d(2023, 1, 1), d(2023, 12, 31)), (1, 4, d(2024, 2, 1), None)],
        "athlete_id bigint, goal_id bigint, start_date date, end_date date",
    )

    def pick(status):
        return sorted(r["goal_id"] for r in select_goals_by_status(goals, status, d(2024, 2, 15)).collect())

    assert (pick("active"), pick("future"), pick("past")) == ([4], [2], [1, 3])
    with pytest.raises(ValueError):
        select_goals_by_status(goals, "paused", d(2024, 2, 15))
