"""Daily summary reports and the row-level boundaries of the report formulas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitals.functions import format_duration, round_half_up
from vitals.operators.blood_pressure import validate_blood_pressure
from vitals.operators.bundles import validate_weigh_ins, weight_in_kg
from vitals.operators.daily import (
    build_daily_stats,
    daily_step_series,
    daily_summary_latest,
    hydration_progress,
    step_progress,
)

SUMMARY = (
    "athlete_id bigint, date date, synced_at timestamp, steps bigint, step_goal bigint, hydration_ml double, "
    "hydration_goal_ml double"
)
D = dt.date
TS = dt.datetime
# Every row below is made up for the test.


def test_latest_sync_wins_and_is_idempotent(spark):
    rows = [
        (1, D(2024, 1, 1), TS(2024, 1, 1, 8), 100, 10000, None, None),
        (1, D(2024, 1, 1), TS(2024, 1, 1, 23), None, 10000, None, None),
        (1, D(2024, 1, 1), TS(2024, 1, 1, 23), None, 10000, None, None),
        (2, D(2024, 1, 1), TS(2024, 1, 1, 9), 5, None, None, None),
    ]
    df = spark.createDataFrame(rows, SUMMARY)
    latest = daily_summary_latest(df)
    got = {r["athlete_id"]: r for r in latest.collect()}
    assert got[1]["synced_at"] == TS(2024, 1, 1, 23) and got[1]["steps"] is None
    again = daily_summary_latest(df.unionByName(latest))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, latest.collect()))


def test_step_bands_and_goal_percent(spark):
    rows = [(1, D(2024, 1, d), TS(2024, 1, d), s, g, None, None) for d, s, g in
            [(1, 4999, 10000), (2, 5000, 10000), (3, 15000, None), (4, 15001, 0), (5, None, 8000), (6, 125, 1000)]]
    out = {r["date"].day: r for r in step_progress(spark.createDataFrame(rows, SUMMARY)).collect()}
    assert [out[d]["band"] for d in (1, 2, 3, 4)] == ["low", "mid", "mid", "high"]
    assert out[3]["goal"] == 10000 and out[3]["goal_pct"] == 150
    assert out[4]["goal_pct"] == 0
    assert out[5]["steps"] == 0
    assert out[6]["goal_pct"] == 12


def test_hydration_percent_or_cups(spark):
    rows = [
        (1, D(2024, 1, 1), TS(2024, 1, 1), None, None, 600.0, 2400.0),
        (1, D(2024, 1, 2), TS(2024, 1, 2), None, None, 600.0, 0.0),
        (1, D(2024, 1, 3), TS(2024, 1, 3), None, None, 0.0, 2000.0),
        (1, D(2024, 1, 4), TS(2024, 1, 4), None, None, None, 2000.0),
    ]
    out = {r["date"].day: r for r in hydration_progress(spark.createDataFrame(rows, SUMMARY)).collect()}
    assert set(out) == {1, 2}
    assert (out[1]["goal_pct"], out[1]["cups"]) == (25, None)
    assert (out[2]["goal_pct"], out[2]["cups"]) == (None, 2.5)


def test_step_series_fills_gaps(spark):
    rows = [(1, D(2024, 1, 2), TS(2024, 1, 2), 10, 100, None, None), (2, D(2023, 1, 2), TS(2023, 1, 2), 1, 1, None, None)]
    out = daily_step_series(spark.createDataFrame(rows, SUMMARY), D(2024, 1, 1), D(2024, 1, 3)).collect()
    assert sorted((r["athlete_id"], r["date"].day, r["steps"]) for r in out) == [(1, 1, None), (1, 2, 10), (1, 3, None)]


def test_formulas_at_their_boundaries(spark):
    df = spark.range(1).select(
        weight_in_kg(F.lit(72460.0)).alias("w1"),
        weight_in_kg(F.lit(1000.0)).alias("w2"),
        format_duration(F.lit(90061.9)).alias("hms"),
        format_duration(F.lit(0.0)).alias("zero"),
        round_half_up(F.lit(1.005), 2).alias("tie"),
        round_half_up(F.lit(-2.5), 0).alias("neg"),
    )
    r = df.collect()[0]
    assert (r["w1"], r["w2"], r["hms"], r["zero"], r["tie"], r["neg"]) == (72.5, 1000.0, "25:01:01", "0:00:00", 1.01, -3.0)


def test_blood_pressure_ranges(spark):
    readings = [
        (i, 1, TS(2024, 1, 1), [(D(2024, 1, 1), [(100 + i, s, 80, None, "2024-01-01T07:00:00.0", None)])])
        for i, s in enumerate([49, 50, 300, 301, None])
    ]
    bp = spark.createDataFrame(
        readings,
        "fetch_id bigint, athlete_id bigint, fetched_at timestamp, measurementSummaries array<struct<startDate date, "
        "measurements array<struct<version bigint, systolic int, diastolic int, pulse int, "
        "measurementTimestampLocal string, notes string>>>>",
    )
    out = {r["systolic"]: r for r in validate_blood_pressure(bp).collect()}
    assert out[49]["reject_reason"] == "systolic" and out[301]["reject_reason"] == "systolic"
    assert out[50]["reject_reason"] is None and out[300]["reject_reason"] is None
    assert out[120]["pulse"] == 60


def test_weigh_in_checks(spark):
    rows = [(1, "a", 29.9, "kg"), (1, "b", 30.0, "LBS"), (1, "c", None, None), (1, "d", 80.0, "stone")]
    out = {r["sample_id"]: r for r in validate_weigh_ins(spark.createDataFrame(rows, "athlete_id bigint, sample_id string, weight double, unit string")).collect()}
    assert out["a"]["reject_reason"] == "weight"
    assert out["b"]["reject_reason"] is None
    assert (out["c"]["weight"], out["c"]["unit"], out["c"]["reject_reason"]) == (85.1, "kg", None)
    assert out["d"]["reject_reason"] == "unit"


def test_build_daily_stats_takes_the_last_weigh_in(spark):
    summary = spark.createDataFrame(
        [(1, D(2024, 1, 1), 45.0, 60, 20, 80)],
        "athlete_id bigint, date date, vo2_max double, resting_heart_rate bigint, average_stress bigint, sleep_score bigint",
    )
    weigh = spark.createDataFrame(
        [
            (1, "s1", D(2024, 1, 1), TS(2024, 1, 1, 7), 20.0),
            (1, "s2", D(2024, 1, 1), TS(2024, 1, 1, 9), None),
            (1, "s3", D(2024, 1, 1), None, 30.0),
            (1, "s4", D(2024, 1, 2), None, 25.0),
            (1, "s5", D(2024, 1, 2), None, 26.0),
        ],
        "athlete_id bigint, sample_id string, date date, measured_at timestamp, body_fat double",
    )
    fitness = spark.createDataFrame([(1, D(2024, 1, 3), 2.5)], "athlete_id bigint, date date, youth_bonus double")
    out = {r["date"].day: r for r in build_daily_stats(summary, weigh, fitness).collect()}
    assert out[1]["body_fat"] is None and out[1]["vo2_max"] == 45.0
    assert out[2]["body_fat"] == 26.0 and out[2]["vo2_max"] is None
    assert out[3]["youth_bonus"] == 2.5 and out[3]["body_fat"] is None
