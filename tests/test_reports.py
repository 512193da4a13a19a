"""The nested health report and the generic report, change and payload helpers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from vitals.functions import element_or, field_or, format_count
from vitals.operators.changes import append_records, delete_records
from vitals.operators.kpis import compare_periods, health_kpis, label_period, period_stats, unpivot_metrics
from vitals.operators.reports import activity_children, daily_rollup, health_report, latest_per_athlete, ordered
from vitals.sources.payloads import read_payloads

TS = dt.datetime
D = dt.date
SUMMARY = (
    "athlete_id bigint, date date, synced_at timestamp, steps bigint, step_goal bigint, calories double, "
    "active_calories double, distance_m double, sleep_s bigint, deep_sleep_s bigint, sleep_score bigint, "
    "resting_heart_rate bigint, max_heart_rate bigint, average_stress bigint, max_stress bigint, "
    "battery_charged bigint, battery_drained bigint, hydration_ml double, hydration_goal_ml double, vo2_max double"
)
ACTS = (
    "activity_id bigint, athlete_id bigint, start_time timestamp_ntz, activity_name string, activity_type string, "
    "duration_min double, vigorous_minutes bigint, moderate_minutes bigint, duration_s double, distance_m double, "
    "calories double, average_hr double, device_id bigint"
)
DEVICES = "device_id bigint, athlete_id bigint, name string, model string, software_version string, last_used_at timestamp"


# Daily summaries, activities and devices below are made up for the test.


def _day(athlete, day, steps):
    return (athlete, D(2024, 1, day), TS(2024, 1, day, 23), steps, 10000, 2000.0, 400.0, 5000.0, 28800, 3600, 80,
            55, 170, 25, 80, 60, 40, None, None, None)


def test_health_report_sections(spark):
    latest = spark.createDataFrame([_day(1, d, 1000 * d) for d in range(1, 11)], SUMMARY)
    acts = spark.createDataFrame(
        [(100 + i, 1, TS(2024, 1, 1 + i, 7), f"Run {i}", "running", 30.0, 5, 5, 1800.0, 5000.0, 300.0, 140.0, 9) for i in range(8)]
        + [(200, 2, TS(2024, 1, 5, 7), None, None, None, None, None, None, None, None, None, None)],
        ACTS,
    )
    devices = spark.createDataFrame([(9, 1, None, "X1", "1.0", None)], DEVICES)
    rows = {r["athlete_id"]: r for r in health_report(latest, acts, devices, D(2024, 1, 10)).collect()}
    one = rows[1]
    assert one["summary"]["steps"] == 10000 and one["summary"]["steps_text"] == "10,000"
    assert one["health"]["sleep_hours"] == 8.0
    assert [d["date"].day for d in one["last_days"]] == [4, 5, 6, 7, 8, 9, 10]
    assert [a["activity_id"] for a in one["recent_activities"]] == [107, 106, 105, 104, 103]
    assert one["devices"][0]["display_name"] == "Device 9"
    two = rows[2]
    assert two["summary"] is None and two["last_days"] == [] and two["devices"] == []
    assert two["recent_activities"][0]["name"] == "Unknown Activity"


def test_period_comparison_by_join_equals_the_single_aggregate(spark):
    from tests.test_kpis import ROWS, SCHEMA

    daily = spark.createDataFrame(ROWS, SCHEMA)
    as_of = D(2024, 3, 31)
    long = label_period(unpivot_metrics(daily), as_of)
    joined = compare_periods(period_stats(long))
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, health_kpis(daily, as_of).collect()), key=str)


def test_generic_helpers(spark):
    df = spark.createDataFrame([(1, TS(2024, 1, 1, 8), 5.0), (1, TS(2024, 1, 1, 9), 7.0), (1, TS(2024, 1, 3, 9), 1.0)],
                               "athlete_id bigint, t timestamp, lactate double")
    latest = latest_per_athlete(df, ["t"]).collect()[0]
    assert latest["lactate"] == 1.0
    rolled = daily_rollup(df, "t", D(2024, 1, 1), D(2024, 1, 2), {"peak": F.max("lactate")}).collect()
    assert [(r["date"].day, r["peak"]) for r in rolled] == [(1, 7.0)]
    kids = spark.createDataFrame([(1, "a"), (2, "b")], "activity_id bigint, split string")
    chosen = spark.createDataFrame([(2,)], "activity_id bigint")
    assert [r["split"] for r in activity_children(chosen, kids).collect()] == ["b"]
    arr = spark.range(1).select(
        element_or(F.array(F.lit(1)), 3, 0).alias("e"),
        field_or(F.struct(F.lit(None).cast("int").alias("x")), "x", 5).alias("f"),
        format_count(F.lit(1234567)).alias("n"),
    ).collect()[0]
    assert (arr["e"], arr["f"], arr["n"]) == (0, 5, "1,234,567")


def test_append_and_delete_records(spark):
    table = spark.createDataFrame([(1, "a", 1.0)], "id bigint, name string, w double")
    new = spark.createDataFrame([(2, None)], "id bigint, name string")
    both = append_records(table, new, {"name": "x", "w": 9.5})
    assert sorted(map(tuple, both.collect())) == [(1, "a", 1.0), (2, "x", 9.5)]
    gone = delete_records(both, spark.createDataFrame([(1,), (1,)], "id bigint"))
    assert [r["id"] for r in gone.collect()] == [2]


def test_ordered_views(spark):
    hist = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 1, 8))], "athlete_id bigint, week_start date")
    assert [r["week_start"].day for r in ordered(hist, "week_history").collect()] == [8, 1]


def test_read_payloads_keeps_bad_records(spark, scratch):
    path = f"{scratch}/acts.json"
    # Two made-up activity payloads in one saved array, and a corrupt file beside them.
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"activityId": 1, "ownerId": 2, "duration": 60.0}, {"activityId": 3, "avgHR": 120.0}], f)
    with open(f"{scratch}/bad.json", "w", encoding="utf-8") as f:
        f.write('{"activityId": 4, ')
    rows = read_payloads(spark, scratch, "activity").collect()
    good = sorted(int(r["activityId"]) for r in rows if r["activityId"] is not None)
    assert good == [1, 3]
    assert any(r["_corrupt_record"] for r in rows)


def test_latest_reading_coverage_and_conversions(spark, scratch):
    from vitals.functions import days_before, to_cups, to_kg
    from vitals.operators.kpis import coverage, latest_reading
    from vitals.sources.versions import read_current, replace_table

    long = spark.createDataFrame(
        [(1, "VO2 Max", D(2024, 1, 1), 40.0), (1, "VO2 Max", D(2024, 1, 2), None), (1, "VO2 Max", D(2024, 1, 1), 41.0)],
        "athlete_id bigint, metric string, date date, value double",
    )
    assert latest_reading(long).collect()[0][2:] == (D(2024, 1, 1), 41.0)
    assert coverage(long, 42).collect()[0][2:] == (2, 4.76)
    r = spark.range(1).select(to_kg(F.lit(72460.0)).alias("kg"), to_cups(F.lit(600.0)).alias("cups"),
                              days_before("2024-03-31", 41).alias("d")).collect()[0]
    assert (r["kg"], r["cups"], r["d"]) == (72.5, 2.5, D(2024, 2, 19))
    assert replace_table(long, f"{scratch}/t", "1") == 3
    assert replace_table(long.limit(1), f"{scratch}/t", "2") == 1
    assert read_current(spark, f"{scratch}/t").count() == 1
