"""Health KPI views on hand-built daily rows covering every period, NULL and rounding rule."""

from __future__ import annotations

import datetime as dt

import pytest

from vitals.operators.kpis import (
    health_kpis,
    health_kpis_backfill,
    kpi_dashboard,
    kpi_trends,
    population_kpi_quantiles,
)

SCHEMA = (
    "athlete_id bigint, date date, vo2_max double, body_fat double, resting_heart_rate bigint, "
    "youth_bonus double, average_stress bigint, sleep_score bigint"
)
D = dt.date
# Daily readings made up for the test.
ROWS = [
    (1, D(2024, 1, 7), 99.0, 99.0, 99, 99.0, 99, 99),
    (1, D(2024, 1, 8), 40.0, 25.0, 60, -2.0, 0, None),
    (1, D(2024, 2, 18), 42.0, None, 64, -1.0, 0, None),
    (1, D(2024, 2, 19), 44.0, None, 58, 1.0, 30, 70),
    (1, D(2024, 3, 30), 46.0, None, 56, 2.0, 20, 80),
    (1, D(2024, 3, 31), None, None, 57, 3.0, 25, 90),
    (2, D(2024, 3, 1), 50.0, 20.0, 50, 1.0, 10, 60),
    (3, D(2024, 2, 1), 50.0, 20.0, 50, 1.0, 10, 60),
]
AS_OF = D(2024, 3, 31)


@pytest.fixture()
def daily(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _by_metric(df, athlete):
    return {r["metric"]: r.asDict() for r in df.where(f"athlete_id = {athlete}").collect()}


def test_health_kpis_golden(daily):
    out = health_kpis(daily, AS_OF)
    a1 = _by_metric(out, 1)
    assert set(a1) == {"VO2 Max", "Body Fat %", "Resting Heart Rate", "Youth Bonus", "Stress", "Sleep Score"}
    rhr = a1["Resting Heart Rate"]
    assert (rhr["current_avg"], rhr["previous_avg"], rhr["pct_diff_avg"]) == (57.0, 62.0, -8.06)
    assert (rhr["pct_diff_min"], rhr["pct_diff_max"]) == (-6.67, -9.38)
    assert (rhr["current_latest_date"], rhr["current_latest"]) == (D(2024, 3, 31), 57.0)
    assert (rhr["current_record_count"], rhr["current_record_pct"], rhr["previous_record_count"]) == (3, 7.14, 2)
    vo2 = a1["VO2 Max"]
    assert (vo2["current_avg"], vo2["previous_avg"], vo2["pct_diff_avg"], vo2["pct_diff_min"], vo2["pct_diff_max"]) == (
        45.0, 41.0, 9.76, 10.0, 9.52,
    )
    assert (vo2["current_latest_date"], vo2["current_latest"], vo2["current_record_pct"]) == (D(2024, 3, 30), 46.0, 4.76)
    fat = a1["Body Fat %"]
    assert fat["current_avg"] is None and fat["previous_avg"] == 25.0 and fat["pct_diff_avg"] is None
    assert (fat["current_record_count"], fat["current_record_pct"], fat["previous_record_count"]) == (0, 0.0, 1)
    assert fat["current_latest"] is None and fat["current_latest_date"] is None
    sleep = a1["Sleep Score"]
    assert (sleep["current_avg"], sleep["previous_avg"], sleep["previous_record_count"]) == (80.0, None, 0)
    stress = a1["Stress"]
    assert (stress["current_avg"], stress["previous_avg"], stress["pct_diff_avg"]) == (25.0, 0.0, None)
    youth = a1["Youth Bonus"]
    assert (youth["pct_diff_avg"], youth["pct_diff_min"], youth["pct_diff_max"]) == (-233.33, -150.0, -400.0)


def test_health_kpis_period_edges(daily):
    out = health_kpis(daily, AS_OF)
    a2 = _by_metric(out, 2)
    assert len(a2) == 6
    for row in a2.values():
        assert row["previous_record_count"] is None and row["previous_record_pct"] is None
        assert row["previous_avg"] is None
    assert out.where("athlete_id = 3").count() == 0


def test_kpi_dashboard_golden(daily):
    rhr = _by_metric(kpi_dashboard(daily, AS_OF), 1)["Resting Heart Rate"]
    assert (rhr["avg_7d"], rhr["pct_diff_7d_vs_6w"], rhr["pct_diff_latest_vs_6w"]) == (56.5, -0.88, 0.0)
    assert (rhr["latest_val"], rhr["latest_date"]) == (57.0, D(2024, 3, 31))


def test_kpi_trends_status_and_labels(spark):
    dash = spark.createDataFrame(
        [
            (1, "Stress", -3.0, 10.0, None),
            (1, "VO2 Max", -3.0, 0.0, -0.88),
        ],
        "athlete_id bigint, metric string, pct_diff_avg_6w double, pct_diff_7d_vs_6w double, pct_diff_latest_vs_6w double",
    )
    rows = {(r["metric"], r["comparison"]): r for r in kpi_trends(dash).collect()}
    assert rows[("Stress", "avg_6w")]["status"] == "good"
    assert rows[("VO2 Max", "avg_6w")]["status"] == "bad"
    assert rows[("Stress", "latest_vs_6w")]["status"] == "neutral"
    assert rows[("Stress", "latest_vs_6w")]["label"] == "- 0%"
    assert rows[("Stress", "latest_vs_6w")]["direction"] is None
    assert rows[("VO2 Max", "7d_vs_6w")]["label"] == "- 0%"
    assert rows[("Stress", "7d_vs_6w")]["label"] == "▲ 10%"
    assert rows[("VO2 Max", "latest_vs_6w")]["label"] == "▼ -0.88%"
    assert rows[("VO2 Max", "latest_vs_6w")]["direction"] == "down"


def test_display_metric_shortens_resting_heart_rate(daily):
    names = {r["metric"]: r["display_metric"] for r in kpi_trends(kpi_dashboard(daily, AS_OF)).collect()}
    assert names["Resting Heart Rate"] == "Resting HR"
    assert names["VO2 Max"] == "VO2 Max"


def test_backfill_equals_one_evaluation_per_sunday(daily):
    start, end = D(2024, 2, 1), D(2024, 4, 30)
    back = health_kpis_backfill(daily, start, end)
    sundays = sorted({r["as_of"] for r in back.select("as_of").collect()})
    assert all(s.weekday() == 6 for s in sundays)
    for sunday in sundays:
        one = health_kpis(daily, sunday).collect()
        got = back.where(back.as_of == sunday).drop("as_of").collect()
        assert sorted(map(tuple, one), key=str) == sorted(map(tuple, got), key=str)


def test_population_quantiles_rank_bound(spark):
    values = [(i, "VO2 Max", float(v)) for i, v in enumerate([5, 1, 4, 2, 3, 3, 9, 7, 8, 6])] + [(99, "VO2 Max", None)]
    kpis = spark.createDataFrame(values, "athlete_id bigint, metric string, current_avg double")
    row = population_kpi_quantiles(kpis).collect()[0]
    ordered = sorted(v for _, _, v in values if v is not None)
    n = len(ordered)
    assert row["athletes"] == n
    for q, got in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
        ranks = [r for r in range(1, n + 1) if ordered[r - 1] == got]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_backfill_with_partial_weeks_matches_daily_evaluations(daily):
    start, end = D(2024, 2, 1), D(2024, 4, 30)
    back = health_kpis_backfill(daily, start, end, period_days=10)
    for sunday in sorted({r["as_of"] for r in back.select("as_of").collect()}):
        one = health_kpis(daily, sunday, period_days=10).collect()
        got = back.where(back.as_of == sunday).drop("as_of").collect()
        assert sorted(map(tuple, one), key=str) == sorted(map(tuple, got), key=str)


def test_include_future_counts_later_rows_as_current(spark, daily):
    later = spark.createDataFrame([(1, D(2037, 5, 1), 60.0, None, None, None, None, None)], SCHEMA)
    both = daily.unionByName(later)
    vo2 = _by_metric(health_kpis(both, AS_OF, include_future=True), 1)["VO2 Max"]
    assert vo2["current_max"] == 60.0 and vo2["current_latest_date"] == D(2037, 5, 1)
    assert _by_metric(health_kpis(both, AS_OF), 1)["VO2 Max"]["current_max"] == 46.0


def test_backfill_sorts_no_rows(daily, capsys):
    health_kpis_backfill(daily, D(2024, 2, 1), D(2024, 4, 30)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
