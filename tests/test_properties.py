"""Properties every per-athlete view keeps: input order and partitioning do not matter, athletes are
independent, and the plans read only what they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitals import jobs
from vitals.operators import daily, goals, kpis
from vitals.sources.tables import read_table

VIEWS = {
    "health_kpis": ("daily_stats", lambda df: kpis.health_kpis(df, jobs.AS_OF_DATE)),
    "kpi_dashboard": ("daily_stats", lambda df: kpis.kpi_dashboard(df, jobs.AS_OF_DATE)),
    "week_progress": ("activities", lambda df: goals.week_progress(df, jobs.AS_OF)),
    "week_history": ("activities", lambda df: goals.week_history(df, jobs.AS_OF)),
    "daily_summary_latest": ("daily_summary", daily.daily_summary_latest),
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_partitioning_and_order_do_not_matter(spark, data_root, name):
    table, view = VIEWS[name]
    src = read_table(spark, f"{data_root}/odd", table)
    shuffled = src.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert _rows(view(src)) == _rows(view(shuffled))


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_athletes_are_independent(spark, data_root, name):
    table, view = VIEWS[name]
    src = read_table(spark, f"{data_root}/odd", table)
    some = [r["athlete_id"] for r in src.select("athlete_id").distinct().orderBy("athlete_id").limit(5).collect()]
    alone = view(src.where(F.col("athlete_id").isin(some)))
    together = view(src).where(F.col("athlete_id").isin(some))
    assert _rows(alone) == _rows(together)


def test_week_history_newest_week_equals_week_progress(spark, data_root):
    acts = read_table(spark, f"{data_root}/odd", "activities")
    hist = goals.week_history(acts, jobs.AS_OF).where(F.col("week_start") == F.lit(goals.monday_of(jobs.AS_OF)))
    prog = goals.week_progress(acts, jobs.AS_OF)
    cardio = {r["athlete_id"]: r["percentage"] for r in prog.where("goal_name = 'Cardio'").collect()}
    for r in hist.collect():
        assert r["cardio_pct"] == cardio[r["athlete_id"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plan_is_one_scan_without_join_or_python(spark, data_root):
    plan = _plan(kpis.health_kpis(read_table(spark, f"{data_root}/sf0.001", "daily_stats"), jobs.AS_OF_DATE))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan


def test_week_progress_reads_only_the_week_for_goals(spark, data_root):
    plan = _plan(goals.week_progress(read_table(spark, f"{data_root}/sf0.001", "activities"), jobs.AS_OF))
    assert "GreaterThanOrEqual(start_time" in plan
    assert "ReadSchema: struct<athlete_id:bigint>" in plan


def test_no_python_evaluation_in_any_query_plan(spark, data_root):
    tables = f"{data_root}/sf0.001"
    names = [n for n in dir(jobs) if n.startswith("run_") and getattr(jobs, n).__module__ == jobs.__name__]
    skip = {"run_export_json_lines", "run_export_staging_csv", "run_publish_snapshots", "run_refresh_run",
            "run_upload_stream_ingest", "run_refresh_stream", "run_bundle_stream_upsert", "run_weigh_in_stream_upsert",
            "run_bp_stream_upsert"}
    for name in sorted(set(names) - skip):
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name
