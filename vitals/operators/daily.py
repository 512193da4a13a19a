"""Daily summary reports: the latest sync per day and the report's daily numbers.

A day can be synced several times, an early sync holding smaller totals, so
every report starts from ``daily_summary_latest``. The merge is a grouped
``max`` over a struct led by ``synced_at``: a hash aggregate with map-side
partial aggregation, no sort and no window, so repeated syncs of one day
collapse before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.functions import (
    local_time,
    round_half_even_whole,
    round_half_up,
    to_hours,
    to_km,
    week_start,
    zero_if_missing,
)
from vitals.operators.kpis import as_date
from vitals.sources.layout import prune_months, without_month

DEFAULT_STEP_GOAL = 10000
# Step bands: fewer than 5,000 steps is low, more than 15,000 is high.
LOW_STEPS = 5000
HIGH_STEPS = 15000
# Millilitres in one cup of water.
CUP_ML = 240.0


def daily_summary_latest(daily_summary: DataFrame, start=None, end=None) -> DataFrame:
    """One row per athlete and date: the sync with the greatest ``synced_at``, all columns as they are.

    Rows tied on ``synced_at`` are exact copies, so the choice is unique, and
    applying it again (or to the input plus its own output) changes nothing.
    With ``start`` or ``end``, only days from or up to these dates are read.
    """
    first, last = (None if d is None else as_date(d) for d in (start, end))
    daily_summary = without_month(prune_months(daily_summary, first, last))
    if first is not None:
        daily_summary = daily_summary.where(F.col("date") >= F.lit(first))
    if last is not None:
        daily_summary = daily_summary.where(F.col("date") <= F.lit(last))
    others = [c for c in daily_summary.columns if c not in ("athlete_id", "date", "synced_at")]
    fixed_width = all(
        isinstance(daily_summary.schema[c].dataType, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType))
        for c in others
    )
    if fixed_width:
        # One max_by per column keeps every aggregation buffer fixed-width, so Spark uses a hash
        # aggregate; tied syncs are exact copies, so the columns stay from one row.
        latest = daily_summary.groupBy("athlete_id", "date").agg(
            F.max("synced_at").alias("synced_at"), *[F.max_by(c, "synced_at").alias(c) for c in others]
        )
        return latest.select("athlete_id", "date", "synced_at", *others)
    latest = daily_summary.groupBy("athlete_id", "date").agg(F.max(F.struct("synced_at", *others)).alias("_s"))
    return latest.select("athlete_id", "date", *[F.col(f"_s.{c}").alias(c) for c in ["synced_at", *others]])


def merge_latest_syncs(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert newly arrived syncs into a merged table: the latest sync per athlete and day wins."""
    return daily_summary_latest(current.unionByName(incoming, allowMissingColumns=True))


def _totals_columns() -> dict[str, F.Column]:
    return {
        "steps": zero_if_missing("steps").cast("bigint"),
        "calories": F.coalesce(F.col("calories"), F.lit(0.0)),
        "active_calories": F.coalesce(F.col("active_calories"), F.lit(0.0)),
        "distance_km": to_km("distance_m"),
    }


def _wellness_columns() -> dict[str, F.Column]:
    return {
        "sleep_hours": to_hours("sleep_s"),
        "deep_sleep_hours": to_hours("deep_sleep_s"),
        "resting_heart_rate": F.col("resting_heart_rate"),
        "max_heart_rate": F.col("max_heart_rate"),
        "average_stress": F.col("average_stress"),
        "max_stress": F.col("max_stress"),
    }


def _step_columns(default_goal: int) -> dict[str, F.Column]:
    steps = zero_if_missing("steps").cast("bigint")
    goal = F.coalesce(F.col("step_goal"), F.lit(default_goal)).cast("bigint")
    pct = F.when(goal == 0, F.lit(0).cast("bigint")).otherwise(
        round_half_even_whole(steps.cast("double") / goal.cast("double") * F.lit(100.0))
    )
    band = F.when(steps < LOW_STEPS, F.lit("low")).when(steps > HIGH_STEPS, F.lit("high")).otherwise(F.lit("mid"))
    return {"steps": steps, "goal": goal, "goal_pct": pct, "band": band}


def _select(latest: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    return latest.select("athlete_id", "date", *[c.alias(n) for n, c in columns.items()])


def daily_totals(latest: DataFrame) -> DataFrame:
    """Steps, total and active calories (NULL as 0) and distance in km at two decimals."""
    return _select(latest, _totals_columns())


def wellness_metrics(latest: DataFrame) -> DataFrame:
    """Sleep and deep-sleep hours at one decimal (0 when missing), heart rate and stress as they are."""
    return _select(latest, _wellness_columns())


def step_progress(latest: DataFrame, default_goal: int = DEFAULT_STEP_GOAL) -> DataFrame:
    """Whole percentage of the step goal (halves to even; 0 for a zero goal) and an activity band."""
    return _select(latest, _step_columns(default_goal))


def daily_report(latest: DataFrame, default_goal: int = DEFAULT_STEP_GOAL) -> DataFrame:
    """The report's daily numbers in one projection: totals, wellness and step progress per athlete and day."""
    return _select(latest, {**_totals_columns(), **_wellness_columns(), **_step_columns(default_goal)})


def hydration_progress(latest: DataFrame) -> DataFrame:
    """Days with water intake: whole ml, and the whole % of a positive goal or else 240 ml cups."""
    intake = F.col("hydration_ml").try_cast("bigint")
    goal = F.col("hydration_goal_ml")
    has_goal = goal.isNotNull() & (goal > 0)
    return latest.where(F.col("hydration_ml").isNotNull() & (F.col("hydration_ml") != 0)).select(
        "athlete_id",
        "date",
        intake.alias("intake_ml"),
        F.when(has_goal, round_half_even_whole(intake.cast("double") / goal * F.lit(100.0))).alias("goal_pct"),
        F.when(~has_goal, round_half_up(intake.cast("double") / F.lit(CUP_ML), 1)).alias("cups"),
    )


def date_spine(keys: DataFrame, start, end, key: str = "athlete_id") -> DataFrame:
    """Every date from ``start`` to ``end`` for each key: one generated row per key and day.

    The rows per key are bounded by the length of the range, not by the data.
    """
    s, e = as_date(start), as_date(end)
    return keys.select(key, F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date"))


def daily_step_series(latest: DataFrame, start, end) -> DataFrame:
    """A gap-free daily step series from ``start`` to ``end`` for athletes with a summary in the range."""
    s, e = as_date(start), as_date(end)
    inside = latest.where(F.col("date").between(F.lit(s), F.lit(e))).select("athlete_id", "date", "steps", "step_goal")
    athletes = inside.select("athlete_id").distinct()
    return date_spine(athletes, s, e).join(inside, ["athlete_id", "date"], "left").select(
        "athlete_id", "date", "steps", "step_goal"
    )


def weekly_rollup(latest: DataFrame, activities: DataFrame, as_of, weeks: int = 52) -> DataFrame:
    """Per athlete and Monday week over the last ``weeks`` weeks up to ``as_of``: summary days,
    steps, average stress, and activity count and intensity minutes.

    Both sides are aggregated to one row per athlete and week before they
    meet, so the full join moves only weekly rows.
    """
    end = as_date(as_of)
    first = end - dt.timedelta(days=end.weekday()) - dt.timedelta(weeks=weeks - 1)
    days = (
        latest.where(F.col("date").between(F.lit(first), F.lit(end)))
        .groupBy("athlete_id", week_start("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("steps").cast("bigint").alias("total_steps"),
            F.avg("average_stress").alias("avg_stress"),
        )
    )
    act_date = F.to_date("start_time")
    acts = (
        prune_months(activities, first, end).where(
            (F.col("start_time") >= local_time(dt.datetime.combine(first, dt.time())))
            & (F.col("start_time") < local_time(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
        )
        .groupBy("athlete_id", week_start(act_date).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.sum(F.coalesce(F.col("moderate_minutes"), F.lit(0))).cast("bigint").alias("moderate_minutes"),
            F.sum(F.coalesce(F.col("vigorous_minutes"), F.lit(0))).cast("bigint").alias("vigorous_minutes"),
        )
    )
    both = days.join(acts, ["athlete_id", "week_start"], "full")
    return both.select(
        "athlete_id",
        "week_start",
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
        "total_steps",
        "avg_stress",
        F.coalesce(F.col("activities"), F.lit(0)).cast("bigint").alias("activities"),
        F.coalesce(F.col("moderate_minutes"), F.lit(0)).cast("bigint").alias("moderate_minutes"),
        F.coalesce(F.col("vigorous_minutes"), F.lit(0)).cast("bigint").alias("vigorous_minutes"),
    )


def latest_body_battery(latest: DataFrame, as_of) -> DataFrame:
    """Per athlete, the latest day up to ``as_of`` with a body-battery reading, with both values."""
    end = as_date(as_of)
    has = F.col("battery_charged").isNotNull() | F.col("battery_drained").isNotNull()
    best = (
        latest.where((F.col("date") <= F.lit(end)) & has)
        .groupBy("athlete_id")
        .agg(F.max(F.struct("date", "battery_charged", "battery_drained")).alias("_b"))
    )
    return best.select("athlete_id", "_b.date", "_b.battery_charged", "_b.battery_drained")


__all__ = [
    "daily_step_series",
    "daily_summary_latest",
    "daily_report",
    "daily_totals",
    "date_spine",
    "hydration_progress",
    "latest_body_battery",
    "merge_latest_syncs",
    "step_progress",
    "weekly_rollup",
    "wellness_metrics",
]


def build_daily_stats(latest: DataFrame, weigh_ins: DataFrame, fitness_age: DataFrame) -> DataFrame:
    """The wide daily health table, one row per athlete and day found in any source.

    Summary metrics come from the day's latest sync, the youth bonus from the
    day's fitness age, and body fat from the day's last weigh-in (greatest
    ``measured_at``, a missing time ranking lowest, then the greatest id),
    even when that weigh-in has no body fat. Each source is first reduced to
    one row per athlete and day; nothing is carried over between days.
    """
    summary = latest.select(
        "athlete_id", "date", "vo2_max", "resting_heart_rate", "average_stress", "sleep_score"
    )
    order = F.struct(F.col("measured_at").isNotNull(), F.col("measured_at"), F.col("sample_id"))
    fat = weigh_ins.groupBy("athlete_id", "date").agg(F.max_by(F.col("body_fat"), order).alias("body_fat"))
    youth = fitness_age.select("athlete_id", "date", "youth_bonus")
    joined = summary.join(fat, ["athlete_id", "date"], "full").join(youth, ["athlete_id", "date"], "full")
    return joined.select(
        "athlete_id",
        "date",
        F.col("vo2_max").cast("double").alias("vo2_max"),
        F.col("body_fat").cast("double").alias("body_fat"),
        F.col("resting_heart_rate").cast("bigint").alias("resting_heart_rate"),
        F.col("youth_bonus").cast("double").alias("youth_bonus"),
        F.col("average_stress").cast("bigint").alias("average_stress"),
        F.col("sleep_score").cast("bigint").alias("sleep_score"),
    )
