"""Weekly training goals: week-to-date progress, weekly history and the dashboard cards.

Goals are specs (name, target, what to add up, which rows count), so a team
can pass its own. All goals of a week are computed in one grouped aggregate
with conditional sums, counts and maxima: one scan of the activities and one
shuffle on the athlete (or athlete and week), with map-side partial
aggregation absorbing a shared account that holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.functions import capped_pct, local_time, round_half_up, round_half_up_whole, week_start
from vitals.sources.layout import prune_months


@dataclass(frozen=True)
class Goal:
    """A weekly goal.

    ``measure`` builds the column summed over matching rows, or is ``None`` to
    count them. ``matches`` selects the rows that feed the goal and
    ``records`` the rows whose start time counts as its last contribution
    (defaults to ``matches``).
    """

    name: str
    target: int
    matches: Callable[[], Column]
    measure: Callable[[], Column] | None = None
    records: Callable[[], Column] | None = None


def _name() -> Column:
    return F.lower(F.col("activity_name"))


def _type() -> Column:
    return F.lower(F.col("activity_type"))


def match_activities(
    df: DataFrame, name: str | None = None, type_key: str | None = None, negate: bool = False
) -> DataFrame:
    """Case-insensitive equality (or exclusion) on name and/or type; NULL matches neither way."""
    cond = F.lit(True)
    if name is not None:
        cond = cond & (_name() == F.lit(name.lower()))
    if type_key is not None:
        cond = cond & (_type() == F.lit(type_key.lower()))
    return df.where(~cond if negate else cond)


def _cardio() -> Column:
    return _name().isNotNull() & (_name() != F.lit("martial arts"))


# The four weekly goals of the dashboard, in name order, with their targets.
DEFAULT_GOALS: tuple[Goal, ...] = (
    Goal(
        "Cardio",
        90,
        matches=_cardio,
        measure=lambda: F.col("vigorous_minutes"),
        records=lambda: _cardio() & (F.col("vigorous_minutes") > 0),
    ),
    Goal("Flexibility", 3, matches=lambda: _type() == F.lit("pilates")),
    Goal("Sauna", 60, matches=lambda: _name() == F.lit("martial arts"), measure=lambda: F.col("duration_min")),
    Goal("Strength", 3, matches=lambda: _type() == F.lit("strength_training")),
)


def as_timestamp(value) -> dt.datetime:
    """A local timestamp parameter from text, a datetime or a date (its midnight)."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value).replace("T", " "))


def monday_of(value) -> dt.date:
    d = as_timestamp(value).date()
    return d - dt.timedelta(days=d.weekday())


def week_to_date(df: DataFrame, as_of, ts_col: str = "start_time", include_future: bool = False) -> DataFrame:
    """Rows from Monday 00:00 of ``as_of``'s week up to ``as_of``, both included (no upper bound
    with ``include_future``)."""
    end = as_timestamp(as_of)
    start = dt.datetime.combine(monday_of(end), dt.time())
    if include_future:
        return prune_months(df, start, None).where(F.col(ts_col) >= local_time(start))
    return prune_months(df, start, end).where(F.col(ts_col).between(local_time(start), local_time(end)))


def goal_sum(measure: Column, predicate: Column) -> Column:
    """Sum of ``measure`` over matching rows, NULL measures adding 0; 0 when nothing matches."""
    return F.coalesce(F.sum(F.when(predicate, F.coalesce(measure.cast("double"), F.lit(0.0)))), F.lit(0.0))


def goal_count(predicate: Column) -> Column:
    """Number of matching rows, as a double."""
    return F.count_if(predicate).cast("double")


def last_recorded(predicate: Column, ts_col: str = "start_time") -> Column:
    """Latest start time among matching rows, NULL when none match."""
    return F.max(F.when(predicate, F.col(ts_col)))


def _goal_aggs(goals: Sequence[Goal], window: Column) -> list[Column]:
    """Progress and last contributing start of every goal, as conditional aggregates."""
    aggs = []
    for i, g in enumerate(goals):
        hit = window & g.matches()
        progress = goal_count(hit) if g.measure is None else goal_sum(g.measure(), hit)
        aggs.append(progress.alias(f"_p{i}"))
        aggs.append(last_recorded(window & (g.records or g.matches)()).alias(f"_l{i}"))
    return aggs


def week_progress(
    activities: DataFrame, as_of, goals: Sequence[Goal] = DEFAULT_GOALS, include_future: bool = False
) -> DataFrame:
    """Four rows per athlete in ``activities`` (one per goal), even when idle this week.

    progress sums or counts the matching rows from Monday 00:00 to ``as_of``;
    percentage is progress / target at four decimals, not capped.

    The roster is one pruned column of the whole table (a distinct with
    map-side partial aggregation); the goals read only the week's rows, whose
    time bounds reach the Parquet scan. Idle athletes get zeros from the
    left join.
    """
    roster = activities.select("athlete_id").distinct()
    week = week_to_date(activities, as_of, include_future=include_future).groupBy("athlete_id").agg(*_goal_aggs(goals, F.lit(True)))
    totals = roster.join(week, "athlete_id", "left").select(
        "athlete_id",
        *[
            F.coalesce(F.col(f"_p{i}"), F.lit(0.0)).alias(f"_p{i}") if k == "p" else F.col(f"_l{i}")
            for i in range(len(goals))
            for k in ("p", "l")
        ],
    )
    return stack_goals(totals, goals, ("athlete_id",))


def stack_goals(totals: DataFrame, goals: Sequence[Goal], keys: Sequence[str]) -> DataFrame:
    """One goal row per key from the per-goal total columns: name, progress, target, last start, ratio."""
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(g.name).alias("goal_name"),
                    F.col(f"_p{i}").alias("progress"),
                    F.lit(g.target).cast("int").alias("target"),
                    F.col(f"_l{i}").alias("last_recorded"),
                    round_half_up(F.col(f"_p{i}") / F.lit(float(g.target)), 4).alias("percentage"),
                )
                for i, g in enumerate(goals)
            ]
        )
    )
    return totals.select(*keys, rows)


# History column names for the default goals, in the same order.
HISTORY_COLUMNS = {"Cardio": "cardio_pct", "Sauna": "sauna_pct", "Flexibility": "flexibility_pct", "Strength": "strength_pct"}


def week_history(
    activities: DataFrame, as_of, goals: Sequence[Goal] = DEFAULT_GOALS, cap: bool = True
) -> DataFrame:
    """One row per athlete and Monday week, without gaps, from the week of the athlete's first
    activity at or before ``as_of`` to the week of ``as_of``.

    Each goal's ratio follows ``week_progress`` for that week; the total is
    the mean of the unrounded ratios, each first capped at 1 (``cap=False``
    leaves them uncapped). A week without activities gives zeros.
    """
    end = as_timestamp(as_of)
    last_week = monday_of(end)
    seen = prune_months(activities, None, end).where(F.col("start_time") <= local_time(end))
    weekly = seen.groupBy("athlete_id", week_start("start_time").alias("week_start")).agg(
        *_goal_aggs(goals, F.lit(True))
    )
    spine = (
        weekly.groupBy("athlete_id")
        .agg(F.min("week_start").alias("_first"))
        .select("athlete_id", F.explode(F.sequence("_first", F.lit(last_week), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    )
    full = spine.join(weekly, ["athlete_id", "week_start"], "left")
    ratios = []
    for i, g in enumerate(goals):
        ratios.append(F.coalesce(F.col(f"_p{i}"), F.lit(0.0)) / F.lit(float(g.target)))
    capped = [F.least(r, F.lit(1.0)) if cap else r for r in ratios]
    total = capped[0]
    for c in capped[1:]:
        total = total + c
    total = total / F.lit(float(len(goals)))
    named = [(HISTORY_COLUMNS.get(g.name, f"{g.name.lower()}_pct"), r) for g, r in zip(goals, ratios, strict=True)]
    order = list(HISTORY_COLUMNS.values())
    named.sort(key=lambda nr: order.index(nr[0]) if nr[0] in order else len(order))
    return full.select(
        "athlete_id",
        "week_start",
        *[round_half_up(r, 4).alias(n) for n, r in named],
        round_half_up(total, 4).alias("total_completion_pct"),
    )


def goal_status(progress: DataFrame) -> DataFrame:
    """The dashboard's progress card per athlete and goal.

    unit is minutes for time goals; the label shows whole progress and target;
    fill is capped at 100; complete from 100; overflow is the part past 100,
    itself capped at 100.
    """
    pct = F.col("percentage") * F.lit(100.0)
    unit = F.when(F.col("goal_name").rlike("Cardio|Sauna|Minutes"), F.lit("minutes")).otherwise(F.lit("sessions"))
    label = F.concat_ws(
        " ",
        round_half_up_whole("progress").cast("string"),
        F.lit("/"),
        round_half_up_whole("target").cast("string"),
        unit,
    )
    return progress.select(
        "athlete_id",
        "goal_name",
        unit.alias("unit"),
        label.alias("units_label"),
        F.least(pct, F.lit(100.0)).alias("fill_pct"),
        (pct >= 100).alias("complete"),
        F.when(pct > 100, F.least(pct - F.lit(100.0), F.lit(100.0))).otherwise(F.lit(0.0)).alias("overflow_pct"),
    )


def history_status(history: DataFrame, as_of) -> DataFrame:
    """History bars as percentages capped at 100 (NULL as 0), plus the newest week's headline.

    Every athlete's history ends at the week of ``as_of``, so the newest week
    is known without a window over the athlete's rows.
    """
    newest = F.col("week_start") == F.lit(monday_of(as_of))
    headline = F.when(newest, round_half_up_whole(F.col("total_completion_pct") * F.lit(100.0)).cast("int"))
    return history.select(
        "athlete_id",
        "week_start",
        capped_pct("cardio_pct").alias("cardio_bar"),
        capped_pct("sauna_pct").alias("sauna_bar"),
        capped_pct("flexibility_pct").alias("flexibility_bar"),
        capped_pct("strength_pct").alias("strength_bar"),
        capped_pct("total_completion_pct").alias("total_bar"),
        headline.alias("headline_pct"),
    )


__all__ = [
    "DEFAULT_GOALS",
    "Goal",
    "as_timestamp",
    "goal_count",
    "goal_sum",
    "last_recorded",
    "goal_status",
    "history_status",
    "match_activities",
    "monday_of",
    "stack_goals",
    "week_history",
    "week_progress",
    "week_to_date",
]
