"""Health KPIs: the last six weeks of daily readings against the six weeks before.

The daily table is wide (one nullable column per metric). Every view here
reads it once, filtered to the dates it needs so the bounds reach the Parquet
scan, turns it long with ``unpivot`` (one Expand, no union of scans) and
computes both periods in one grouped aggregate with conditional aggregates.
The period comparison is therefore a single shuffle on ``(athlete_id,
metric)`` with map-side partial aggregation, not a self-join, and a skewed
athlete is combined on the map side before it reaches the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.functions import pct_change, round_half_up
from vitals.sources.layout import prune_months

# Dashboard metric labels and the daily_stats column each one reads, in display order.
METRICS: tuple[tuple[str, str], ...] = (
    ("VO2 Max", "vo2_max"),
    ("Body Fat %", "body_fat"),
    ("Resting Heart Rate", "resting_heart_rate"),
    ("Youth Bonus", "youth_bonus"),
    ("Stress", "average_stress"),
    ("Sleep Score", "sleep_score"),
)

# Metric-name fragments for which a fall is an improvement (case-sensitive).
LOWER_IS_BETTER = ("Stress", "Fat", "Age", "Weight", "Rate")

KPI_COLUMNS = (
    "athlete_id",
    "metric",
    "current_avg",
    "previous_avg",
    "pct_diff_avg",
    "current_min",
    "previous_min",
    "pct_diff_min",
    "current_max",
    "previous_max",
    "pct_diff_max",
    "current_latest_date",
    "current_latest",
    "current_record_count",
    "current_record_pct",
    "previous_record_count",
    "previous_record_pct",
)


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """A date parameter from text, a date or a datetime (its date part)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def trailing_window(df: DataFrame, as_of, days: int, date_col: str = "date") -> DataFrame:
    """Rows dated within the ``days`` days ending at ``as_of``, both ends included."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    return prune_months(df, start, end).where(F.col(date_col).between(F.lit(start), F.lit(end)))


def label_period(df: DataFrame, as_of, days: int = 42, date_col: str = "date") -> DataFrame:
    """Tag rows ``Current`` (the last ``days`` days) or ``Previous`` (the ``days`` before) and drop the rest."""
    end = as_date(as_of)
    cur_start = end - dt.timedelta(days=days - 1)
    prev_start = end - dt.timedelta(days=2 * days - 1)
    d = F.col(date_col)
    period = F.when(d.between(F.lit(cur_start), F.lit(end)), F.lit("Current")).when(
        d.between(F.lit(prev_start), F.lit(cur_start - dt.timedelta(days=1))), F.lit("Previous")
    )
    return trailing_window(df, end, 2 * days, date_col).withColumn("period", period).where(F.col("period").isNotNull())


def unpivot_metrics(
    daily_stats: DataFrame, metrics: Sequence[tuple[str, str]] = METRICS, keys: Sequence[str] = ("athlete_id", "date")
) -> DataFrame:
    """Wide daily readings to ``(keys..., metric, value)`` rows, NULL readings kept, values as doubles."""
    slots = [f"_m{i}" for i in range(len(metrics))]
    wide = daily_stats.select(
        *keys, *[F.col(col).cast("double").alias(slot) for slot, (_, col) in zip(slots, metrics, strict=True)]
    )
    long = wide.unpivot(list(keys), slots, "slot", "value")
    names = F.create_map(*[F.lit(x) for slot, (name, _) in zip(slots, metrics, strict=True) for x in (slot, name)])
    return long.select(*keys, names[F.col("slot")].alias("metric"), "value")


def _latest(cond: Column) -> Column:
    """Latest date holding a non-NULL value, and the largest value on it (constant state per group)."""
    return F.max(F.when(cond & F.col("value").isNotNull(), F.struct(F.col("date"), F.col("value"))))


def _period_stats(
    daily_stats: DataFrame,
    as_of,
    days: int,
    metrics: Sequence[tuple[str, str]],
    recent_days: int | None = None,
    keys: Sequence[str] = ("athlete_id",),
    include_future: bool = False,
) -> DataFrame:
    """One row per key and metric with both periods' statistics, unrounded.

    ``keys`` may hold extra grouping columns (the backfill adds ``as_of``).
    Input that already carries an ``is_current`` flag is taken as framed;
    otherwise the two periods ending at ``as_of`` are cut out here.
    """
    if "is_current" not in daily_stats.columns:
        end = as_date(as_of)
        cur_start = end - dt.timedelta(days=days - 1)
        if include_future:
            first_day = end - dt.timedelta(days=2 * days - 1)
            framed = prune_months(daily_stats, first_day, None).where(F.col("date") >= F.lit(first_day))
        else:
            framed = trailing_window(daily_stats, end, 2 * days)
        framed = framed.withColumn("is_current", F.col("date") >= F.lit(cur_start))
        if recent_days is not None:
            framed = framed.withColumn("is_recent", F.col("date") >= F.lit(end - dt.timedelta(days=recent_days - 1)))
    else:
        framed = daily_stats
    extra = ["is_current"] + (["is_recent"] if recent_days is not None else [])
    long = unpivot_metrics(framed, metrics, keys=(*keys, "date", *extra))
    cur = F.col("is_current")
    prev = ~F.col("is_current")
    v = F.col("value")
    aggs = [
        F.count_if(cur).alias("_current_rows"),
        F.count_if(prev).alias("_previous_rows"),
        F.avg(F.when(cur, v)).alias("current_avg"),
        F.avg(F.when(prev, v)).alias("previous_avg"),
        F.min(F.when(cur, v)).alias("current_min"),
        F.min(F.when(prev, v)).alias("previous_min"),
        F.max(F.when(cur, v)).alias("current_max"),
        F.max(F.when(prev, v)).alias("previous_max"),
        _latest(cur).alias("_latest"),
        F.count(F.when(cur, v)).alias("current_record_count"),
        F.count(F.when(prev, v)).alias("_previous_values"),
    ]
    if recent_days is not None:
        aggs.append(F.avg(F.when(F.col("is_recent"), v)).alias("avg_recent"))
    return long.groupBy(*keys, "metric").agg(*aggs).where(F.col("_current_rows") > 0)


def r2(c: Column | str) -> Column:
    """Half-up rounding to two decimals, the precision of every KPI double."""
    return round_half_up(c, 2)


def _kpi_select(stats: DataFrame, days: int, keys: Sequence[str]) -> DataFrame:
    prev_count = F.when(F.col("_previous_rows") > 0, F.col("_previous_values"))
    return stats.select(
        *keys,
        "metric",
        r2("current_avg").alias("current_avg"),
        r2("previous_avg").alias("previous_avg"),
        r2(pct_change("current_avg", "previous_avg")).alias("pct_diff_avg"),
        r2("current_min").alias("current_min"),
        r2("previous_min").alias("previous_min"),
        r2(pct_change("current_min", "previous_min")).alias("pct_diff_min"),
        r2("current_max").alias("current_max"),
        r2("previous_max").alias("previous_max"),
        r2(pct_change("current_max", "previous_max")).alias("pct_diff_max"),
        F.col("_latest.date").alias("current_latest_date"),
        r2("_latest.value").alias("current_latest"),
        F.col("current_record_count"),
        r2(F.col("current_record_count") / F.lit(float(days)) * 100).alias("current_record_pct"),
        prev_count.alias("previous_record_count"),
        r2(prev_count / F.lit(float(days)) * 100).alias("previous_record_pct"),
    )


def health_kpis(
    daily_stats: DataFrame,
    as_of,
    period_days: int = 42,
    metrics: Sequence[tuple[str, str]] = METRICS,
    include_future: bool = False,
) -> DataFrame:
    """Per athlete and metric: average, minimum and maximum of the last ``period_days`` days against
    the ``period_days`` before, their % change, the latest reading and coverage.

    An athlete appears only with a row in the current period. NULL readings
    are ignored by the statistics; a period without rows gives NULL counts,
    one with only NULL readings gives 0. Doubles are rounded half up to two
    decimals after the % changes are taken on unrounded values. Rows dated
    after ``as_of`` are ignored unless ``include_future``, which counts them
    in the current period as a view without an upper bound does.
    """
    stats = _period_stats(daily_stats, as_of, period_days, metrics, include_future=include_future)
    return _kpi_select(stats, period_days, ("athlete_id",))


def kpi_dashboard(
    daily_stats: DataFrame,
    as_of,
    period_days: int = 42,
    recent_days: int = 7,
    metrics: Sequence[tuple[str, str]] = METRICS,
    include_future: bool = False,
) -> DataFrame:
    """The dashboard's three comparisons per athlete and metric: six weeks against the six before,
    the last seven days against six weeks, and the latest reading against six weeks."""
    stats = _period_stats(
        daily_stats, as_of, period_days, metrics, recent_days=recent_days, include_future=include_future
    )
    latest = F.col("_latest.value")
    return stats.select(
        "athlete_id",
        "metric",
        F.col("_latest.date").alias("latest_date"),
        r2("current_avg").alias("current_6w_avg"),
        r2(pct_change("current_avg", "previous_avg")).alias("pct_diff_avg_6w"),
        r2("avg_recent").alias("avg_7d"),
        r2(pct_change("avg_recent", "current_avg")).alias("pct_diff_7d_vs_6w"),
        r2(latest).alias("latest_val"),
        r2(pct_change(latest, "current_avg")).alias("pct_diff_latest_vs_6w"),
    )


def sundays_between(start, end) -> tuple[dt.date, dt.date]:
    """The first and last Sunday within ``[start, end]``."""
    s, e = as_date(start), as_date(end)
    first = s + dt.timedelta(days=(6 - s.weekday()) % 7)
    last = e - dt.timedelta(days=(e.weekday() + 1) % 7)
    return first, last


def health_kpis_backfill(
    daily_stats: DataFrame, start, end, period_days: int = 42, metrics: Sequence[tuple[str, str]] = METRICS
) -> DataFrame:
    """``health_kpis`` evaluated at every Sunday from ``start`` to ``end``, with an ``as_of`` column.

    Every evaluation sees the whole table. Instead of one job per Sunday, the
    readings are first reduced to partial statistics per athlete, metric and
    Monday week (row and value counts, sum, min, max, latest reading); a
    Sunday's two periods are exactly the twelve weeks ending on it, so each
    weekly partial is fanned out to the at most ``2 * period_days / 7``
    Sundays it feeds and merged in one grouped aggregate. The fan-out is
    bounded by the period length, not by the data. The partials are dealt out
    by athlete and metric before it, so the fanned rows are never shuffled, and
    the latest reading is kept as one maximum per weekday, so no aggregate sorts
    its rows. Periods that are not whole weeks fall back to fanning out the
    daily rows.
    """
    first, last = sundays_between(start, end)
    empty = first > last
    span = 2 * period_days - 1
    d = F.col("date")
    framed = prune_months(daily_stats, first - dt.timedelta(days=span), last).where(
        d.between(F.lit(first - dt.timedelta(days=span)), F.lit(last)) & F.lit(not empty)
    )
    if period_days % 7:
        return _backfill_daily(framed, first, last, period_days, metrics)
    long = unpivot_metrics(framed, metrics)
    v = F.col("value")
    days = [f"_day{i}" for i in range(7)]
    weekly = long.groupBy("athlete_id", "metric", F.trunc("date", "week").alias("week")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(v).alias("total"),
        F.count(v).alias("values"),
        F.min(v).alias("low"),
        *[F.max(F.when(F.weekday("date") == i, v)).alias(day) for i, day in enumerate(days)],
    )
    newest = [*enumerate(days)][::-1]
    weekly = weekly.select(
        *[c for c in weekly.columns if c not in days],
        F.greatest(*days).alias("high"),
        F.coalesce(*[F.when(F.col(day).isNotNull(), F.date_add("week", i)) for i, day in newest]).alias("latest_date"),
        F.coalesce(*[F.col(day) for _, day in newest]).alias("latest_value"),
    ).repartition("athlete_id", "metric")
    week_end = F.date_add("week", 6)
    lo = F.greatest(week_end, F.lit(first))
    hi = F.least(F.date_add(week_end, 7 * (2 * period_days // 7 - 1)), F.lit(last))
    fanned = weekly.withColumn(
        "as_of", F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))))
    ).withColumn("is_current", F.col("week") >= F.date_sub("as_of", period_days - 1))
    cur = F.col("is_current")
    prev = ~cur
    stats = (
        fanned.groupBy("as_of", "athlete_id", "metric")
        .agg(
            F.sum(F.when(cur, F.col("rows"))).alias("_current_rows"),
            F.coalesce(F.sum(F.when(prev, F.col("rows"))), F.lit(0)).alias("_previous_rows"),
            F.try_divide(F.sum(F.when(cur, F.col("total"))), F.sum(F.when(cur, F.col("values")))).alias("current_avg"),
            F.try_divide(F.sum(F.when(prev, F.col("total"))), F.sum(F.when(prev, F.col("values")))).alias("previous_avg"),
            F.min(F.when(cur, F.col("low"))).alias("current_min"),
            F.min(F.when(prev, F.col("low"))).alias("previous_min"),
            F.max(F.when(cur, F.col("high"))).alias("current_max"),
            F.max(F.when(prev, F.col("high"))).alias("previous_max"),
            F.max(F.when(cur, F.col("latest_date"))).alias("_latest_date"),
            F.max_by("latest_value", F.when(cur, F.col("latest_date"))).alias("_latest_value"),
            F.coalesce(F.sum(F.when(cur, F.col("values"))), F.lit(0)).alias("current_record_count"),
            F.coalesce(F.sum(F.when(prev, F.col("values"))), F.lit(0)).alias("_previous_values"),
        )
        .where(F.col("_current_rows") > 0)
        .withColumn("_latest", F.struct(F.col("_latest_date").alias("date"), F.col("_latest_value").alias("value")))
    )
    return _kpi_select(stats, period_days, ("as_of", "athlete_id"))


def _backfill_daily(framed: DataFrame, first, last, period_days: int, metrics) -> DataFrame:
    """Backfill by fanning each daily row out to the Sundays whose periods contain it."""
    span = 2 * period_days - 1
    d = F.col("date")
    lo_sunday = F.next_day(F.date_sub(F.greatest(d, F.lit(first)), 1), "Sun")
    hi = F.least(F.date_add(d, span), F.lit(last))
    sundays = F.when(lo_sunday <= hi, F.sequence(lo_sunday, hi, F.expr("INTERVAL 7 DAYS")))
    fanned = framed.withColumn("as_of", F.explode(sundays)).withColumn(
        "is_current", d >= F.date_sub(F.col("as_of"), period_days - 1)
    )
    stats = _period_stats(fanned, None, period_days, metrics, keys=("as_of", "athlete_id"))
    return _kpi_select(stats, period_days, ("as_of", "athlete_id"))


def population_kpi_quantiles(kpis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per metric, approximate quartiles of the athletes' current averages.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    sketches, so a metric holding the whole population never gathers its
    values in one task. Its relative rank error is ``1 / accuracy``.
    """
    values = kpis.where(F.col("current_avg").isNotNull())
    q = F.percentile_approx("current_avg", [0.25, 0.5, 0.75], accuracy)
    return (
        values.groupBy("metric")
        .agg(F.count("current_avg").alias("athletes"), q.alias("_q"))
        .select(
            "metric",
            "athletes",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def _number_label(x: Column) -> Column:
    """A two-decimal double in its shortest decimal text (10.0 -> '10', -0.5 -> '-0.5')."""
    fixed = F.format_string("%.2f", x)
    return F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")


def kpi_trends(dashboard: DataFrame, lower_is_better: Sequence[str] = LOWER_IS_BETTER) -> DataFrame:
    """One row per athlete, metric and dashboard comparison with a good/bad/neutral status,
    direction, arrow label and display name."""
    comparisons = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("comparison"), F.col(col).alias("pct_diff"))
                for name, col in (
                    ("avg_6w", "pct_diff_avg_6w"),
                    ("7d_vs_6w", "pct_diff_7d_vs_6w"),
                    ("latest_vs_6w", "pct_diff_latest_vs_6w"),
                )
            ]
        )
    )
    long = dashboard.select("athlete_id", "metric", comparisons)
    p = F.col("pct_diff")
    lower = F.col("metric").rlike("|".join(lower_is_better))
    flat = p.isNull() | (p == 0)
    status = (
        F.when(flat, F.lit("neutral"))
        .when((lower & (p < 0)) | (~lower & (p > 0)), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    direction = F.when(p > 0, F.lit("up")).when(p < 0, F.lit("down"))
    label = F.when(flat, F.lit("- 0%")).otherwise(
        F.concat(F.when(p > 0, F.lit("▲ ")).otherwise(F.lit("▼ ")), _number_label(p), F.lit("%"))
    )
    display = F.when(F.col("metric") == "Resting Heart Rate", F.lit("Resting HR")).otherwise(F.col("metric"))
    return long.select(
        "athlete_id",
        "metric",
        "comparison",
        "pct_diff",
        status.alias("status"),
        direction.alias("direction"),
        label.alias("label"),
        display.alias("display_metric"),
    )


__all__ = [
    "KPI_COLUMNS",
    "LOWER_IS_BETTER",
    "METRICS",
    "as_date",
    "compare_periods",
    "coverage",
    "health_kpis",
    "health_kpis_backfill",
    "kpi_dashboard",
    "kpi_trends",
    "label_period",
    "latest_reading",
    "period_stats",
    "population_kpi_quantiles",
    "sundays_between",
    "trailing_window",
    "unpivot_metrics",
]


def latest_reading(long: DataFrame, keys: Sequence[str] = ("athlete_id", "metric")) -> DataFrame:
    """The newest non-NULL value per key and its date; on a repeated date, the largest value."""
    best = long.groupBy(*keys).agg(_latest(F.lit(True)).alias("_l"))
    return best.select(*keys, F.col("_l.date").alias("latest_date"), F.col("_l.value").alias("latest_value"))


def coverage(long: DataFrame, days: int, keys: Sequence[str] = ("athlete_id", "metric")) -> DataFrame:
    """Non-NULL readings per key and their share of a ``days``-day period, in percent at two decimals."""
    return long.groupBy(*keys).agg(
        F.count("value").alias("record_count"), r2(F.count("value") / F.lit(float(days)) * 100).alias("record_pct")
    )


def period_stats(long: DataFrame) -> DataFrame:
    """Average, minimum, maximum, latest reading and coverage per athlete, metric and ``period``.

    ``long`` is ``label_period`` over ``unpivot_metrics`` rows. This is the
    long form of the two periods; ``health_kpis`` computes the same numbers
    in a single aggregate without splitting them into rows.
    """
    v = F.col("value")
    return long.groupBy("athlete_id", "metric", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(v).alias("avg"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.max(F.when(v.isNotNull(), F.struct(F.col("date"), v.alias("value")))).alias("latest"),
        F.count(v).alias("record_count"),
    )


def compare_periods(stats: DataFrame, days: int = 42) -> DataFrame:
    """The current period of each athlete and metric left-joined to its previous one, as in ``health_kpis``."""
    cur = stats.where(F.col("period") == "Current").alias("c")
    prev = stats.where(F.col("period") == "Previous").alias("p")
    joined = cur.join(prev, ["athlete_id", "metric"], "left")
    flat = joined.select(
        "athlete_id",
        "metric",
        F.col("c.rows").alias("_current_rows"),
        F.coalesce(F.col("p.rows"), F.lit(0)).alias("_previous_rows"),
        F.col("c.avg").alias("current_avg"),
        F.col("p.avg").alias("previous_avg"),
        F.col("c.min").alias("current_min"),
        F.col("p.min").alias("previous_min"),
        F.col("c.max").alias("current_max"),
        F.col("p.max").alias("previous_max"),
        F.col("c.latest").alias("_latest"),
        F.col("c.record_count").alias("current_record_count"),
        F.coalesce(F.col("p.record_count"), F.lit(0)).alias("_previous_values"),
    )
    return _kpi_select(flat, days, ("athlete_id",))
