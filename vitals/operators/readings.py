"""Daily readings looked at day by day: missing days, unusual values and the effect of training."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions import local_time, round_half_up
from vitals.operators.kpis import LOWER_IS_BETTER, METRICS, as_date, unpivot_metrics
from vitals.sources.layout import prune_months

#: With fewer pairs of load and reading, a correlation says nothing.
LEAST_PAIRS = 14


def missing_days(daily_summary: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """Unbroken ranges of days without data, per athlete and source, from the first day with data to ``as_of``.

    ``entries`` are the rows of ``split_daily_bundles``; each of their kinds is a
    source of its own, beside ``summary``.
    """
    end = as_date(as_of)
    days = prune_months(daily_summary, None, end).select("athlete_id", F.lit("summary").alias("source"), "date")
    days = days.unionByName(entries.select("athlete_id", F.col("kind").alias("source"), "date"))
    seen = days.where(F.col("date") <= F.lit(end)).distinct()
    following = F.lead("date").over(Window.partitionBy("athlete_id", "source").orderBy("date"))
    steps = seen.withColumn("next", F.coalesce(following, F.lit(end + dt.timedelta(days=1))))
    gaps = steps.where(F.datediff("next", "date") > 1)
    return gaps.select(
        "athlete_id", "source", F.date_add("date", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"), (F.datediff("next", "date") - 1).alias("days")
    )


def daily_readings(daily_stats: DataFrame, as_of) -> DataFrame:
    """One row per athlete and date up to ``as_of``: the largest finite value of each metric's column."""
    end = as_date(as_of)
    largest = [F.max(F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double"))).alias(c) for _, c in METRICS]
    return prune_months(daily_stats, None, end).where(F.col("date") <= F.lit(end)).groupBy("athlete_id", "date").agg(*largest)


def unusual_readings(daily_stats: DataFrame, as_of, days: int = 42, least: int = 14, threshold: float = 3.0) -> DataFrame:
    """Readings further than ``threshold`` standard deviations from the athlete's mean of the ``days`` days before.

    Days with fewer than ``least`` earlier readings, or with equal ones only, are not judged.
    """
    readings = unpivot_metrics(daily_readings(daily_stats, as_of)).where(F.col("value").isNotNull())
    before = Window.partitionBy("athlete_id", "metric").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    base = {"usual": F.avg("value"), "spread": F.stddev_samp("value"), "n": F.count("value"), "low": F.min("value"), "high": F.max("value")}
    judged = readings.select("*", *(c.over(before).alias(name) for name, c in base.items()))
    far = F.when((F.col("n") >= least) & (F.col("low") < F.col("high")), round_half_up((F.col("value") - F.col("usual")) / F.col("spread"), 2))
    found = judged.withColumn("deviation", far).where(F.abs("deviation") > threshold)
    worse = F.col("metric").rlike("|".join(LOWER_IS_BETTER)) == (F.col("deviation") > 0)
    return found.select("athlete_id", "metric", "date", "value", "usual", "deviation", F.when(worse, "bad").otherwise("good").alias("status"))


def training_response(activities: DataFrame, daily_stats: DataFrame, as_of) -> DataFrame:
    """Per athlete and metric, readings on the day after training against those after rest.

    A day's load is its intensity minutes. Activities are summed per day before
    they meet the readings.
    """
    end = as_date(as_of)
    minutes = F.coalesce("moderate_minutes", F.lit(0)) + F.coalesce("vigorous_minutes", F.lit(0))
    trained = prune_months(activities, None, end).where(F.col("start_time") < local_time(dt.datetime.combine(end, dt.time())))
    load = trained.groupBy("athlete_id", F.date_add(F.to_date("start_time"), 1).alias("date")).agg(F.sum(minutes).cast("double").alias("load"))
    after = daily_readings(daily_stats, end).join(load, ["athlete_id", "date"], "left").fillna(0.0, ["load"])
    pairs = unpivot_metrics(after, keys=("athlete_id", "date", "load")).where(F.col("value").isNotNull())
    telling = (F.count("value") >= LEAST_PAIRS) & (F.min("load") < F.max("load")) & (F.min("value") < F.max("value"))
    correlation = F.covar_pop("load", "value") / (F.stddev_pop("load") * F.stddev_pop("value"))
    return pairs.groupBy("athlete_id", "metric").agg(
        F.count("value").alias("days"),
        F.avg(F.when(F.col("load") == 0, F.col("value"))).alias("avg_after_rest"),
        F.avg(F.when(F.col("load") > 0, F.col("value"))).alias("avg_after_training"),
        F.when(telling, correlation).alias("correlation"),
    )


__all__ = ["daily_readings", "missing_days", "training_response", "unusual_readings"]
