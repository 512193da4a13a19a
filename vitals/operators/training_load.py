"""Weekly training load against the weeks before, to flag over-training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions import local_time, week_start
from vitals.operators.goals import as_timestamp, monday_of
from vitals.sources.layout import prune_months

BASELINE_WEEKS = 4


def weekly_training_load(activities: DataFrame, as_of, threshold: float = 1.5) -> DataFrame:
    """Intensity minutes per athlete and Monday week, and their ratio to the mean of the four weeks before.

    Weeks run without gaps from the athlete's first activity to the week of
    ``as_of``; a week without activities has load 0. The first four weeks have no
    baseline. The activities are summed by week before the shuffle, so an
    account with very many sessions costs no more than its weeks.
    """
    end = as_timestamp(as_of)
    minutes = F.coalesce("moderate_minutes", F.lit(0)) + F.coalesce("vigorous_minutes", F.lit(0))
    seen = prune_months(activities, None, end).where(F.col("start_time") <= local_time(end))
    loads = seen.groupBy("athlete_id", week_start("start_time").alias("week_start")).agg(F.sum(minutes).alias("load"))
    weeks = loads.groupBy("athlete_id").agg(F.min("week_start").alias("first"))
    weeks = weeks.select("athlete_id", F.explode(F.sequence("first", F.lit(monday_of(end)), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = weeks.join(loads, ["athlete_id", "week_start"], "left").withColumn("load", F.coalesce("load", F.lit(0)).cast("bigint"))
    own = Window.partitionBy("athlete_id").orderBy("week_start")
    before = own.rowsBetween(-BASELINE_WEEKS, -1)
    baseline = F.when(F.count("load").over(before) == BASELINE_WEEKS, F.avg("load").over(before))
    ratio = F.when(F.col("baseline") != 0, F.col("load") / F.col("baseline"))
    return filled.withColumn("baseline", baseline).withColumn("load_ratio", ratio).withColumn("overload", F.col("load_ratio") > threshold)
