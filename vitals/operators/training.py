"""Training plans and personal goals: resolving plan requests and selecting goals by status.

Both take the athletes' plan or goal table as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.functions import blank_to_null
from vitals.operators.kpis import as_date

# The plan category the vendor uses for adaptive plans.
ADAPTIVE_CATEGORY = "FBT_ADAPTIVE"
GOAL_STATUSES = ("active", "future", "past")


def resolve_training_plans(requests: DataFrame, training_plans: DataFrame) -> DataFrame:
    """Each ``open_plan`` request with the plan that it opens.

    A request with a plan id gets that plan of the athlete; one without gets the
    athlete's last plan in list order. An id that the athlete lacks, or a plan
    without a name, is shown as ``Plan <id>``. ``adaptive`` flags plans of the
    adaptive category, and ``known`` those that exist.
    """
    plans = training_plans.select("athlete_id", "plan_id", blank_to_null("name").alias("name"), blank_to_null("category").alias("category"), F.lit(True).alias("_known"))
    last = training_plans.groupBy("athlete_id").agg(F.max(F.struct("position", "plan_id")).getField("plan_id").alias("_last_id"))
    opened = requests.where("action = 'open_plan'").dropDuplicates(["request_id"]).join(last, "athlete_id", "left").select(
        "request_id", "athlete_id", F.col("plan_id").alias("requested_id"), F.coalesce("plan_id", "_last_id").alias("plan_id")
    )
    found = opened.join(plans, ["athlete_id", "plan_id"], "left")
    return found.select(
        "request_id",
        "athlete_id",
        "requested_id",
        "plan_id",
        F.coalesce("name", F.concat(F.lit("Plan "), F.col("plan_id").cast("string"))).alias("plan_name"),
        "category",
        F.coalesce(F.upper("category") == ADAPTIVE_CATEGORY, F.lit(False)).alias("adaptive"),
        F.col("_known").isNotNull().alias("known"),
    )


def goal_status_of(as_of) -> F.Column:
    """``future`` before the start date, ``past`` after the end date, else ``active``."""
    d = F.lit(as_date(as_of))
    return (
        F.when(F.col("start_date") > d, F.lit("future"))
        .when(F.col("end_date").isNotNull() & (F.col("end_date") < d), F.lit("past"))
        .otherwise(F.lit("active"))
    )


def select_goals_by_status(goals: DataFrame, status: str, as_of) -> DataFrame:
    """An athlete's goals with the given status at ``as_of``, from their start and end dates."""
    if status not in GOAL_STATUSES:
        raise ValueError(f"status is one of {GOAL_STATUSES}")
    return goals.withColumn("status", goal_status_of(as_of)).where(F.col("status") == status)


__all__ = ["ADAPTIVE_CATEGORY", "GOAL_STATUSES", "goal_status_of", "resolve_training_plans", "select_goals_by_status"]
