"""Saved workouts: copies prepared for upload, ids stripped at every nesting level."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.operators.goals import as_timestamp


def drop_field_everywhere(c: Column, data_type: T.DataType, name: str) -> Column:
    """Remove struct field ``name`` at every depth of ``c``, generated from its type.

    Arrays are rebuilt with ``transform`` and structs field by field, so the
    order and count of elements and every other field are kept.
    """
    if isinstance(data_type, T.StructType):
        fields = [f for f in data_type.fields if f.name != name]
        return F.when(
            c.isNotNull(),
            F.struct(*[drop_field_everywhere(c.getField(f.name), f.dataType, name).alias(f.name) for f in fields]),
        )
    if isinstance(data_type, T.ArrayType):
        return F.transform(c, lambda e: drop_field_everywhere(e, data_type.elementType, name))
    return c


def clone_workouts(workouts: DataFrame, now) -> DataFrame:
    """Copies of saved workouts for upload: workout, owner and step ids removed, dates reset to
    ``now`` and the name set to ``Uploaded <name> - <now>``."""
    t = as_timestamp(now)
    stamp = t.strftime("%Y-%m-%dT%H:%M:%S") + ".0"
    shown = t.strftime("%Y-%m-%d %H:%M:%S")
    seg_type = workouts.schema["workoutSegments"].dataType
    return workouts.select(
        F.col("workoutId").alias("source_workout_id"),
        F.concat(F.lit("Uploaded "), F.coalesce(F.col("workoutName"), F.lit("Workout")), F.lit(f" - {shown}")).alias(
            "workoutName"
        ),
        F.lit(stamp).alias("createdDate"),
        F.lit(stamp).alias("updatedDate"),
        "sportType",
        drop_field_everywhere(F.col("workoutSegments"), seg_type, "stepId").alias("workoutSegments"),
    )


__all__ = ["clone_workouts", "drop_field_everywhere"]
