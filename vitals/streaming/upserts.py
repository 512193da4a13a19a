"""Continuous upserts of fitness ages, weigh-ins and blood-pressure readings from arriving payloads.

Every stream reduces its micro-batch to one row per key carrying the
ordering columns of its source (bundle or fetch arrival) and writes it as a
delta; the state is the latest row per key over the compacted base and the
deltas (``vitals.streaming.state.DeltaState``), so a batch costs as much as
its own input. Unparsable bundles are set aside per batch. The
final state equals the batch operator on the whole input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitals.operators import blood_pressure, bundles
from vitals.streaming.state import DeltaState, file_stream

BUNDLE_SCHEMA = T.StructType(
    [
        T.StructField("bundle_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("bundle", T.StringType()),
    ]
)


def _fitness_rows(batch: DataFrame) -> DataFrame:
    entries = bundles.split_daily_bundles(batch).where(F.col("kind") == "fitness_age")
    f = entries.select(
        "athlete_id", "date", "received_at", "bundle_id", F.from_json("payload", bundles.FITNESS_AGE_SCHEMA).alias("f")
    )
    return f.select(
        "athlete_id",
        "date",
        "received_at",
        "bundle_id",
        F.col("f.chronologicalAge").alias("chronological_age"),
        F.col("f.fitnessAge").alias("fitness_age"),
        F.col("f.achievableFitnessAge").alias("achievable_fitness_age"),
        F.col("f.previousFitnessAge").alias("previous_fitness_age"),
        (F.col("f.chronologicalAge") - F.col("f.fitnessAge")).alias("youth_bonus"),
    )


def _weigh_in_rows(batch: DataFrame) -> DataFrame:
    rows = bundles.weigh_in_rows(bundles.split_daily_bundles(batch))
    return rows.select("bundle_id", "received_at", "key_date", "pos", *bundles.WEIGH_IN_COLUMNS)


def _bp_rows(batch: DataFrame) -> DataFrame:
    rows = blood_pressure.complete_readings(batch)
    return rows.select("fetch_id", "fetched_at", *blood_pressure.BP_COLUMNS)


def _bad_bundles(batch: DataFrame) -> DataFrame:
    return batch.where(F.json_object_keys("bundle").isNull()).select(
        "bundle_id", "athlete_id", "received_at", F.lit("not_json").alias("reason")
    )


@dataclass(frozen=True)
class Upsert:
    """One upsert stream: how a batch becomes keyed rows, which columns order them, and its output columns."""

    name: str
    to_rows: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    order: Sequence[str]
    columns: Sequence[str]
    set_aside: Callable[[DataFrame], DataFrame] | None = None


FITNESS_AGE = Upsert(
    "fitness_age", _fitness_rows, ("athlete_id", "date"), ("received_at", "bundle_id"), bundles.FITNESS_AGE_COLUMNS, _bad_bundles
)
WEIGH_INS = Upsert(
    "weigh_ins",
    _weigh_in_rows,
    ("athlete_id", "sample_id"),
    ("received_at", "bundle_id", "key_date", "pos"),
    bundles.WEIGH_IN_COLUMNS,
    _bad_bundles,
)
BLOOD_PRESSURE = Upsert(
    "blood_pressure", _bp_rows, ("athlete_id", "entry_id"), ("fetched_at", "fetch_id"), blood_pressure.BP_COLUMNS
)


class UpsertStream:
    """Folders of one upsert stream under ``root``: state versions, set-aside rows and the checkpoint."""

    def __init__(self, spec: Upsert, root: str, compact_every: int = 20):
        self.spec = spec
        self.root = root.rstrip("/")
        self.state = DeltaState(f"{self.root}/state", spec.keys, spec.order, latest=True, compact_every=compact_every)
        self.set_aside = f"{self.root}/set_aside"
        self.checkpoint = f"{self.root}/_checkpoint"

    def process(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        """Set aside unusable input, then write this batch's latest row per key as its delta."""
        if self.spec.set_aside is not None:
            self.spec.set_aside(batch).write.mode("overwrite").parquet(f"{self.set_aside}/batch={batch_id}")
        self.state.add(spark, self.spec.to_rows(batch), batch_id)

    def start(
        self,
        spark: SparkSession,
        source_path: str,
        schema: T.StructType,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the upserts; with ``available_now`` it takes in every unseen file of ``source_path`` and stops,
        otherwise it keeps running and takes in new files every minute."""
        stream = file_stream(spark, source_path, schema, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(lambda df, bid: self.process(spark, df, bid)).option(
            "checkpointLocation", self.checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self, spark: SparkSession) -> DataFrame:
        """The upserted table: one row per key, the output columns only."""
        state = self.state.read(spark)
        if state is None:
            raise RuntimeError(f"{self.spec.name}: no batch has been processed yet")
        return state.select(*self.spec.columns)


__all__ = ["BLOOD_PRESSURE", "BUNDLE_SCHEMA", "FITNESS_AGE", "Upsert", "UpsertStream", "WEIGH_INS"]
