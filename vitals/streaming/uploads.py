"""Continuous intake of uploaded activity files, and the refresh that republishes goals after each batch.

The state holds, per identity ``(athlete_id, start_time)``, the earliest
accepted upload carrying it (by ``received_at``, then ``upload_id``) with its
parsed activity row. A batch can change only the sessions that share an identity
or an id with its uploads, so after each one just these are judged again: a
session joins the activities if the base table holds neither its identity nor
its id, and an id claimed by two identities goes to the earlier upload. The
dashboard documents are recomputed for the athletes of these sessions only.
Every batch writes its own changes, so a replay writes the same ones again.
Unusable uploads are written apart with their reason, per batch. The end result
does not depend on batch sizes, stops or restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitals.operators.activities import ACTIVITY_COLUMNS
from vitals.operators.changes import present_in
from vitals.operators.goals import week_history, week_progress
from vitals.operators.uploads import activity_columns, parse_uploads
from vitals.sources.snapshots import pack_documents
from vitals.streaming.state import DeltaState, file_stream

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def upload_candidates(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A batch of uploads as (accepted activity rows with their arrival, quarantined uploads)."""
    parsed = parse_uploads(batch)
    bad = parsed.where(F.col("reason").isNotNull()).select("upload_id", "received_at", "reason")
    good = parsed.where(F.col("reason").isNull())
    rows = activity_columns(good, keep=("received_at", "upload_id"))
    return rows, bad


# Up to so many sessions, the way to look them up in the base is left to Spark, which can send them to all its parts.
FEW_SESSIONS = 100_000


def judged_rows(base: DataFrame, sessions: DataFrame) -> DataFrame:
    """``sessions`` with ``accepted``: whether the base holds neither identity nor id, and no earlier session claims the id.

    Only the identity columns of the base are read, streamed past the uploaded
    keys. These are hashed where they are many, so the base is never sorted, and
    dealt out to so many tasks that none holds many more than ``FEW_SESSIONS``.
    """
    n = sessions.count()
    parts = max(n // FEW_SESSIONS + 1 if FEW_SESSIONS else 1, int(base.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def found(*key: str) -> DataFrame:
        if n <= FEW_SESSIONS:
            return present_in(base, sessions, list(key))
        wanted = sessions.select(*key).repartition(parts, *key).hint("shuffle_hash")
        return base.select(*key).join(wanted, list(key), "left_semi").distinct()

    keys = found("athlete_id", "start_time").withColumn("_taken", F.lit(True))
    ids = found("activity_id").withColumn("_known", F.lit(True))
    judged = sessions.join(keys, ["athlete_id", "start_time"], "left").join(ids, "activity_id", "left")
    free, arrival = F.col("_taken").isNull() & F.col("_known").isNull(), F.struct("received_at", "upload_id")
    first = F.min(F.when(free, arrival)).over(Window.partitionBy("activity_id"))
    return judged.select(*sessions.columns, F.coalesce(free & (first == arrival), F.lit(False)).alias("accepted"))


def accepted_activities(base: DataFrame, accepted: DataFrame) -> DataFrame:
    """The activities table: the base rows (``added`` false) and the accepted ones (``added`` true)."""
    return base.select(*ACTIVITY_COLUMNS, F.lit(False).alias("added")).unionByName(
        accepted.select(*ACTIVITY_COLUMNS, F.lit(True).alias("added"))
    )


class UploadIngest:
    """Folders of one upload intake under ``root``: uploaded sessions, those accepted, documents and quarantine."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        identity = ["athlete_id", "start_time"]
        self.state = DeltaState(f"{self.root}/state", identity, ["received_at", "upload_id"], latest=False)
        self.judged = DeltaState(f"{self.root}/activities", identity, ["batch"])
        self.documents = {view: DeltaState(f"{self.root}/documents/{view}", ["athlete_id"], ["batch"]) for view in ("week_progress", "week_history")}
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"

    def process(
        self, spark: SparkSession, base: DataFrame, batch: DataFrame, batch_id: int, publish_as_of=None
    ) -> None:
        rows, bad = upload_candidates(batch)
        bad.write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
        first = self.judged.read(spark) is None
        self.state.add(spark, rows, batch_id)
        changed = self.judged.write(spark, judged_rows(base, self._touched(spark, batch_id)).withColumn("batch", F.lit(batch_id)), batch_id)
        if publish_as_of is not None:
            arrived = batch.agg(F.max("received_at")).first()[0] or publish_as_of
            self._publish(spark, base, None if first else changed.select("athlete_id").distinct(), batch_id, publish_as_of, arrived)

    def _touched(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The sessions that share an identity with the batch, or an id with one of these now or before; all, if none was judged yet."""
        state, identity = self.state.read(spark), ["athlete_id", "start_time"]
        judged = self.judged.read(spark)
        if judged is None:
            return state
        batch = self.state.delta(spark, batch_id)
        ids = batch.select("activity_id")
        ids = ids.union(judged.join(batch.select(*identity), identity, "left_semi").select("activity_id"))
        ids = ids.union(state.join(batch.select(*identity), identity, "left_semi").select("activity_id")).distinct()
        return state.join(ids, "activity_id", "left_semi")

    def _publish(self, spark: SparkSession, base: DataFrame, athletes: DataFrame | None, batch_id: int, as_of, updated_at: dt.datetime) -> None:
        """Replace the documents of ``athletes``, or write those of all athletes the first time."""
        table = self.result(spark, base).drop("added")
        if athletes is not None:
            table = table.join(athletes, "athlete_id", "left_semi")
        for name, view in (("week_progress", week_progress(table, as_of)), ("week_history", week_history(table, as_of))):
            self.documents[name].write(spark, pack_documents(view, name, updated_at).withColumn("batch", F.lit(batch_id)), batch_id)

    def published(self, spark: SparkSession, view: str) -> DataFrame | None:
        """The current documents of a view, one per athlete."""
        found = self.documents[view].read(spark)
        return None if found is None else found.drop("batch")

    def start(
        self,
        spark: SparkSession,
        uploads_path: str,
        base: DataFrame,
        max_files_per_trigger: int | None = None,
        publish_as_of=None,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the intake; with ``available_now`` it takes in every unseen file and stops."""
        stream = file_stream(spark, uploads_path, UPLOAD_SCHEMA, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(
            lambda df, bid: self.process(spark, base, df, bid, publish_as_of)
        ).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self, spark: SparkSession, base: DataFrame) -> DataFrame:
        """The activities table: the base plus the currently accepted uploads."""
        judged = self.judged.read(spark)
        if judged is None:
            return base.select(*ACTIVITY_COLUMNS, F.lit(False).alias("added"))
        return accepted_activities(base, judged.where("accepted"))


__all__ = ["UPLOAD_SCHEMA", "UploadIngest", "accepted_activities", "judged_rows", "upload_candidates"]
