"""Keyed state for micro-batch streams.

A batch is reduced to one row per key, and the merge keeps, per key, the
row with the greatest (or least) ordering struct. That merge is associative,
commutative and idempotent, so the end state is the same for any batch
sizes, and a replayed batch (after a crash between the write and the
checkpoint commit) changes nothing. The stream's checkpoint records which
input files were taken, so a restart reads only unseen files. State lives in
Parquet (a compacted base and per-batch deltas), which also cuts the lineage
at every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitals.session import read_marker, write_marker
from vitals.sources.versions import publish_version, version_path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files arriving in a folder (or of one Parquet file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def reduce_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool = True) -> DataFrame:
    """One row per key: the one with the greatest (``latest``) or least ordering columns."""
    values = [c for c in rows.columns if c not in keys]
    packed = F.struct(F.struct(*[F.col(c) for c in order]).alias("_o"), F.struct(*[F.col(c) for c in values]).alias("_v"))
    agg = F.max(packed) if latest else F.min(packed)
    best = rows.groupBy(*keys).agg(agg.alias("_b"))
    return best.select(*keys, *[F.col(f"_b._v.{c}").alias(c) for c in values])


def current_label(spark: SparkSession, table_dir: str) -> str | None:
    text = read_marker(spark, f"{table_dir.rstrip('/')}/_CURRENT")
    return text.strip() if text else None


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to take in everything present, then surface its error if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


__all__ = [
    "DeltaState",
    "current_label",
    "file_stream",
    "reduce_rows",
    "run_available",
]


class DeltaState:
    """Keyed stream state kept as a compacted base plus one small delta per micro-batch.

    Because the merge (latest or earliest row per key) is associative and
    idempotent, a micro-batch only writes its own reduced rows as
    ``delta/batch=<id>``: O(batch), whatever the size of the state. Readers
    merge the current base with every complete delta written after it. Every
    ``compact_every`` batches the deltas are folded into a new base version,
    made current by a pointer written last. A replayed batch rewrites the same
    delta with the same rows.
    """

    def __init__(self, root: str, keys: Sequence[str], order: Sequence[str], latest: bool = True, compact_every: int = 20):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.latest = latest
        self.compact_every = compact_every

    def _delta_path(self, batch_id: int) -> str:
        return f"{self.root}/delta/batch={batch_id}"

    def _base_label(self, spark: SparkSession) -> int | None:
        label = current_label(spark, f"{self.root}/base")
        return int(label) if label is not None else None

    def _complete_deltas(self, spark: SparkSession, after: int | None) -> list[str]:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/done")
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return []
        out = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if not name.startswith("batch=") or name.endswith(".tmp"):
                continue
            bid = int(name.split("=", 1)[1])
            if after is None or bid > after:
                out.append(self._delta_path(bid))
        return sorted(out)

    def add(self, spark: SparkSession, batch_rows: DataFrame, batch_id: int) -> None:
        """Write this batch's reduced rows as its delta, then compact when due."""
        self.write(spark, reduce_rows(batch_rows, self.keys, self.order, self.latest), batch_id)

    def write(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write rows that have one per key as this batch's delta and return them as written."""
        rows.write.mode("overwrite").parquet(self._delta_path(batch_id))
        write_marker(spark, f"{self.root}/done/batch={batch_id}", "")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(spark, batch_id)
        return self.delta(spark, batch_id)

    def delta(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return spark.read.parquet(self._delta_path(batch_id))

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold the base and the deltas up to ``batch_id`` into base version ``batch_id``."""
        base = self._base_label(spark)
        if base is not None and base >= batch_id:
            return
        merged = self._merged(spark, base, upto=batch_id)
        if merged is None:
            return
        merged.write.mode("overwrite").parquet(version_path(f"{self.root}/base", str(batch_id)))
        publish_version(spark, f"{self.root}/base", str(batch_id))

    def _merged(self, spark: SparkSession, base: int | None, upto: int | None = None) -> DataFrame | None:
        paths = [p for p in self._complete_deltas(spark, base) if upto is None or int(p.rsplit("=", 1)[1]) <= upto]
        parts = [spark.read.parquet(p) for p in paths]
        if base is not None:
            parts.insert(0, spark.read.parquet(version_path(f"{self.root}/base", str(base))))
        if not parts:
            return None
        rows = parts[0]
        if len(parts) == 1:
            # A base or delta has one row per key already.
            return rows.select(*self.keys, *[c for c in rows.columns if c not in self.keys])
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return reduce_rows(rows, self.keys, self.order, self.latest)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current state: the base merged with every complete delta after it."""
        return self._merged(spark, self._base_label(spark))
