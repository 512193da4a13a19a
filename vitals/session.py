"""Session settings and the shared working folder that file-writing jobs use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Read and render instants at UTC, as the exports are stamped."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here, never in
    a machine-local temporary folder. A session without the setting is told so
    plainly instead of silently writing somewhere only one machine sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/vitals-{label}-{uuid.uuid4().hex[:12]}"


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through Hadoop. The old one stays readable until the new one takes its place."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    final, new = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = new.getFileSystem(conf).create(new, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(final.toUri(), conf).rename(new, final, options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def for_each_table(work, items, max_workers: int = 4) -> list:
    """Run ``work(item)`` for independent tables as concurrent Spark jobs; results in input order.

    Spark schedules jobs submitted from several driver threads side by side,
    so small tables share the executors instead of waiting in line. The first
    failure is raised after pending work is cancelled.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [work(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        futures = [pool.submit(work, i) for i in items]
        try:
            return [f.result() for f in futures]
        except BaseException:
            for f in futures:
                f.cancel()
            raise


def cluster_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings these jobs are designed for on a large cluster.

    Adaptive execution re-plans joins by measured size (a side is broadcast
    only when it is below the threshold), coalesces small shuffle partitions
    and splits skewed ones; instants are read and written at UTC.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.scheduler.mode": "FAIR",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf
