"""The scheduled refresh and snapshot publishing.

A refresh loads every staged table as a replacement, evaluates the KPI,
week-progress and week-history views at ``as_of`` on the tables it just
wrote, publishes one document per athlete and view, and marks the run
complete last. Each attempt at a run writes into a folder of its own,
``runs/<label>-<attempt>``, and one pointer file names the attempt that
readers use and the run before it. So an attempt that stops half way is never
seen, and a rerun, which has the same label, builds on the run before again
and gives the same tables and documents.

The driver only lists tables and orders the steps; rows stay on the executors.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import logging
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.operators.goals import as_timestamp, week_history, week_progress
from vitals.operators.kpis import as_date, health_kpis
from vitals.session import for_each_table, read_marker, write_marker
from vitals.sources.csv_staging import read_csv, staged_tables
from vitals.sources.json_export import JSON_OPTIONS
from vitals.sources.layout import MONTH_SOURCES, PARTITION_COLUMN, with_month
from vitals.sources.snapshots import document_summary, pack_documents, replace_documents

log = logging.getLogger(__name__)

RUN_MARKER = "_CURRENT_RUN"
VIEWS = ("health_kpis", "week_progress", "week_history")
#: What the elements of each view's documents are listed by, and their main figure.
ELEMENTS = {"health_kpis": ("metric", "current_avg"), "week_progress": ("goal_name", "percentage"), "week_history": ("week_start", "total_completion_pct")}


class LoadFailed(RuntimeError):
    """A staged table could not be loaded; the run stops before publishing."""


@dataclasses.dataclass(frozen=True)
class Run:
    """One attempt at a run: its folder, the folder of each table, the published views, and the run before it."""

    label: str
    folder: str
    tables: dict[str, str]
    views: dict[str, str]
    before: Run | None = None


def run_label(updated_at: dt.datetime) -> str:
    return as_timestamp(updated_at).strftime("%Y%m%dT%H%M%S")


def current_run(spark: SparkSession, root: str) -> Run | None:
    """The last complete run, or None."""
    text = read_marker(spark, f"{root.rstrip('/')}/{RUN_MARKER}")
    if not text:
        return None
    found = json.loads(text)
    before = found.pop("before")
    return Run(**found, before=Run(**before) if before else None)


def begin_run(spark: SparkSession, root: str, label: str) -> Run:
    """A new attempt, which starts with the tables and views of the run before it."""
    before = current_run(spark, root)
    if before and before.label == label:
        before = before.before
    before = dataclasses.replace(before, before=None) if before else None
    folder = f"{root.rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:8]}"
    return Run(label, folder, dict(before.tables) if before else {}, dict(before.views) if before else {}, before)


def complete_run(spark: SparkSession, root: str, run: Run) -> None:
    """Show readers this run from now on."""
    write_marker(spark, f"{root.rstrip('/')}/{RUN_MARKER}", json.dumps(dataclasses.asdict(run)))


def evaluate_views(daily_stats: DataFrame, activities: DataFrame, as_of) -> dict[str, DataFrame]:
    """The three published views: KPIs at the date of ``as_of``, week progress and history at ``as_of``."""
    return {
        "health_kpis": health_kpis(daily_stats, as_date(as_of)),
        "week_progress": week_progress(activities, as_of),
        "week_history": week_history(activities, as_of),
    }


def publish_documents(spark: SparkSession, views: Mapping[str, DataFrame], run: Run, updated_at: dt.datetime) -> DataFrame:
    """Write each view's documents for ``run``. A new document replaces that of the run before for the
    same athlete and view, and the others of the run before stay.

    Returns one summary row per document (athlete, view, element count, update time).
    """

    def publish(item: tuple[str, DataFrame]) -> DataFrame:
        name, view = item
        new = pack_documents(view, name, updated_at)
        path = run.before.views.get(name) if run.before else None
        documents = lambda p: spark.read.schema(new.schema).options(**JSON_OPTIONS).json(p)
        run.views[name] = f"{run.folder}/snapshots/{name}"
        replace_documents(documents(path) if path else None, new).write.options(**JSON_OPTIONS).json(run.views[name])
        return document_summary(documents(run.views[name]))

    return reduce(DataFrame.unionByName, for_each_table(publish, views.items()))


def publish_snapshots(spark: SparkSession, views: Mapping[str, DataFrame], root: str, label: str, updated_at: dt.datetime) -> DataFrame:
    """Publish the views' documents under ``root`` as run ``label``; see ``publish_documents``."""
    run = begin_run(spark, root, label)
    summary = publish_documents(spark, views, run, updated_at)
    complete_run(spark, root, run)
    return summary


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame], as_of) -> None:
    """Make the loaded tables and the three views queryable by name in Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if "daily_stats" in tables and "activities" in tables:
        for name, view in evaluate_views(tables["daily_stats"], tables["activities"], as_of).items():
            view.createOrReplaceTempView(name)


def refresh_run(
    spark: SparkSession,
    staged: Mapping[str, DataFrame],
    root: str,
    as_of,
    updated_at: dt.datetime,
    partition_facts: bool = False,
) -> list[tuple[str, int]]:
    """Load, evaluate, publish and mark complete; return ``(table, rows written)`` per loaded table.

    A table that fails to load raises ``LoadFailed``: nothing is published
    and the previous complete run stays current. Tables that are not staged
    keep their rows from the run before; with none staged at all, the run logs
    a warning. Afterwards the tables and the three views can be queried by name.
    With ``partition_facts`` the fact tables are stored partitioned by month (a
    ``month`` column is added), so date-bounded views read only the months
    they need; use it for large histories.
    """
    run = begin_run(spark, root, run_label(updated_at))
    if not staged:
        if run.before is None:
            log.warning("no staged tables and no previous run: nothing to publish")
            return []
        log.warning("no staged tables; publishing from the tables of run %s", run.before.label)

    def load(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        obs = Observation(f"load_{name}_{uuid.uuid4().hex}")
        path = f"{run.folder}/tables/{name}"
        try:
            writer = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            if partition_facts and name in MONTH_SOURCES:
                writer = with_month(writer, MONTH_SOURCES[name]).write.partitionBy(PARTITION_COLUMN)
            else:
                writer = writer.write
            writer.parquet(path)
        except Exception as exc:
            raise LoadFailed(f"loading {name} failed; run {run.label} is not published") from exc
        run.tables[name] = path
        return name, int(obs.get["rows"])

    loaded = for_each_table(load, staged.items())
    tables = {name: spark.read.parquet(path) for name, path in run.tables.items()}
    publish_documents(spark, evaluate_views(tables["daily_stats"], tables["activities"], as_of), run, updated_at)
    complete_run(spark, root, run)
    register_views(spark, tables, as_of)
    return loaded


def refresh_from_staging(
    spark: SparkSession,
    staging_dir: str,
    root: str,
    as_of,
    updated_at: dt.datetime,
    schemas: Mapping[str, T.StructType] | None = None,
    partition_facts: bool = False,
) -> list[tuple[str, int]]:
    """``refresh_run`` over a folder of CSV files, each of which replaces the table named after it.

    Column types are those of ``schemas`` where it names the table, and else
    found from the values. A file that can't be read stops the run like any
    other failed load.
    """

    def read(name: str) -> tuple[str, DataFrame]:
        try:
            return name, read_csv(spark, f"{staging_dir.rstrip('/')}/{name}.csv", (schemas or {}).get(name))
        except Exception as exc:
            raise LoadFailed(f"reading {name} failed; nothing is published") from exc

    staged = dict(for_each_table(read, staged_tables(spark, staging_dir)))
    return refresh_run(spark, staged, root, as_of, updated_at, partition_facts)


def read_published(spark: SparkSession, root: str, view: str, schema: T.StructType | str) -> DataFrame | None:
    """The current run's documents of ``view``, or None where it has none."""
    path = published_path(spark, root, view)
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path) if path else None


def published_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every element of the current documents: ``athlete_id``, ``view_name``, ``position``, ``label`` and ``value``."""
    found = []
    for view, (label, value) in ELEMENTS.items():
        docs = read_published(spark, root, view, f"athlete_id long, view_name string, data array<struct<{label}: string, {value}: double>>")
        if docs is not None:
            rows = docs.select("athlete_id", "view_name", F.posexplode("data").alias("position", "e"))
            found.append(rows.select("athlete_id", "view_name", "position", F.col(f"e.{label}").alias("label"), F.col(f"e.{value}").alias("value")))
    if not found:
        return spark.createDataFrame([], "athlete_id long, view_name string, position int, label string, value double")
    return reduce(DataFrame.unionByName, found)


def published_path(spark: SparkSession, root: str, view: str) -> str | None:
    """The folder of the current documents of ``view``."""
    run = current_run(spark, root)
    return run.views.get(view) if run else None


__all__ = [
    "LoadFailed",
    "RUN_MARKER",
    "Run",
    "VIEWS",
    "begin_run",
    "complete_run",
    "current_run",
    "evaluate_views",
    "publish_documents",
    "publish_snapshots",
    "published_elements",
    "published_path",
    "read_published",
    "refresh_from_staging",
    "refresh_run",
    "register_views",
    "run_label",
]
