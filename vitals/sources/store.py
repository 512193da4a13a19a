"""Tables that change together, of which an update writes only the parts it touches.

A store is a folder. Each table in it lies in one part, or in one part per
month, and each change writes new parts beside the old ones. One pointer file
names the current part folders of all tables, so readers see all changes of an
update at once, or none.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.session import read_marker, write_marker
from vitals.sources.layout import PARTITION_COLUMN, with_month

POINTER = "_CURRENT"
#: The name of the only part of a table that isn't kept by month.
WHOLE = ""


class TableStore:
    """The tables under ``root``. Tables in ``monthly`` are kept by the month of the column named for them."""

    def __init__(self, spark: SparkSession, root: str, monthly: Mapping[str, str]):
        self.spark, self.root, self.monthly = spark, root.rstrip("/"), dict(monthly)

    def _tables(self) -> dict[str, dict]:
        return json.loads(read_marker(self.spark, f"{self.root}/{POINTER}") or "{}")

    def parts(self, table: str) -> dict[str, str]:
        """The folder of each part of a table, by month where it has months."""
        return self._tables().get(table, {}).get("parts", {})

    def read(self, table: str, months: Iterable[str] | None = None) -> DataFrame | None:
        """A table's current rows, or those of some months only. None if the store lacks the table."""
        found = self._tables().get(table)
        if found is None:
            return None
        schema = T.StructType.fromJson(found["schema"])
        paths = [path for part, path in sorted(found["parts"].items()) if months is None or part in set(months)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def update(self, changes: Mapping[str, DataFrame], months: Mapping[str, Iterable[str]] | None = None) -> None:
        """Replace tables, or for those named in ``months`` only these months, by the rows given."""
        tables = self._tables()
        for name, rows in changes.items():
            folder = f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"
            old = tables.get(name, {}).get("parts", {})
            if name not in self.monthly:
                rows.write.parquet(folder)
                parts = {WHOLE: folder}
            else:
                written = Observation(f"months_{uuid.uuid4().hex}")
                dated = with_month(rows, self.monthly[name]).observe(written, F.collect_set(PARTITION_COLUMN).alias("months"))
                dated.write.partitionBy(PARTITION_COLUMN).parquet(folder)
                replaced = set((months or {}).get(name, old))
                parts = {m: path for m, path in old.items() if m not in replaced}
                parts |= {m: f"{folder}/{PARTITION_COLUMN}={m}" for m in written.get["months"]}
            tables[name] = {"schema": rows.schema.jsonValue(), "parts": parts}
        write_marker(self.spark, f"{self.root}/{POINTER}", json.dumps(tables))


def months_of(rows: DataFrame, time_col: str) -> list[str]:
    """The months in which rows lie, ``YYYY-MM``."""
    return sorted(r[0] for r in with_month(rows.select(time_col), time_col).select(PARTITION_COLUMN).distinct().collect())


__all__ = ["POINTER", "TableStore", "months_of"]
