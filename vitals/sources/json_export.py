"""JSON Lines export that keeps NULL fields and writes dates and times as ISO text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Writer options shared by every JSON output of the package.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def export_json_lines(df: DataFrame, path: str) -> tuple[int, int]:
    """Write ``df`` as UTF-8 JSON Lines, every key present (NULL as ``null``).

    Returns the rows written, counted while writing, and the keys per line.
    Reading the files back with the table's schema gives the same rows.
    """
    obs = Observation(f"json_lines_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return int(obs.get["rows"]), len(df.columns)


def read_json_lines(spark, path: str, schema) -> DataFrame:
    """Read JSON Lines written by ``export_json_lines`` with the table's schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


__all__ = ["JSON_OPTIONS", "export_json_lines", "read_json_lines"]
