"""Reading saved vendor payloads (JSON files) with declared schemas.

Saved responses are JSON documents, either one object per line or one
array or object per file (``multi_line``). Declared schemas avoid a schema
inference pass and keep every measure typed as the jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitals.operators.bundles import BODY_COMP_SCHEMA, FITNESS_AGE_SCHEMA
from vitals.operators.uploads import ACTIVITY_PAYLOAD_SCHEMA

BP_SCHEMA = T.StructType(
    [
        T.StructField(
            "measurementSummaries",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("startDate", T.DateType()),
                        T.StructField(
                            "measurements",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("version", T.LongType()),
                                        T.StructField("systolic", T.IntegerType()),
                                        T.StructField("diastolic", T.IntegerType()),
                                        T.StructField("pulse", T.IntegerType()),
                                        T.StructField("measurementTimestampLocal", T.StringType()),
                                        T.StructField("notes", T.StringType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

# Payload kinds and the schema each is read with.
PAYLOAD_SCHEMAS = {
    "activity": ACTIVITY_PAYLOAD_SCHEMA,
    "body_comp": BODY_COMP_SCHEMA,
    "fitness_age": FITNESS_AGE_SCHEMA,
    "blood_pressure": BP_SCHEMA,
}


def read_payloads(spark: SparkSession, path: str, kind: str, multi_line: bool = True) -> DataFrame:
    """Saved payloads of one kind as typed rows; a file holding a JSON array gives one row per element.

    Malformed records become rows with NULL fields (``PERMISSIVE``) and the
    raw text in ``_corrupt_record`` so they can be quarantined, not lost.
    """
    if kind not in PAYLOAD_SCHEMAS:
        raise ValueError(f"unknown payload kind {kind!r}; known: {sorted(PAYLOAD_SCHEMAS)}")
    schema = T.StructType([*PAYLOAD_SCHEMAS[kind].fields, T.StructField("_corrupt_record", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )


__all__ = ["BP_SCHEMA", "PAYLOAD_SCHEMAS", "read_payloads"]
