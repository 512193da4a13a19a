"""The CSV staging area: exporting tables to it and loading its files back as typed tables.

Each staged table is one CSV dataset named ``<table>.csv`` (a file, or a
folder of part files as Spark writes it), UTF-8, with a header row, ``"``
quoting with doubled inner quotes, NULL as an empty field and empty text as ``""``. Nested
columns travel as JSON text. Loading finds types that lose nothing, fails the
whole load on a malformed record and replaces each table with the file's rows.
"""

from __future__ import annotations

import logging
import re
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.session import for_each_table

log = logging.getLogger(__name__)

# Writer and reader options of the staging format.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, structs, maps) as JSON text; flat columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_staging_csv(tables: dict[str, DataFrame], staging_dir: str) -> list[tuple[str, int]]:
    """Write every table to ``<staging_dir>/<table>.csv``; return ``(table, rows written)`` pairs."""

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        obs = Observation(f"csv_{name}_{uuid.uuid4().hex}")
        csv_ready(df).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(
            **CSV_OPTIONS
        ).csv(f"{staging_dir.rstrip('/')}/{name}.csv")
        return name, int(obs.get["rows"])

    return for_each_table(write, tables.items())


def normalize_names(names: list[str]) -> list[str]:
    """Legal column names: characters outside ``[A-Za-z0-9_]`` become ``_``; a repeated name gets ``_2``, ``_3``…"""
    seen: dict[str, int] = {}
    used: set[str] = set()
    out = []
    for raw in names:
        base = re.sub(r"[^A-Za-z0-9_]", "_", raw or "")
        name = base
        if name in used:
            n = seen.get(base, 1)
            while True:
                n += 1
                name = f"{base}_{n}"
                if name not in used:
                    break
            seen[base] = n
        used.add(name)
        out.append(name)
    return out


def normalize_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rename columns to legal, unique names (see ``normalize_names``)."""
    return df.toDF(*normalize_names(names if names is not None else df.columns))


# A quoted empty field is read as this text, which no file holds, to tell it from NULL.
_EMPTY = "\x00empty\x00"

# The types a column can have, each with the form of its texts and how its values are written. No text fits two of them.
_DAY = r"[+-]?\d{4,}-\d\d-\d\d"
_WRITTEN_AS = {
    "bigint": (r"^-?\d+$", ("string",)),
    "double": (r"^-Infinity$|^-?\d+\.\d+(E-?\d+)?$", ("string",)),
    "boolean": (r"^(true|false)$", ("string",)),
    "date": (rf"^{_DAY}$", ("string",)),
    "timestamp_ntz": (rf"^{_DAY}[ T][\d:.]+$", ("yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss", "string")),
    "timestamp": (rf"^{_DAY}T[\d:.]+(Z|[+-][\d:]+)$", ("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX")),
}
# No value of these types is written in more characters.
_LONGEST = 50


def lossless_types(texts: DataFrame) -> dict[str, str]:
    """For each text column, the type whose values are written exactly as the column's texts.

    So numbers become numbers, but ``12.10``, ``007`` and an empty text stay
    text. All columns are tested in one pass over the rows, value by value:
    the form of a text names the only type to try, and the work per value
    doesn't depend on how many columns there are.
    """
    text = F.col("text")

    def written(to: str) -> F.Column:
        form, styles = _WRITTEN_AS[to]
        value = text.try_cast(to)
        same = reduce(or_, ((value.cast("string") if style == "string" else F.date_format(value, style)) == text for style in styles))
        # A cast that fails is slow, so only texts of the right form are cast.
        return text.rlike(form) & same

    code = {to: F.lit(1 << i) for i, to in enumerate(_WRITTEN_AS, 1)}
    # Most texts are told apart by their length or first character, which costs far less than their form.
    kind = F.when(F.octet_length(text) > _LONGEST, F.lit(1))
    kind = kind.when(text > ":", F.when(text.isin("true", "false"), code["boolean"]).when(text.isin("NaN", "Infinity"), code["double"]).otherwise(F.lit(1)))
    for to in _WRITTEN_AS:
        if to != "boolean":
            kind = kind.when(written(to), code[to])
    values = texts.select(F.posexplode(F.array(*texts.columns)).alias("column", "text")).where(text.isNotNull())
    kinds = values.select("column", kind.otherwise(F.lit(1)).alias("kind"))
    found = dict(kinds.groupBy("column").agg(F.bit_or("kind")).collect())
    types = {1 << i: to for i, to in enumerate(_WRITTEN_AS, 1)}
    return {name: types.get(found[i], "string") if i in found else next(iter(_WRITTEN_AS)) for i, name in enumerate(texts.columns)}


def _spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a field holds a line break. Its record then begins with a line whose quotes don't pair up."""
    line = F.col("value")
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    # Counted over all lines at once: a search for the first one would begin with a single task.
    return bool(spark.read.text(path).where(line.contains('"') & (n_quotes % 2 == 1)).count())


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One staged CSV dataset with a header row; a bad record fails the load.

    Values stay as staged: a quoted empty field is an empty text and an unquoted
    one is NULL. Types are those of ``schema`` if given, else see ``lossless_types``.
    Large files are read in pieces, unless a field holds a line break.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY).option("mode", "FAILFAST").option("multiLine", _spans_lines(spark, path))
    header = [v if v and v != _EMPTY else "" for v in next(iter(reader.option("header", "false").csv(path).take(1)), [])]
    if not header:
        return spark.createDataFrame([], schema or T.StructType())
    names = normalize_names(header)
    fields = T.StructType([T.StructField(name, T.StringType()) for name in names])
    texts = reader.option("header", "true").schema(fields).csv(path)
    texts = texts.select(*(F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name)).alias(name) for name in names))
    types = {f.name: f.dataType for f in schema} if schema is not None else lossless_types(texts)
    nested = lambda t: isinstance(t, (T.ArrayType, T.StructType, T.MapType))
    typed = lambda name, t: F.from_json(F.col(name), t) if nested(t) else F.col(name).cast(t)
    return texts.select(*(typed(name, t).alias(name) for name, t in types.items()))


def staged_tables(spark: SparkSession, staging_dir: str) -> list[str]:
    """Stems of the ``*.csv`` entries (files or folders) in the staging folder, sorted."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(staging_dir)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n[: -len(".csv")] for n in names if n.endswith(".csv") and not n.startswith((".", "_")))


def ingest_csv_dir(
    spark: SparkSession, staging_dir: str, load, tables: list[str] | None = None
) -> list[tuple[str, int, list[str]]]:
    """Load each staged ``<stem>.csv`` as table ``<stem>`` through ``load(name, df) -> rows``.

    Returns ``(table, rows written, column names)`` per file, in name order.
    An empty folder logs a warning and loads nothing; the first failing load
    raises and stops the run.
    """
    stems = staged_tables(spark, staging_dir)
    if tables is not None:
        stems = [s for s in stems if s in set(tables)]
    if not stems:
        log.warning("no staged CSV files in %s", staging_dir)
        return []

    def one(stem: str) -> tuple[str, int, list[str]]:
        df = read_csv(spark, f"{staging_dir.rstrip('/')}/{stem}.csv")
        return stem, load(stem, df), list(df.columns)

    return for_each_table(one, stems)


__all__ = [
    "CSV_OPTIONS",
    "csv_ready",
    "export_staging_csv",
    "ingest_csv_dir",
    "lossless_types",
    "normalize_columns",
    "normalize_names",
    "read_csv",
    "staged_tables",
]
