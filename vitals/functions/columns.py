"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, as a double.

    ``round`` on a double rounds the decimal text in Spark but the binary value
    elsewhere, so ties such as 1.005 differ between engines. This formula gives
    the same answer in Spark SQL and in plain SQL engines: scale, add a half
    plus a tiny guard, floor, and unscale. ``+ 0.0`` turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    x = _col(c).cast("double")
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale) + F.lit(0.0)


def round_half_up_whole(c: Column | str) -> Column:
    """Round half away from zero to a whole number, as a bigint."""
    x = _col(c).cast("double")
    return (F.signum(x) * F.floor(F.abs(x) + F.lit(0.5 + 1e-9))).try_cast("bigint")


def round_half_even_whole(c: Column | str) -> Column:
    """Round half to even to a whole number, as a bigint."""
    return F.bround(_col(c).cast("double"), 0).try_cast("bigint")


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b``, NULL when ``b`` is zero or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def pct_change(current: Column | str, base: Column | str) -> Column:
    """Signed relative change in percent: ``(current - base) / base * 100``.

    NULL for a NULL side or a zero base; a negative base keeps its sign.
    """
    cur = _col(current).cast("double")
    prev = _col(base).cast("double")
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def capped_pct(ratio: Column | str, cap: float = 100.0) -> Column:
    """Ratio times 100, NULL read as 0, at most ``cap``."""
    return F.least(F.coalesce(_col(ratio).cast("double"), F.lit(0.0)) * F.lit(100.0), F.lit(cap))


def zero_if_missing(c: Column | str) -> Column:
    """NULL read as 0."""
    return F.coalesce(_col(c), F.lit(0))


def scaled_or_zero(c: Column | str, divisor: float, digits: int) -> Column:
    """``c / divisor`` rounded half up to ``digits``, 0 when ``c`` is NULL or 0."""
    x = _col(c).cast("double")
    return F.when(x.isNull() | (x == 0), F.lit(0.0)).otherwise(round_half_up(x / F.lit(float(divisor)), digits))


def to_km(metres: Column | str) -> Column:
    """Metres to kilometres at two decimals; 0 when missing."""
    return scaled_or_zero(metres, 1000.0, 2)


def to_minutes(seconds: Column | str) -> Column:
    """Seconds to minutes at one decimal; 0 when missing."""
    return scaled_or_zero(seconds, 60.0, 1)


def to_hours(seconds: Column | str) -> Column:
    """Seconds to hours at one decimal; 0 when missing."""
    return scaled_or_zero(seconds, 3600.0, 1)


def first_present(*cols: Column | str) -> Column:
    """First value that is not NULL, zero or empty text, as a string."""
    candidates = []
    for c in cols:
        s = _col(c).cast("string")
        candidates.append(F.when(s.isNull() | (F.trim(s) == "") | (s == "0"), F.lit(None)).otherwise(s))
    return F.coalesce(*candidates)


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when empty or blank."""
    s = F.trim(_col(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def week_start(t: Column | str) -> Column:
    """The Monday on or before the date of ``t``."""
    return F.trunc(F.to_date(_col(t)), "week")


def format_duration(seconds: Column | str) -> Column:
    """Whole seconds as ``H:MM:SS``; hours do not wrap at 24 and fractions drop.

    90061.9 gives ``25:01:01``; 0 gives ``0:00:00``.
    """
    s = F.floor(F.coalesce(_col(seconds).cast("double"), F.lit(0.0))).cast("bigint")
    return F.format_string(
        "%d:%02d:%02d",
        F.floor(s / 3600).cast("bigint"),
        F.floor((s % 3600) / 60).cast("bigint"),
        (s % 60).cast("bigint"),
    )


def parse_local_timestamp(c: Column | str) -> Column:
    """Wall-clock text (``YYYY-MM-DD HH:MM:SS`` with a space or ``T``) to ``timestamp_ntz``.

    Anything else, including a trailing zone, gives NULL.
    """
    s = _col(c)
    strict = s.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    return F.when(strict, F.regexp_replace(s, "T", " ").try_cast(T.TimestampNTZType()))


def parse_instant(c: Column | str) -> Column:
    """Epoch milliseconds or ISO-8601 text (UTC when no zone is given) to ``timestamp``.

    Unparsable input gives NULL. The session time zone must be UTC for text
    without an offset to be read as UTC; the jobs in this package set it.
    """
    s = F.trim(_col(c).cast("string"))
    as_millis = s.try_cast("bigint")
    return F.when(
        s.rlike(r"^-?\d+$"),
        F.when(as_millis.isNotNull(), F.timestamp_millis(as_millis)),
    ).otherwise(s.try_cast(T.TimestampType()))


def local_to_utc(t: Column | str, zone: Column | str) -> Column:
    """A wall-clock ``timestamp_ntz`` in ``zone`` to the same instant at UTC, as ``timestamp_ntz``."""
    return F.convert_timezone(_col(zone), F.lit("UTC"), _col(t))


def iso_date(c: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def iso_timestamp(c: Column | str) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def iso_dates(c: Column, data_type: T.DataType) -> Column:
    """Dates and datetimes to ISO text at any nesting depth, generated from the schema.

    Structs are rebuilt field by field and arrays through ``transform``, so the
    shape is kept and only temporal leaves change type.
    """
    if isinstance(data_type, T.DateType):
        return iso_date(c)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return iso_timestamp(c)
    if isinstance(data_type, T.StructType):
        if not any(_has_temporal(f.dataType) for f in data_type.fields):
            return c
        return F.when(
            c.isNotNull(),
            F.struct(*[iso_dates(c.getField(f.name), f.dataType).alias(f.name) for f in data_type.fields]),
        )
    if isinstance(data_type, T.ArrayType):
        if not _has_temporal(data_type.elementType):
            return c
        return F.transform(c, lambda e: iso_dates(e, data_type.elementType))
    if isinstance(data_type, T.MapType):
        if not _has_temporal(data_type.valueType):
            return c
        return F.transform_values(c, lambda _k, v: iso_dates(v, data_type.valueType))
    return c


def _has_temporal(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(data_type, T.StructType):
        return any(_has_temporal(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _has_temporal(data_type.elementType)
    if isinstance(data_type, T.MapType):
        return _has_temporal(data_type.valueType)
    return False


def shortest_number(c: Column | str) -> Column:
    """A double as its shortest decimal text, without a trailing ``.0`` (10.0 -> ``10``)."""
    s = _col(c).cast("string")
    return F.regexp_replace(s, r"\.0$", "")


def format_count(c: Column | str) -> Column:
    """A whole number with thousands separators (12345 -> ``12,345``)."""
    return F.format_number(_col(c).cast("double"), 0)


def element_or(c: Column | str, index: int, default=None) -> Column:
    """Array element ``index`` (0-based), or ``default`` when the array is NULL or too short."""
    got = F.get(_col(c), index)
    return got if default is None else F.coalesce(got, F.lit(default))


def field_or(c: Column | str, name: str, default=None) -> Column:
    """Struct field ``name``, or ``default`` when the struct or the field value is NULL."""
    got = _col(c).getField(name)
    return got if default is None else F.coalesce(got, F.lit(default))


def to_kg(grams: Column | str) -> Column:
    """Grams to kilograms at one decimal; 0 when missing."""
    return scaled_or_zero(grams, 1000.0, 1)


def to_cups(millilitres: Column | str, cup_ml: float = 240.0) -> Column:
    """Millilitres to cups of ``cup_ml`` at one decimal; 0 when missing."""
    return scaled_or_zero(millilitres, cup_ml, 1)


def days_before(day, n: int) -> Column:
    """The date ``n`` whole days before ``day`` (a date, or text ``YYYY-MM-DD``), as a literal."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day)[:10])
    if isinstance(d, dt.datetime):
        d = d.date()
    return F.lit(d - dt.timedelta(days=n))


def local_time(value: dt.datetime) -> Column:
    """A local wall-clock time as a literal, whatever time zone this machine is set to."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
