"""Column helpers for whole texts, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r"
#: Matches whose positions are summed up together.
PART = 500


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def as_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, beside which any other column name is free."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, leftmost first and without overlaps.

    An array of structs: ``start`` and ``end`` (code points, end exclusive) and
    ``value``. The parts between matches give the positions. Adding to an array
    copies it, so a long list of matches is built from shorter ones.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far.at + F.char_length(pair["between"])
        end = start + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    pairs = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda between, value: F.when(value.isNotNull(), F.struct(between.alias("between"), value.alias("value"))),
    )
    start = lambda at: F.struct(at.alias("at"), none.alias("found"))
    join = lambda so_far, part: let(F.aggregate(part, start(so_far.at), add), lambda more: F.struct(more.at.alias("at"), F.concat(so_far["found"], more["found"]).alias("found")))
    parts = lambda x: F.transform(F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1)), F.lit(PART)), lambda i: F.slice(x, i, PART))
    return F.when(text.rlike(pattern), F.aggregate(let(F.array_compact(pairs), parts), start(F.lit(0)), join, lambda a: a["found"])).otherwise(none)
