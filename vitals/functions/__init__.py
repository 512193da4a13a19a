"""Scalar column expressions: rounding, safe division, unit conversion, parsing and formatting."""

from vitals.functions.columns import (
    blank_to_null,
    capped_pct,
    days_before,
    element_or,
    field_or,
    format_count,
    first_present,
    format_duration,
    iso_date,
    iso_dates,
    iso_timestamp,
    local_time,
    local_to_utc,
    parse_instant,
    parse_local_timestamp,
    pct_change,
    round_half_even_whole,
    round_half_up,
    round_half_up_whole,
    safe_divide,
    scaled_or_zero,
    shortest_number,
    to_cups,
    to_hours,
    to_kg,
    to_km,
    to_minutes,
    week_start,
    zero_if_missing,
)

__all__ = [
    "blank_to_null",
    "capped_pct",
    "days_before",
    "element_or",
    "field_or",
    "format_count",
    "first_present",
    "format_duration",
    "iso_date",
    "iso_dates",
    "iso_timestamp",
    "local_time",
    "local_to_utc",
    "parse_instant",
    "parse_local_timestamp",
    "pct_change",
    "round_half_even_whole",
    "round_half_up",
    "round_half_up_whole",
    "safe_divide",
    "scaled_or_zero",
    "shortest_number",
    "to_cups",
    "to_hours",
    "to_kg",
    "to_km",
    "to_minutes",
    "week_start",
    "zero_if_missing",
]
