"""Conversions between JSON scalar text and typed values. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_trunc,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    schema_of_variant,
    substring_index,
    translate,
    when,
)

from runsift.schema import TIME_FORMATS, FieldKind

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
JSON_NUMBER = _INTEGER_PATTERN + r"(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Appending this many zeros makes any nonzero value overflow a 32-bit integer.
_OVERFLOW_DIGITS = 10


def parse_datetime_sec(text: Column) -> Column:
    """Parse a UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _parse_utc(text, _DATETIME_PATTERN)


def parse_timestamp_ms(text: Column) -> Column:
    """Parse a UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return _parse_utc(text, _DATETIME_PATTERN + r"\.\d{3}")


def parse_iso_time(text: Column, pattern: str, kind: FieldKind) -> Column:
    """Parse an ISO 8601 UTC timestamp matching ``pattern``, truncated to ``kind``'s precision."""
    timestamp = regexp_replace(text, r"(?<!Z)\z", "Z").try_cast("timestamp")
    unit = "second" if kind is FieldKind.SECONDS else "millisecond"
    return when(
        _matches_fully(text, f"(?!0000)(?:{pattern})"), date_trunc(unit, timestamp)
    )


def coerce_integer(text: Column) -> Column:
    """Convert a JSON number to a 32-bit integer, truncating toward zero. Overflow returns null.

    The decimal point is shifted with string operations, because casting to double would round
    0.99999999999999999 up to 1.
    """
    mantissa = regexp_extract(text, r"[\d.]+", 0)
    exponent = coalesce(regexp_extract(text, "[eE](.+)", 1).try_cast("double"), lit(0))
    decimal_pos = length(substring_index(mantissa, ".", 1)) + exponent
    width = greatest(least(decimal_pos, length(text) + _OVERFLOW_DIGITS), lit(0)).cast(
        "int"
    )
    sign = when(text.startswith("-"), "-0").otherwise("0")
    truncated = concat(sign, rpad(translate(mantissa, ".", ""), width, "0"))
    return (
        when(_matches_fully(text, _INTEGER_PATTERN), text)
        .when(_matches_fully(text, JSON_NUMBER), truncated)
        .try_cast("int")
    )


def coerce_keyword(text: Column, variant: Column) -> Column:
    """Return the exact text of a scalar, or null if ``variant`` is an array or object.

    Only text starting with ``[`` or ``{`` is ambiguous, so ``variant`` is rarely evaluated.
    """
    is_ambiguous = text.startswith("[") | text.startswith("{")
    return when(
        text.isNull() | ~is_ambiguous | (schema_of_variant(variant) == "STRING"), text
    )


PARSERS = {
    FieldKind.INTEGER: coerce_integer,
    FieldKind.SECONDS: parse_datetime_sec,
    FieldKind.MILLIS: parse_timestamp_ms,
}


def format_time(timestamp: Column | str, kind: FieldKind) -> Column:
    """Format a timestamp, truncated to ``kind``'s precision. The session time zone must be UTC."""
    return date_format(timestamp, TIME_FORMATS[kind])


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_utc(text: Column, pattern: str) -> Column:
    return when(
        _matches_fully(text, pattern), concat(text, lit("Z")).try_cast("timestamp")
    )
