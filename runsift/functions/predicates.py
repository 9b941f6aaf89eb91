"""Filter predicates with document search semantics.

A missing value matches no predicate and therefore passes every exclusion filter. A predicate on
an unmapped field matches nothing. Predicates are plain comparisons with literals, so they can be
pushed down to the Parquet scan.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from datetime import datetime, timezone
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from runsift.functions.convert import JSON_NUMBER
from runsift.schema import LOG_SCHEMA, TIME_FORMATS, Field, FieldKind, Schema

logger = logging.getLogger(__name__)

Value = str | int | float


def match_all() -> Column:
    """Match every row."""
    return lit(True)


def terms_filter(
    field: str, values: Iterable[Value], schema: Schema = LOG_SCHEMA
) -> Column:
    """Match rows where the field exactly equals one of ``values``. An empty list matches nothing."""
    mapped_field = schema.get(field)
    if mapped_field is None:
        return unmapped_field_filter(field)
    return col(mapped_field.column).isin(
        [_to_literal(mapped_field, value) for value in values]
    )


def range_filter(
    field: str,
    from_: Value | None = None,
    to: Value | None = None,
    schema: Schema = LOG_SCHEMA,
) -> Column:
    """Match rows where the field is within the inclusive bounds. ``None`` means unbounded."""
    mapped_field = schema.get(field)
    if mapped_field is None:
        return unmapped_field_filter(field)
    column = col(mapped_field.column)
    condition = column.isNotNull()
    if from_ is not None:
        condition &= column >= _to_literal(mapped_field, from_)
    if to is not None:
        condition &= column <= _to_literal(mapped_field, to)
    return condition


def unmapped_field_filter(field: str) -> Column:
    """Match no rows and log a warning, since filtering on an unmapped field is rarely intended."""
    logger.warning("%s is not mapped, so conditions on it match nothing", field)
    return lit(False)


def bool_must(*conditions: Column) -> Column:
    """Match rows that satisfy all conditions."""
    return reduce(and_, conditions, match_all())


def must_not_filter(*conditions: Column) -> Column:
    """Match rows that satisfy none of the conditions. Unlike SQL's NOT, this keeps null values."""
    return bool_must(*[~coalesce(condition, lit(False)) for condition in conditions])


def parse_time(text: str, kind: FieldKind = FieldKind.SECONDS) -> datetime:
    """Parse a UTC timestamp in the format for ``kind``; raise ValueError for anything else."""
    parsed = datetime.fromisoformat(text)
    precision = "seconds" if kind is FieldKind.SECONDS else "milliseconds"
    if parsed.tzinfo is not None or parsed.isoformat(" ", precision) != text:
        raise ValueError(f"{text!r} is not written as {TIME_FORMATS[kind]}")
    return parsed.replace(tzinfo=timezone.utc)


def time_literal(text: str, kind: FieldKind = FieldKind.SECONDS) -> Column:
    """Build a UTC timestamp literal, independent of the system and session time zones."""
    return lit(parse_time(text, kind).isoformat()).cast("timestamp")


def _to_literal(field: Field, value: Value) -> Column:
    text = str(value).lower() if isinstance(value, bool) else str(value)
    if field.is_time:
        return time_literal(text, field.kind)
    if field.kind is FieldKind.KEYWORD and value is not None:
        return lit(text)
    if (
        re.fullmatch(JSON_NUMBER, text, re.ASCII)
        and -(2**31) - 1 < Decimal(text) < 2**31
    ):
        return lit(int(Decimal(text)))
    raise ValueError(f"{value!r} is not a value of {field.name}")
