"""Normalize every kind of leaf to a common *step* struct, and evaluate steps against a log.

``path``, ``on_true`` and ``on_false`` are the leaf's position and jump targets, ``fatal`` means the
rule cannot match if the leaf is true, and ``field_no`` is the field's index in the schema.
The step's ``kind`` determines which other struct fields apply:

* ``LISTED``: ``list`` identifies a list of values by its hash.
* ``NUMBER_RANGE``: from ``low`` to ``high``, inclusive. Timestamps are epoch microseconds.
* ``TEXT_RANGE``: from ``start`` (inclusive) to ``stop`` (exclusive, null if unbounded).
* ``PREFIX``: the text begins with ``start``.
* ``PATTERN``: the text matches ``pattern``; ``start`` is a literal used as a cheap pre-filter.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import DataFrame

from runsift.rules.clauses import NO_MATCH
from runsift.schema import Field, FieldKind, Schema


class StepKind(IntEnum):
    """The type of predicate that a step evaluates."""

    LISTED = 0
    NUMBER_RANGE = 1
    TEXT_RANGE = 2
    PREFIX = 3
    PATTERN = 4
    ALWAYS = 5


# Sentinel for the unbounded end of a numeric range.
_UNBOUNDED = 2**62

_STEP_KIND_SQL = f"""
    CASE WHEN leaf_kind IN ('terms', 'term') THEN {StepKind.LISTED}
         WHEN leaf_kind IN ('range', 'exists')
             THEN if(field_kind = 'keyword', {StepKind.TEXT_RANGE}, {StepKind.NUMBER_RANGE})
         WHEN leaf_kind = 'prefix' THEN {StepKind.PREFIX}
         WHEN leaf_kind = 'wildcard' THEN {StepKind.PATTERN}
         ELSE {StepKind.ALWAYS} END
"""

# The literal segments of a wildcard pattern, split on * and ?.
WILDCARD_LITERALS_SQL = "split(text, '[*?]')"
_LONGEST_LITERAL_SQL = f"array_max(transform({WILDCARD_LITERALS_SQL}, part -> struct(length(part), part))).part"

# Convert a wildcard to a regex. Atomic groups bind each segment between two asterisks to its first
# occurrence, which prevents catastrophic backtracking without losing any matches.
_WILDCARD_REGEX_SQL = r"""
    concat(r'(?s)\A', array_join(transform(
        split(translate(regexp_replace(text, r'[\p{Punct}&&[^*?]]', r'\\$0'), '?', '.'), r'\*'),
        (piece, i) -> CASE i WHEN 0 THEN piece
                             WHEN regexp_count(text, r'\*') THEN concat('.*', piece)
                             ELSE concat('(?>.*?', piece, ')') END), ''), r'\z')
"""

# Evaluate ``step`` against a log. Requires the columns from :func:`field_arrays_sql` and
# ``_lists``, the lists that contain the log's values. A missing field yields null, so not true.
# Each array is referenced at least twice, so the optimizer does not rebuild it for every step.
_NUMBER = "_numbers[step.field_no]"
_TEXT = "_texts[step.field_no]"
STEP_PREDICATE_SQL = f"""
    CASE step.kind
        WHEN {StepKind.NUMBER_RANGE} THEN {_NUMBER} >= step.low AND {_NUMBER} <= step.high
        WHEN {StepKind.TEXT_RANGE}
            THEN {_TEXT} >= step.start AND ({_TEXT} < step.stop OR step.stop IS NULL)
        WHEN {StepKind.LISTED} THEN size(_lists) > 0 AND array_contains(_lists, step.list)
        WHEN {StepKind.PREFIX} THEN startswith({_TEXT}, step.start)
        WHEN {StepKind.PATTERN} THEN contains({_TEXT}, step.start) AND {_TEXT} RLIKE step.pattern
        ELSE true
    END
"""


def with_steps(leaves_df: DataFrame, schema: Schema) -> DataFrame:
    """Add a ``step`` struct column to each leaf.

    Its ``kind``, ``field_no`` and bounds are also added as top-level columns, along with ``text``,
    the argument of a prefix or wildcard.
    """
    field_numbers_sql = ", ".join(
        f"'{field.name}', {field_no}" for field_no, field in enumerate(schema)
    )
    # Appending NUL to a string gives its immediate lexicographic successor.
    successor_sql = "o.text || chr(0)"
    step_sql = f"""struct(
        path, on_true, on_false, on_true = '{NO_MATCH}' AS fatal, kind, field_no,
        if(kind = {StepKind.LISTED}, sha1(to_json(struct(field_no, operands.text))), NULL) AS list,
        low, high,
        CASE kind WHEN {StepKind.PREFIX} THEN text
                  WHEN {StepKind.PATTERN} THEN {_LONGEST_LITERAL_SQL}
                  ELSE start END AS start,
        stop,
        if(kind = {StepKind.PATTERN}, {_WILDCARD_REGEX_SQL}, NULL) AS pattern)"""
    return leaves_df.selectExpr(
        "*",
        f"map({field_numbers_sql})[field_name] AS field_no",
        f"{_STEP_KIND_SQL} AS kind",
        "get(operands, 0).text AS text",
        f"coalesce({_lower_bound_sql('o.number', strict='o.number + 1')}, {-_UNBOUNDED}) AS low",
        f"coalesce({_upper_bound_sql('o.number', strict='o.number - 1')}, {_UNBOUNDED}) AS high",
        f"coalesce({_lower_bound_sql('o.text', strict=successor_sql)}, '') AS start",
        f"{_upper_bound_sql(successor_sql, strict='o.text')} AS stop",
    ).selectExpr("*", f"{step_sql} AS step")


def comparable_field_sql(field: Field) -> str:
    """Build SQL that reads a log field as the type that steps compare: string or bigint."""
    if field.kind is FieldKind.KEYWORD:
        return field.column
    return (
        f"unix_micros({field.column})" if field.is_time else f"bigint({field.column})"
    )


def field_arrays_sql(schema: Schema, field_mask: int) -> list[str]:
    """Build SQL for two arrays of log values by field number. Fields outside the mask are null."""
    text_exprs = ["string(NULL)"] * len(schema.fields)
    number_exprs = ["bigint(NULL)"] * len(schema.fields)
    for field_no, field in enumerate(schema):
        if field_mask >> field_no & 1:
            target_exprs = (
                text_exprs if field.kind is FieldKind.KEYWORD else number_exprs
            )
            target_exprs[field_no] = comparable_field_sql(field)
    return [
        f"array({', '.join(text_exprs)}) AS _texts",
        f"array({', '.join(number_exprs)}) AS _numbers",
    ]


def _lower_bound_sql(inclusive: str, strict: str) -> str:
    """Build SQL for a range's tightest lower bound. Both arguments are SQL over operand ``o``."""
    bound_sql = f"CASE WHEN o.role IN ('from', 'gte') THEN {inclusive} WHEN o.role = 'gt' THEN {strict}"
    return f"array_max(transform(operands, o -> {bound_sql} END))"


def _upper_bound_sql(inclusive: str, strict: str) -> str:
    bound_sql = f"CASE WHEN o.role IN ('to', 'lte') THEN {inclusive} WHEN o.role = 'lt' THEN {strict}"
    return f"array_min(transform(operands, o -> {bound_sql} END))"
