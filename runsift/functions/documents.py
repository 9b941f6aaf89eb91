"""Decode JSON documents into typed columns, and encode rows as documents."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    from_json,
    inline_outer,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from runsift.functions.convert import (
    JSON_NUMBER,
    PARSERS,
    coerce_keyword,
    format_time,
    parse_iso_time,
)
from runsift.functions.outsized_json import (
    SENTINEL,
    extract_raw_object,
    rewrite_within_parser_limits,
)
from runsift.schema import LOG_SCHEMA, Field, FieldKind, Schema
from runsift.session import built_once

ACCEPTED = "accepted"
ILL_TYPED = "ill_typed"
MALFORMED = "malformed"

# Group 1 skips strings and punctuation; group 2 is the next number that is not used as a key.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({JSON_NUMBER})(?!\s*:)'


def with_parsed_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse a text column into a variant column; null unless it is exactly one strict JSON object.

    Spark's parser rejects duplicate keys but ignores text after the first value. The input is
    wrapped in an array ending with a sentinel, so trailing text either fails to parse or shifts
    the sentinel. Rejected input is rewritten to fit the parser's limits and retried; the rewritten
    text is stored in ``_reduced``.
    """

    def parse_with_sentinel(column: str) -> str:
        return f"""try_parse_json(concat('[', {column}, ',{{"{SENTINEL}":0}}]'))"""

    is_object = f"startswith(trim(LEADING ' \\t\\r\\n' FROM {input_col}), '{{')"
    is_single_value = (
        f"""try_variant_get({output_col}, '$[1]["{SENTINEL}"]') IS NOT NULL"""
    )
    unwrap_sql = f"if({is_object} AND {is_single_value}, variant_get({output_col}, '$[0]'), NULL)"
    return (
        df.withColumn(output_col, expr(parse_with_sentinel(input_col)))
        .withColumn(
            "_reduced",
            expr(
                f"if({output_col} IS NULL, {rewrite_within_parser_limits(input_col)}, NULL)"
            ),
        )
        .withColumn(
            output_col,
            expr(f"coalesce({output_col}, {parse_with_sentinel('_reduced')})"),
        )
        .withColumn(output_col, expr(unwrap_sql))
    )


def quote_numbers(text: Column, prefix: str = "") -> Column:
    """Quote every number in JSON text, so that parsing preserves ``1.50`` as written."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{prefix}$2"')


def extract_json_member(column: str, name: str) -> Column:
    """Extract a top-level member of a JSON object as JSON text, preserving number formatting.

    If the input exceeds the parser's limits, only object-valued members can be extracted.
    """
    marked = try_parse_json(quote_numbers(col(column), SENTINEL))
    member = to_json(try_variant_get(marked, _path(name), "variant"))
    unmarked = regexp_replace(member, f'"{SENTINEL}([^"]*)"', "$1")
    return coalesce(unmarked, expr(extract_raw_object(column, name)))


def decode_json(df: DataFrame, column: str, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Parse a column of JSON bytes or text.

    Adds ``_source`` (the text), ``_json`` (its variant, null when malformed) and ``_fields``
    (the raw text of each mapped field).
    """
    parsed_fields, raw_fields = _field_texts(schema)
    source_df = df.withColumn("_source", expr(f"try_validate_utf8(string({column}))"))
    return (
        with_parsed_object(source_df, "_source", "_json")
        .withColumn("_fields", parsed_fields)
        .withColumn("_fields", raw_fields)
        .drop("_reduced")
    )


def apply_schema(decoded: DataFrame, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Validate the output of :func:`decode_json` and cast its fields to the schema's types.

    Adds ``verdict``, ``bad_fields`` and one column per mapped field. One invalid value in a strict
    field rejects the whole document, and all its fields are then null.
    """
    typed_cols, failures, result_struct = _build_projection(schema)
    # Use a generator so the optimizer cannot inline the whole parse into downstream filters.
    return (
        decoded.withColumns(typed_cols)
        .withColumn("_failures", failures)
        .select("*", inline_outer(array(result_struct)))
        .drop("_fields", "_failures", *typed_cols)
    )


def decode_documents(
    df: DataFrame, column: str, schema: Schema = LOG_SCHEMA
) -> DataFrame:
    """Parse JSON documents into typed columns. Supports batch and streaming DataFrames."""
    return apply_schema(decode_json(df, column, schema), schema)


def reject_reason() -> Column:
    """Return the rejection reason for a decoded document, or null if it was accepted."""
    return expr(
        f"if(verdict = '{ACCEPTED}', NULL, concat_ws(': ', verdict, bad_fields))"
    )


def split_by_validity(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded documents into the accepted ones and the rejected ones with a ``reason``."""
    return (
        decoded.filter(f"verdict = '{ACCEPTED}'"),
        decoded.filter(f"verdict != '{ACCEPTED}'").withColumn(
            "reason", reject_reason()
        ),
    )


def encode_json(schema: Schema = LOG_SCHEMA) -> Column:
    """Serialize the row as single-line JSON, formatting timestamps and omitting nulls."""
    values = [
        format_time(f.column, f.kind) if f.is_time else col(f.column) for f in schema
    ]
    document = struct(
        *[value.alias(field.name) for value, field in zip(values, schema)]
    )
    return to_json(document, {"ignoreNullFields": "true"})


@built_once
def _field_texts(schema: Schema) -> tuple[Column, Column]:
    """Build expressions that parse the mapped fields as strings and then restore their raw text."""
    source = coalesce("_reduced", "_source")
    string_schema = ", ".join(f"`{field.name}` string" for field in schema)
    # The parser normalizes numbers (1.50 to 1.5), so reparse the few rows where that can matter.
    reparse_conditions = [
        _raw_field(field).rlike(
            rf'\A("|{JSON_NUMBER}\z)' if field.kind is FieldKind.KEYWORD else r"[^\d-]"
        )
        for field in schema
        if not field.is_time
    ]
    needs_reparse = reduce(or_, reparse_conditions, lit(False))
    reparsed = when(needs_reparse, from_json(quote_numbers(source), string_schema))
    parsed = when(col("_json").isNotNull(), from_json(source, string_schema))
    return parsed, reparsed.otherwise(col("_fields"))


@built_once
def _build_projection(schema: Schema) -> tuple[dict[str, Column], Column, Column]:
    """Build expressions for the typed columns, the invalid field names and the result struct."""
    typed_cols = {f"_typed_{field.column}": _cast_field(field) for field in schema}
    strict_fields = sorted(
        (field for field in schema if not field.lenient), key=lambda field: field.name
    )
    failures = concat_ws(",", *map(_field_name_if_invalid, strict_fields))
    verdict = f"""CASE WHEN _json IS NULL THEN '{MALFORMED}'
                       WHEN _failures != '' THEN '{ILL_TYPED}'
                       ELSE '{ACCEPTED}' END AS verdict"""
    values = [
        f"if(_failures = '', _typed_{name}, NULL) AS {name}" for name in schema.columns
    ]
    result_struct = struct(
        *map(expr, [verdict, "nullif(_failures, '') AS bad_fields", *values])
    )
    return typed_cols, failures, result_struct


def _cast_field(field: Field) -> Column:
    if field.kind is FieldKind.KEYWORD:
        return coerce_keyword(
            _raw_field(field), variant_get("_json", _path(field.name), "variant")
        )
    if field.time_pattern:
        return parse_iso_time(_raw_field(field), field.time_pattern, field.kind)
    return PARSERS[field.kind](_raw_field(field))


def _field_name_if_invalid(field: Field) -> Column:
    """Return the field name if it is present but failed to cast. An empty integer counts as absent."""
    is_present = (
        _raw_field(field) != ""
        if field.kind is FieldKind.INTEGER
        else _raw_field(field).isNotNull()
    )
    return when(is_present & isnull(f"_typed_{field.column}"), field.name)


def _raw_field(field: Field) -> Column:
    return expr(f"_fields.`{field.name}`")


def _path(name: str) -> str:
    return f'$["{name}"]'
