"""Parse a DataFrame of JSON rule queries into a DataFrame of typed leaf clauses.

A basic query is one leaf (``match_all``, ``terms``, ``range``) or a ``bool`` with ``must`` and
``must_not`` lists of leaves. The extended language adds ``term``, ``exists``, ``prefix``,
``wildcard``, strict bounds, ``filter``, ``should`` and nesting. Anything else makes the whole rule
invalid, so a mistyped rule can never turn into match-all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    transform,
    unix_micros,
    when,
)

from runsift.functions.convert import PARSERS
from runsift.functions.documents import SENTINEL
from runsift.rules.clauses import BOOL_LISTS_SQL, flatten_clauses
from runsift.schema import LOG_SCHEMA, TIME_FORMATS, Schema
from runsift.session import built_once


def parse_leaves(
    rules_df: DataFrame, schema: Schema = LOG_SCHEMA, extended: bool = False
) -> DataFrame:
    """Return one row per leaf of each ``rule_query``, with the rule's other columns in ``rule``.

    Each leaf has the position and jump targets from :func:`flatten_clauses`, a ``leaf_kind``, a
    ``field_name`` with its ``field_kind``, and typed ``operands``. An invalid clause becomes a
    leaf with an error message in ``problem``. An empty bool becomes a leaf that is always true.
    """
    return _validate_leaves(
        _with_operands(flatten_clauses(rules_df, nested=extended), schema), extended
    )


def rule_validate(
    rules_df: DataFrame, schema: Schema = LOG_SCHEMA, extended: bool = False
) -> DataFrame:
    """Validate each rule, replacing its query column with ``is_valid`` and a failure ``reason``."""
    return validate_parsed_rules(parse_leaves(rules_df, schema, extended))


def validate_parsed_rules(leaves_df: DataFrame) -> DataFrame:
    """Return the same result as :func:`rule_validate` for rules that are already parsed."""
    return (
        leaves_df.groupBy("rule")
        .agg(F.min("problem").alias("reason"))
        .selectExpr("rule.*", "reason IS NULL AS is_valid", "reason")
    )


def parse_valid_leaves(rules_df: DataFrame, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Return the leaves of valid basic-language rules, with each rule's ``leaf_count``."""
    rule_window = Window.partitionBy("rule")
    return (
        parse_leaves(rules_df, schema)
        .withColumns(
            {
                "_bad": count("problem").over(rule_window),
                "leaf_count": count("*").over(rule_window),
            }
        )
        .filter("_bad = 0 AND leaf_kind != 'bool'")
        .drop("_bad")
    )


def rule_normalize(rules_df: DataFrame, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Flatten valid rules into one row per leaf, or per distinct value for ``terms`` leaves."""
    return parse_valid_leaves(
        rules_df.select("rule_id", "rule_query"), schema
    ).selectExpr(
        "rule.rule_id",
        "clause_kind",
        "leaf_no",
        "leaf_kind",
        "field_name",
        "explode_outer(if(leaf_kind = 'terms', array_distinct(operands.text), NULL)) AS term_value",
        "get(filter(operands, o -> o.role = 'from'), 0).text AS range_from",
        "get(filter(operands, o -> o.role = 'to'), 0).text AS range_to",
    )


def _object_as_map_sql(variant_sql: str) -> str:
    """Build SQL that converts a JSON object to a map, and any other value to null."""
    return f"try_variant_get({variant_sql}, '$', 'map<string, variant>')"


def _single_entry_sql(map_sql: str) -> str:
    return f"if(size({map_sql}) = 1, get(map_entries({map_sql}), 0), NULL)"


def _with_operands(clauses_df: DataFrame, schema: Schema) -> DataFrame:
    """Extract each leaf's kind, field and operands, and cast the operands to the field's type."""
    field_kinds_sql = ", ".join(
        f"'{field.name}', '{field.kind.value}'" for field in schema
    )
    field_name_sql = """
        CASE WHEN head.key IN ('terms', 'term', 'range', 'prefix', 'wildcard') THEN argument.key
             WHEN head.key = 'exists' AND argument.key = 'field' THEN string(argument.value) END"""
    raw_operands_sql = f"""
        CASE WHEN head.key = 'range' THEN map_entries({_object_as_map_sql("argument.value")})
             WHEN head.key = 'terms' THEN transform(
                 try_variant_get(argument.value, '$', 'array<variant>'),
                 value -> struct('value' AS key, value))
             WHEN head.key IN ('term', 'prefix', 'wildcard')
                 THEN array(struct('value' AS key, argument.value AS value))
             ELSE array() END"""
    return (
        clauses_df.selectExpr(
            "*", f"{_single_entry_sql(_object_as_map_sql('clause'))} AS head"
        )
        .selectExpr("*", f"{_object_as_map_sql('head.value')} AS body")
        .selectExpr("*", f"{_single_entry_sql('body')} AS argument")
        .selectExpr("*", "head.key AS leaf_kind", f"{field_name_sql} AS field_name")
        .selectExpr(
            "*",
            f"map({field_kinds_sql})[field_name] AS field_kind",
            f"{raw_operands_sql} AS given",
        )
        .withColumn("operands", _typed_operands())
    )


@built_once
def _typed_operands() -> Column:
    """Parse each value or bound into ``role``, ``text`` and, for times and integers, ``number``.

    ``text`` is null if the operand cannot be converted. A null bound is treated as absent.
    """
    text_operands = expr(f"""transform(
            filter(given, o -> o.key = 'value' OR NOT is_variant_null(o.value)),
            o -> struct(
                o.key AS role,
                if(schema_of_variant(o.value) IN ('STRING', 'BOOLEAN'),
                   replace(string(o.value), '{SENTINEL}'), NULL) AS text))""")
    field_kind = col("field_kind")

    def with_number(operand: Column) -> Column:
        number_exprs = []
        for kind, parse in PARSERS.items():
            value = parse(operand["text"])
            number = (
                unix_micros(value) if kind in TIME_FORMATS else value.cast("bigint")
            )
            number_exprs.append(when(field_kind == kind.value, number))
        return operand.withField("number", coalesce(*number_exprs))

    def with_normalized_text(operand: Column) -> Column:
        number = operand["number"]
        text = when(field_kind == "integer", number.cast("string")).when(
            (field_kind == "keyword") | number.isNotNull(), operand["text"]
        )
        return operand.withField("text", text)

    return transform(transform(text_operands, with_number), with_normalized_text)


_IS_EXTENDED_SQL = """
    is_extended
    OR coalesce(leaf_kind = 'bool' AND path != '', false)
    OR coalesce(leaf_kind IN ('term', 'exists', 'prefix', 'wildcard'), false)
    OR coalesce(arrays_overlap(given.key, array('gt', 'gte', 'lt', 'lte')), false)
"""

_VALIDATION_ERROR_SQL = f"""
    CASE
        WHEN clause IS NULL THEN 'the query is not one strict JSON object'
        WHEN head IS NULL THEN 'a clause must be an object with exactly one key'
        WHEN leaf_kind = 'bool' THEN if({BOOL_LISTS_SQL} IS NULL, 'bool takes lists of clauses', NULL)
        WHEN leaf_kind = 'match_all' THEN if(size(body) = 0, NULL, 'match_all takes no arguments')
        WHEN leaf_kind NOT IN ('terms', 'term', 'range', 'exists', 'prefix', 'wildcard')
            THEN concat('unknown clause: ', leaf_kind)
        WHEN field_name IS NULL THEN concat(leaf_kind, ' must name exactly one field')
        WHEN field_kind IS NULL THEN concat('unmapped field: ', replace(field_name, '{SENTINEL}'))
        WHEN given IS NULL THEN concat('ill-formed ', leaf_kind, ' on ', field_name)
        WHEN leaf_kind = 'range'
            AND exists(given, o -> o.key NOT IN ('from', 'to', 'gt', 'gte', 'lt', 'lte'))
            THEN concat('unknown bound on ', field_name)
        WHEN exists(operands, o -> o.text IS NULL) THEN concat('bad value for ', field_name)
        WHEN leaf_kind IN ('prefix', 'wildcard') AND (
                field_kind != 'keyword'
                OR schema_of_variant(argument.value) != 'STRING'
                OR startswith(string(argument.value), '{SENTINEL}'))
            THEN concat(leaf_kind, ' needs a text field and a string')
    END
"""


def _validate_leaves(leaves_df: DataFrame, extended: bool) -> DataFrame:
    error_sql = _VALIDATION_ERROR_SQL
    if not extended:
        error_sql = f"coalesce({error_sql}, if({_IS_EXTENDED_SQL}, 'needs the extended language', NULL))"
    return leaves_df.selectExpr(
        "rule",
        "clause_kind",
        "leaf_no",
        "path",
        "on_true",
        "on_false",
        "leaf_kind",
        "field_name",
        "field_kind",
        "operands",
        f"{_IS_EXTENDED_SQL} AS is_extended",
        f"{error_sql} AS problem",
    )
