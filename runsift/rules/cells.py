"""Build an inverted index of rules, keyed by the *cells* that a matching log must fall into.

A cell is a bucket of one field's values that serves as a join key:

* a value list has one cell per value;
* a text range, prefix or pattern uses a prefix common to all its matches;
* an integer range uses the power-of-two buckets that it spans;
* a time range uses the time buckets that it spans: hours wide, or months wide for a long range.

For example, "run_file is /a or /b, and run_sec is at least 60" is indexed under the two files, with
the duration as a residual predicate. "run_sec is at least 60" alone is indexed under 32, 64, 128
and so on.

Value lists are never duplicated with a rule. A value's cell only records which lists contain
it, so the index stays linear in the size of the rules.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runsift.rules.clauses import MATCH, NO_MATCH
from runsift.rules.steps import (
    WILDCARD_LITERALS_SQL,
    StepKind,
    comparable_field_sql,
    with_steps,
)
from runsift.schema import Field, FieldKind, Schema

# Cell widths. The width of a text cell is its prefix length.
_EXACT, _NARROW, _WIDE = 0, 1, 2
_PREFIX_WIDTHS = "array(1, 3, 6, 12, 24, 48)"
_WIDTHS_PER_FIELD = 64

# Narrow time cells span about five hours and wrap around. Wide cells span about seven months and
# cover 1970 to 2112; timestamps outside that range are clamped to the first or last cell.
_NARROW_TIME_BITS, _WIDE_TIME_BITS = 34, 44
_TIME_CELLS = 256

# Integers are bucketed by signed bit length. Nulls get a cell of their own.
_NO_INTEGER, _LAST_MAGNITUDE = -33, 32
_ALL_MAGNITUDES = f"sequence({_NO_INTEGER}, {_LAST_MAGNITUDE})"


class Grid(NamedTuple):
    """All cells of one width for one field. Each log maps to exactly one cell per grid."""

    field_no: int
    width: int
    field: Field

    @classmethod
    def numbered(cls, grid_no: int, schema: Schema) -> Grid:
        field_no, width = divmod(grid_no, _WIDTHS_PER_FIELD)
        return cls(field_no, width, schema.fields[field_no])

    @classmethod
    def fallback(cls, schema: Schema) -> Grid:
        """Return the fallback grid, where rules that could match any log are in every cell."""
        field = schema.get("run_sec")
        return cls(schema.fields.index(field), _NARROW, field)

    @property
    def number(self) -> int:
        return self.field_no * _WIDTHS_PER_FIELD + self.width

    @property
    def key_column(self) -> str:
        """The join key column for this grid. Integer keys are cheaper to look up than strings."""
        is_text = self.width == _EXACT or self.field.kind is FieldKind.KEYWORD
        return "text_key" if is_text else "number_key"

    @property
    def key_of_log(self) -> str:
        """The SQL expression for a log's join key in this grid."""
        value_sql = comparable_field_sql(self.field)
        if self.width == _EXACT:
            return _text_key_sql(self.number, f"string({value_sql})")
        if self.field.kind is FieldKind.KEYWORD:
            return _text_key_sql(self.number, f"left({value_sql}, {self.width})")
        if self.field.kind is FieldKind.INTEGER:
            return _numeric_key_sql(
                self.number, f"coalesce({_magnitude_sql(value_sql)}, {_NO_INTEGER})"
            )
        if self.width == _NARROW:
            return _numeric_key_sql(
                self.number,
                f"pmod({_narrow_time_bucket_sql(value_sql)}, {_TIME_CELLS})",
            )
        return _numeric_key_sql(self.number, _wide_time_bucket_sql(value_sql))


def build_cell_index(leaves: DataFrame, schema: Schema) -> DataFrame:
    """Build the index of valid rules, with one row per cell.

    ``sure`` holds the rules that match every log in the cell, ``unsure`` those with residual steps,
    and ``lists`` the value lists containing its value. ``fields`` is a bitmask of the fields used.
    """
    # Each entry indexes either the rule itself or, when ``list`` is set, one of its list values.
    entries_sql = """inline(concat(
        transform(anchors, cell -> struct(cell, string(NULL) AS list)),
        flatten(transform(
            filter(leaves, leaf -> array_contains(steps.list, leaf.step.list)),
            leaf -> transform(leaf.inside, cell -> struct(cell, leaf.step.list AS list))))))"""
    definite_match_sql = "if(list IS NULL AND size(steps) = 0, rule, NULL)"
    candidate_match_sql = (
        "if(list IS NULL AND size(steps) > 0, struct(rule, steps), NULL)"
    )
    return (
        _with_index_cells(_group_valid_rules(leaves, schema), schema)
        .selectExpr("rule", "steps", "fields", entries_sql)
        .groupBy("cell")
        .agg(
            expr(f"collect_list({definite_match_sql}) AS sure"),
            expr(f"collect_list({candidate_match_sql}) AS unsure"),
            expr("collect_set(list) AS lists"),
            expr("bit_or(fields) AS fields"),
        )
        .selectExpr(
            "cell.grid",
            f"if(cell.place IS NULL, {_text_key_sql('cell.grid', 'cell.text')}, NULL) AS text_key",
            f"{_numeric_key_sql('cell.grid', 'cell.place')} AS number_key",
            "sure",
            "unsure",
            "lists",
            "fields",
        )
    )


def _group_valid_rules(leaves: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per valid rule, with its ``leaves`` (steps and cells) in evaluation order."""
    # The prefix shared by all strings that satisfy the leaf.
    common_prefix_sql = f"""
        CASE kind WHEN {StepKind.PREFIX} THEN text
                  WHEN {StepKind.PATTERN} THEN {WILDCARD_LITERALS_SQL}[0]
                  ELSE left(start, array_max(
                      filter({_PREFIX_WIDTHS}, width -> left(start, width) = left(stop, width))))
        END"""
    leaf_sql = f"struct(step, {_matching_cells_sql()} AS inside, {_non_matching_cells_sql()} AS outside)"
    return (
        with_steps(leaves, schema)
        .selectExpr("*", f"{common_prefix_sql} AS lead")
        .selectExpr(
            "*", f"array_max(filter({_PREFIX_WIDTHS}, w -> w <= length(lead))) AS width"
        )
        .selectExpr("rule", "is_extended", "problem", "field_no", f"{leaf_sql} AS leaf")
        .groupBy("rule")
        .agg(
            expr("sort_array(collect_list(leaf)) AS leaves"),
            expr("bit_or(shiftleft(1L, field_no)) AS fields"),
            expr("bool_or(is_extended) AS is_extended"),
            expr("count(problem) AS problems"),
        )
        .filter("problems = 0")
        .selectExpr("struct(rule.*, is_extended) AS rule", "fields", "leaves")
    )


def _with_index_cells(rules: DataFrame, schema: Schema) -> DataFrame:
    """Add each rule's index cells and the residual ``steps`` to evaluate after the join."""
    # Trace the jumps for a log outside all cells collected so far. If the trace ends in no match,
    # those cells cover every matching log. A ``fatal`` leaf must be false for the rule to match.
    initial_state_sql = """CAST(struct('', array()) AS
        struct<next: string, cells: array<struct<grid: int, text: string, place: int>>>)"""
    trace_sql = f"""aggregate(leaves, {initial_state_sql}, (run, leaf) -> CASE
        WHEN leaf.step.path < run.next THEN run
        WHEN leaf.step.kind = {StepKind.ALWAYS} OR (leaf.step.fatal AND leaf.outside IS NOT NULL)
            THEN struct(leaf.step.on_true AS next, concat(run.cells, leaf.outside) AS cells)
        WHEN leaf.step.fatal THEN struct(leaf.step.on_false AS next, run.cells AS cells)
        ELSE struct(leaf.step.on_false AS next, concat(run.cells, leaf.inside) AS cells)
    END)"""
    fallback_cells_sql = _numeric_cells_sql(
        _NARROW, _ALL_MAGNITUDES, field_no=Grid.fallback(schema).field_no
    )
    index_cells_sql = f"if(run.next = '{MATCH}' OR run.cells IS NULL, {fallback_cells_sql}, run.cells)"
    # A rule starting with a required list is indexed by its values, so the join covers that step.
    residual_steps_sql = f"""if(
        opening.kind = {StepKind.LISTED} AND opening.on_false = '{NO_MATCH}' AND NOT opening.fatal,
        filter(leaves.step, step -> step.path >= opening.on_true),
        leaves.step)"""
    return rules.selectExpr(
        "*", f"{trace_sql} AS run", "leaves[0].step AS opening"
    ).selectExpr("*", f"{index_cells_sql} AS anchors", f"{residual_steps_sql} AS steps")


def _matching_cells_sql() -> str:
    """Build SQL for the cells covering all values that satisfy a leaf; null if any string could."""
    values_sql = (
        "array_distinct(transform(operands, o -> nvl(string(o.number), o.text)))"
    )
    magnitudes_sql = f"sequence({_magnitude_sql('low')}, {_magnitude_sql('high')})"
    first_bucket_sql = _narrow_time_bucket_sql("low")
    last_bucket_sql = _narrow_time_bucket_sql("high")
    narrow_buckets_sql = f"transform(sequence({first_bucket_sql}, {last_bucket_sql}), n -> pmod(n, {_TIME_CELLS}))"
    wide_buckets_sql = (
        f"sequence({_wide_time_bucket_sql('low')}, {_wide_time_bucket_sql('high')})"
    )
    return f"""CASE
        WHEN kind = {StepKind.LISTED} THEN transform({values_sql}, value -> {_text_cell_sql(_EXACT, "value")})
        WHEN field_kind = 'keyword'
            THEN if(width IS NULL, NULL, array({_text_cell_sql("width", "left(lead, width)")}))
        WHEN kind = {StepKind.ALWAYS} OR low > high THEN array()
        WHEN field_kind = 'integer' THEN {_numeric_cells_sql(_NARROW, magnitudes_sql)}
        WHEN {last_bucket_sql} - {first_bucket_sql} < {_TIME_CELLS} THEN {_numeric_cells_sql(_NARROW, narrow_buckets_sql)}
        ELSE {_numeric_cells_sql(_WIDE, wide_buckets_sql)}
    END"""


def _non_matching_cells_sql() -> str:
    """Build SQL for the cells covering all values that fail a leaf; null if there are too many."""
    magnitudes_sql = f"""filter({_ALL_MAGNITUDES},
        m -> m <= {_magnitude_sql("low - 1")} OR m >= {_magnitude_sql("high + 1")})"""
    return f"""CASE
        WHEN kind = {StepKind.ALWAYS} THEN array()
        WHEN kind = {StepKind.LISTED} THEN NULL
        WHEN size(operands) = 0 THEN array({_text_cell_sql(_EXACT, "NULL")})
        WHEN field_kind = 'integer' THEN {_numeric_cells_sql(_NARROW, magnitudes_sql)}
    END"""


def _text_cell_sql(width: int | str, text_sql: str) -> str:
    grid_sql = f"field_no * {_WIDTHS_PER_FIELD} + {width}"
    return f"struct({grid_sql} AS grid, string({text_sql}) AS text, int(NULL) AS place)"


def _numeric_cells_sql(
    width: int, buckets_sql: str, field_no: int | str = "field_no"
) -> str:
    grid_sql = f"{field_no} * {_WIDTHS_PER_FIELD} + {width}"
    cell_sql = f"struct({grid_sql} AS grid, string(NULL) AS text, int(place) AS place)"
    return f"transform({buckets_sql}, place -> {cell_sql})"


def _text_key_sql(grid_no: int | str, text_sql: str) -> str:
    """Build SQL for a text join key. A null value is keyed by the grid number alone."""
    return f"concat_ws(' ', string({grid_no}), {text_sql})"


def _numeric_key_sql(grid_no: int | str, bucket_sql: str) -> str:
    return f"int({grid_no} * {4 * _TIME_CELLS} + {bucket_sql})"


def _magnitude_sql(value_sql: str) -> str:
    return f"int(signum({value_sql}) * least(log2(1 + abs(double({value_sql}))), {_LAST_MAGNITUDE}))"


def _narrow_time_bucket_sql(micros_sql: str) -> str:
    return f"shiftright({micros_sql}, {_NARROW_TIME_BITS})"


def _wide_time_bucket_sql(micros_sql: str) -> str:
    return f"greatest(least(shiftright({micros_sql}, {_WIDE_TIME_BITS}), {_TIME_CELLS}), 0)"
