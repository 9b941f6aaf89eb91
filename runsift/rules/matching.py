"""Match logs against a table of rules using equi-joins.

Evaluating every rule on every log would cost O(logs * rules). Instead, each log looks up the rules
indexed under its cells (see :mod:`runsift.rules.cells`) and only those are evaluated. Rules are
represented as data, so the query plan does not grow with the rule count, and the logs are not
shuffled as long as the rules are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runsift.operators.lookup import LookupTable
from runsift.rules.cells import Grid, build_cell_index
from runsift.rules.clauses import MATCH
from runsift.rules.language import parse_leaves
from runsift.rules.steps import STEP_PREDICATE_SQL, field_arrays_sql
from runsift.schema import LOG_SCHEMA, Schema

_CELL_COLUMNS = ("sure", "unsure", "lists")

# Whole-stage codegen compiles a chain of joins into one method, and the JVM does not JIT-compile
# long methods. Each batch of joins therefore gets its keys from a generator, starting a new method.
_JOINS_PER_METHOD = 6

# A basic rule requires every step to pass, and joins to a log through at most one cell.
_MATCH_ALL_STEPS_SQL = f"""
    filter(_unsure, candidate ->
        forall(candidate.steps, step -> coalesce({STEP_PREDICATE_SQL}, false) != step.fatal)).rule
"""

# An extended rule is evaluated by following its jump targets. Its OR branches can join through
# several cells, so the matches are deduplicated.
_MATCH_BY_JUMPS_SQL = f"""
    array_distinct(filter(_unsure, candidate -> aggregate(candidate.steps, '', (next, step) ->
        CASE WHEN step.path < next THEN next
             WHEN {STEP_PREDICATE_SQL} THEN step.on_true
             ELSE step.on_false END
    ) = '{MATCH}').rule)
"""


class RuleMatcher:
    """A rule set indexed for matching. Build it once and apply it to any number of batches."""

    def __init__(
        self, leaves_df: DataFrame, schema: Schema = LOG_SCHEMA, extended: bool = False
    ):
        """Index the output of :func:`parse_leaves`. Invalid rules match nothing."""
        cell_index = LookupTable.of(
            build_cell_index(leaves_df, schema),
            grids="sort_array(collect_set(grid))",
            fields="coalesce(bit_or(fields), 0)",
        )
        # Keep one join even for an empty rule set, so that the matches column has the right type.
        grid_numbers = cell_index.metrics["grids"] or [Grid.fallback(schema).number]
        # If the full index is too large to broadcast, only the joins to its large grids shuffle.
        self._grids = [
            (Grid.numbered(n, schema), cell_index.narrowed(f"grid = {n}"))
            for n in grid_numbers
        ]
        self._tested_values = field_arrays_sql(schema, cell_index.metrics["fields"])
        self._confirmed = _MATCH_BY_JUMPS_SQL if extended else _MATCH_ALL_STEPS_SQL

    @classmethod
    def of(
        cls, rules_df: DataFrame, schema: Schema = LOG_SCHEMA, extended: bool = False
    ) -> RuleMatcher:
        """Build a matcher from rules. Columns other than ``rule_query`` must form a unique key."""
        return cls(parse_leaves(rules_df, schema, extended), schema, extended)

    def match(self, logs_df: DataFrame, only: str | None = None) -> DataFrame:
        """Add ``matches``, an array with one struct of rule columns per rule that the log matches.

        Fields that no rule references are not read. ``only`` is a SQL predicate on the log and a
        ``rule``; candidates that fail it are dropped before any of their clauses is evaluated.
        """
        candidates_df = logs_df.selectExpr(
            "*", *[f"array() AS _{name}" for name in _CELL_COLUMNS]
        )
        for grids in batched(self._grids, _JOINS_PER_METHOD):
            candidates_df = _join_cell_index(candidates_df, logs_df.columns, grids)
        if only:
            is_eligible_sql = f"exists(array(candidate.rule), rule -> {only})"
            candidates_df = candidates_df.withColumns(
                {
                    "_sure": expr(f"filter(_sure, rule -> {only})"),
                    "_unsure": expr(f"filter(_unsure, candidate -> {is_eligible_sql})"),
                }
            )
        matches_sql = (
            f"if(size(_unsure) = 0, _sure, concat(_sure, {self._confirmed})) AS matches"
        )
        return candidates_df.selectExpr("*", *self._tested_values).selectExpr(
            *logs_df.columns, matches_sql
        )


def percolate(
    logs_df: DataFrame,
    rules_df: DataFrame,
    schema: Schema = LOG_SCHEMA,
    extended: bool = False,
) -> DataFrame:
    """Run a reverse search, returning ``log_id`` and the rule's columns for each matching pair."""
    return explode_matches(
        RuleMatcher.of(rules_df, schema, extended).match(logs_df), "log_id"
    )


def explode_matches(matched_df: DataFrame, *log_columns: str) -> DataFrame:
    """Return one row per element of ``matches``, with the given log columns."""
    # With a non-outer generator, the optimizer would infer a filter that matches every log again.
    return matched_df.selectExpr(*log_columns, "inline_outer(matches)").filter(
        "rule_id IS NOT NULL"
    )


def _join_cell_index(
    logs_df: DataFrame, columns: list[str], grids: Sequence[tuple[Grid, LookupTable]]
) -> DataFrame:
    """Left-join each grid's cells and append them to ``_sure``, ``_unsure`` and ``_lists``."""
    key_exprs = [f"{grid.key_of_log} AS _key{grid.number}" for grid, _ in grids]
    joined_df = logs_df.selectExpr(
        "*", f"inline(array(struct({', '.join(key_exprs)})))"
    )
    for grid, cell_index in grids:
        join_key = f"_key{grid.number}"
        cell_exprs = [f"{name} AS _{name}{grid.number}" for name in _CELL_COLUMNS]
        joined_df = cell_index.select(
            f"{grid.key_column} AS {join_key}", *cell_exprs
        ).join(joined_df, join_key, "left")

    def concat_arrays_sql(name: str) -> str:
        arrays_sql = ", ".join(
            f"coalesce(_{name}{grid.number}, array())" for grid, _ in grids
        )
        return f"concat(_{name}, {arrays_sql}) AS _{name}"

    return joined_df.selectExpr(*columns, *map(concat_arrays_sql, _CELL_COLUMNS))
