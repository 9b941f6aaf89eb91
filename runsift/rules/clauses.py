"""Flatten the ``bool`` clauses of stored queries into one row per leaf clause.

The query structure is encoded as short-circuit jumps. Each row has a ``path``, plus the path to
evaluate next if its clause is true (``on_true``) or false (``on_false``). Jumps only go
forward and terminate at :data:`MATCH` or :data:`NO_MATCH`. For "A or B, but not C"::

    path  clause  on_true   on_false
    0     A       2         1
    1     B       2         no match
    2     C       no match  match
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from runsift.functions.documents import SENTINEL, quote_numbers, with_parsed_object
from runsift.functions.outsized_json import unpack_variant
from runsift.session import checkpoint_and_measure

# Both outcomes sort after every path, since paths consist of digits.
MATCH = "match"
NO_MATCH = "no match"

# The child clause lists of ``clause`` if it is a well-formed bool, otherwise null.
_RAW_BOOL_LISTS_SQL = "try_variant_get(clause, '$.bool', 'map<string, array<variant>>')"
BOOL_LISTS_SQL = f"""
    CASE WHEN size(try_cast(clause AS map<string, variant>)) = 1
          AND forall(map_keys({_RAW_BOOL_LISTS_SQL}), key -> key IN ('must', 'filter', 'should', 'must_not'))
          AND forall(map_values({_RAW_BOOL_LISTS_SQL}), clauses -> clauses IS NOT NULL)
         THEN {_RAW_BOOL_LISTS_SQL} END
"""

# Evaluation order of a bool's children: must/filter, then should, then must_not.
_REQUIRED, _ALTERNATIVE, _EXCLUDED = 0, 1, 2

_LEVELS_PER_PASS = 3


def flatten_clauses(rules: DataFrame, nested: bool) -> DataFrame:
    """Return one row per leaf ``clause`` of each ``rule_query``, with other columns in ``rule``.

    Unless ``nested`` is set, only the top-level bool is expanded. ``clause_kind`` and ``leaf_no``
    give a clause's list and position, and ``is_extended`` flags extended syntax in an ancestor bool.
    Numbers become sentinel-tagged strings, preserving their literal text while staying identifiable.
    """
    passthrough_sql = ", ".join(
        column for column in rules.columns if column != "rule_query"
    )
    quoted_rules = rules.withColumn(
        "rule_query", quote_numbers(col("rule_query"), SENTINEL)
    )
    clauses = with_parsed_object(quoted_rules, "rule_query", "clause").selectExpr(
        f"struct({passthrough_sql}) AS rule",
        "clause",
        "'must' AS clause_kind",
        "1 AS leaf_no",
        "'' AS path",
        f"'{MATCH}' AS on_true",
        f"'{NO_MATCH}' AS on_false",
        "false AS is_extended",
    )
    if not nested:
        return _expand_bool_clauses(clauses)
    while True:
        for _ in range(_LEVELS_PER_PASS):
            clauses = _expand_bool_clauses(clauses).withColumn(
                "clause", expr(unpack_variant("clause"))
            )
        clauses, metrics = checkpoint_and_measure(
            clauses,
            unopened="count_if(is_new AND try_variant_get(clause, '$.bool') IS NOT NULL)",
        )
        if not metrics["unopened"]:
            return clauses


def _expand_bool_clauses(clauses: DataFrame) -> DataFrame:
    """Replace each bool with its children. Leaves and empty or malformed bools pass through."""
    # Sort each stage most selective first, because a rule is looked up by its first leaf.
    children_sql = f"""array_sort(flatten(transform(map_entries(lists), list ->
        transform(list.value, (child, position) -> struct(
            CASE list.key WHEN 'should' THEN {_ALTERNATIVE} WHEN 'must_not' THEN {_EXCLUDED}
                          ELSE {_REQUIRED} END AS stage,
            CASE WHEN to_json(child) LIKE '{{"term%":{{"large_category":%' THEN 2
                 WHEN to_json(child) LIKE '{{"term%' THEN 0
                 WHEN to_json(child) LIKE '{{"prefix%' THEN 1
                 ELSE 3 END AS breadth,
            list.key AS clause_kind,
            position)))))"""
    # ``should`` clauses only affect the result when there are no required clauses, i.e. when they
    # sort first. Otherwise evaluation continues regardless of their outcome.
    should_count_sql = f"""if(get(children, 0).stage = {_ALTERNATIVE},
        size(filter(children, child -> child.stage = {_ALTERNATIVE})), 0)"""
    expanded_sql = f"""transform(children, (child, i) -> struct(
        lists[child.clause_kind][child.position] AS clause,
        child.clause_kind AS clause_kind,
        child.position + 1 AS leaf_no,
        {_jump_target_sql("i")} AS path,
        CASE WHEN child.stage = {_EXCLUDED} THEN on_false
             WHEN i < choices THEN {_jump_target_sql("choices")}
             ELSE {_jump_target_sql("i + 1")} END AS on_true,
        CASE WHEN child.stage = {_REQUIRED} OR i = choices - 1 THEN on_false
             ELSE {_jump_target_sql("i + 1")} END AS on_false,
        true AS is_new))"""
    unchanged_sql = "array(struct(clause, clause_kind, leaf_no, path, on_true, on_false, false AS is_new))"
    is_extended_sql = """lists IS NOT NULL
        AND (path != '' OR arrays_overlap(map_keys(lists), array('filter', 'should')))"""
    return (
        clauses.selectExpr("*", f"{BOOL_LISTS_SQL} AS lists")
        .selectExpr("*", f"{children_sql} AS children")
        .selectExpr("*", f"{should_count_sql} AS choices")
        .selectExpr(
            "rule",
            f"is_extended OR ({is_extended_sql}) AS is_extended",
            f"inline(if(size(children) > 0, {expanded_sql}, {unchanged_sql}))",
        )
    )


def _jump_target_sql(index_sql: str) -> str:
    """Build SQL for a child's path. An index past the last child means the bool is satisfied."""
    return f"if({index_sql} < size(children), concat(path, lpad(string({index_sql}), 10, '0')), on_true)"
