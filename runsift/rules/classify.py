"""Assign each log the categories of its highest-precedence matching rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, expr

from runsift.rules.matching import RuleMatcher
from runsift.schema import CATEGORY_COLUMNS, LOG_SCHEMA, Schema

# Greater than any 32-bit priority, so rules with a null priority sort last.
_NULL_PRIORITY_RANK = 2**32


def with_precedence_key(
    rules: DataFrame, *carried: str, lowest_wins: bool = True
) -> DataFrame:
    """Prepend a sort key so that matches sort by priority (nulls last), then by ``rule_id``."""
    precedence_sql = f"coalesce({1 if lowest_wins else -1} * bigint(priority), {_NULL_PRIORITY_RANK}) AS precedence"
    return rules.selectExpr(
        precedence_sql, "rule_id", "priority", *CATEGORY_COLUMNS, *carried, "rule_query"
    )


def ranked_matcher(
    rules: DataFrame, *carried: str, schema: Schema = LOG_SCHEMA, extended: bool = False
) -> RuleMatcher:
    """Build a classification matcher in which the lowest priority value takes precedence."""
    return RuleMatcher.of(with_precedence_key(rules, *carried), schema, extended)


def apply_winning_rule(matched_logs: DataFrame) -> DataFrame:
    """Add the top-ranked rule in ``matches`` as ``winner`` and apply both of its categories.

    The rule's categories overwrite the log's even when null. Unmatched logs keep their own.
    """
    categories = {
        name: expr(f"if(winner IS NULL, {name}, winner.{name})")
        for name in CATEGORY_COLUMNS
    }
    return matched_logs.withColumn("winner", array_min("matches")).withColumns(
        {**categories, "rule_id": expr("winner.rule_id")}
    )


def classify(logs: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Return the logs with the categories and ``rule_id`` of their winning rule."""
    return apply_winning_rule(matcher.match(logs)).drop("matches", "winner")


def classify_by_priority(
    logs: DataFrame,
    rules: DataFrame,
    lowest_wins: bool = True,
    schema: Schema = LOG_SCHEMA,
    extended: bool = False,
) -> DataFrame:
    """Return one row per log with its winning rule, resulting categories and match count."""
    matcher = RuleMatcher.of(
        with_precedence_key(rules, lowest_wins=lowest_wins), schema, extended
    )
    return apply_winning_rule(matcher.match(logs)).selectExpr(
        "log_id",
        "rule_id",
        "winner.priority",
        *CATEGORY_COLUMNS,
        "size(matches) AS match_count",
    )
