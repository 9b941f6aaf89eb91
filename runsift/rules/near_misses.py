"""Near-miss analysis for compound rules: count the logs that fail exactly one condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from runsift.rules.clauses import MATCH, NO_MATCH
from runsift.rules.language import parse_valid_leaves
from runsift.rules.matching import RuleMatcher, explode_matches
from runsift.session import checkpoint, checkpoint_and_measure


def rule_near_misses(logs_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count, per leaf of a compound rule, the logs that pass it, fail only it, or match the rule.

    Every leaf is matched as a standalone rule, so the logs are scanned once for all rules.
    """
    leaves_df = checkpoint(_numbered_leaves(rules_df))
    matched_df, log_count = _match_leaves(logs_df, leaves_df)
    grouped_by_leaf = explode_matches(matched_df, "logs").groupBy("rule_id", "leaf")
    leaf_match_counts_df = grouped_by_leaf.agg(expr("sum(logs) AS held"))
    return (
        leaves_df.selectExpr("rule.rule_id", "rule.leaf", "clause_kind", "leaf_no")
        .join(leaf_match_counts_df, ["rule_id", "leaf"], "left")
        .join(
            _count_near_misses(matched_df, leaves_df, log_count),
            ["rule_id", "leaf"],
            "full",
        )
        .fillna(0, ["held", "blocked"])
        .selectExpr(
            "rule_id",
            "clause_kind",
            "leaf_no",
            f"if(clause_kind = 'must', held, {log_count} - held) AS pass_count",
            "blocked AS blocked_count",
            "sum(if(leaf = 0, blocked, 0)) OVER (PARTITION BY rule_id) AS match_count",
        )
        .filter("leaf_no IS NOT NULL")
    )


def _numbered_leaves(rules_df: DataFrame) -> DataFrame:
    """Return the leaves of compound rules as standalone rules, numbered from 1 within each rule.

    ``effect`` is the change in a log's failure count when the leaf matches. ``musts`` is the count
    of the rule's ``must`` leaves, and ``must_sum`` is the sum of their leaf numbers.
    """
    rule_window_sql = "OVER (PARTITION BY rule)"
    leaf_rule_sql = f"""struct(
        rule.rule_id, leaf, if(clause_kind = 'must', -1, 1) AS effect,
        count_if(clause_kind = 'must') {rule_window_sql} AS musts,
        sum(if(clause_kind = 'must', leaf, 0)) {rule_window_sql} AS must_sum)"""
    return (
        parse_valid_leaves(rules_df.select("rule_id", "rule_query"))
        .filter("leaf_count >= 2")
        .withColumn(
            "leaf", expr("bigint(row_number() OVER (PARTITION BY rule ORDER BY path))")
        )
        .withColumns(
            {
                "rule": expr(leaf_rule_sql),
                "on_true": lit(MATCH),
                "on_false": lit(NO_MATCH),
            }
        )
    )


def _match_leaves(logs_df: DataFrame, leaves_df: DataFrame) -> tuple[DataFrame, int]:
    """Return log groups with their matching leaves, sorted by rule, and the total log count.

    The ``logs`` column is the size of each group. Most duration bounds match a large share of all
    logs, so they are evaluated only after grouping the logs by duration and other matching leaves.
    """
    duration_matcher = RuleMatcher(leaves_df.filter("field_name <=> 'run_sec'"))
    other_fields_matcher = RuleMatcher(leaves_df.filter("NOT field_name <=> 'run_sec'"))
    log_groups_df, metrics = checkpoint_and_measure(
        other_fields_matcher.match(logs_df)
        .groupBy(expr("matches AS others"), "run_sec")
        .agg(expr("count(*) AS logs")),
        log_count="coalesce(sum(logs), 0)",
    )
    matched_df = duration_matcher.match(log_groups_df).selectExpr(
        "logs", "sort_array(concat(others, matches)) AS matches"
    )
    return checkpoint(matched_df), metrics["log_count"]


def _count_near_misses(
    matched_df: DataFrame, leaves_df: DataFrame, log_count: int
) -> DataFrame:
    """Count, per rule and leaf, the logs that fail only that leaf. Leaf 0 counts full matches.

    A log that matches none of a rule's leaves fails exactly its ``must`` leaves, and each matching
    leaf removes or adds one failure. The sum of the failing leaf numbers is tracked with the count
    and identifies the leaf when only one fails. All logs start at the no-match baseline, and only
    those matching one of the rule's leaves are adjusted, which avoids a cross join with the rules.
    """
    baseline_df = leaves_df.selectExpr(
        "rule.rule_id", "rule.musts", "rule.must_sum", f"{log_count}L"
    )
    # Aggregate each group's leaves by rule within the row, so only per-leaf totals are shuffled.
    rule_offsets_sql = """filter(sequence(0, size(matches)),
        n -> NOT get(matches, n).rule_id <=> get(matches, n - 1).rule_id)"""
    matches_by_rule_sql = """transform(slice(bounds, 2, size(bounds)),
        (stop, n) -> slice(matches, bounds[n] + 1, stop - bounds[n]))"""
    adjustments_df = (
        matched_df.selectExpr("*", f"{rule_offsets_sql} AS bounds")
        .selectExpr("logs", f"explode_outer({matches_by_rule_sql}) AS own")
        .selectExpr(
            "logs",
            *[f"own[0].{name} AS {name}" for name in ("rule_id", "musts", "must_sum")],
            "aggregate(own, 0L, (total, it) -> total + it.effect) AS gained",
            "aggregate(own, 0L, (total, it) -> total + it.effect * it.leaf) AS gained_sum",
        )
        .selectExpr(
            "rule_id",
            """stack(2,
                musts, must_sum, -logs,
                musts + gained, must_sum + gained_sum, logs) AS (failures, leaf, logs)""",
        )
    )
    return (
        adjustments_df.union(baseline_df.distinct())
        .filter("failures <= 1")
        .groupBy("rule_id", "leaf")
        .agg(expr("sum(logs) AS blocked"))
    )
