"""Audit reports for rule authors: usage, conflicts, change impact and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, expr, lit, struct, xxhash64

from runsift.operators.aggregations import bucket_order, most_frequent
from runsift.operators.lookup import join_null_safe
from runsift.operators.ordering import with_global_row_number
from runsift.operators.topk import DEFAULT_SIZE, descending, top_per_group
from runsift.rules.classify import with_precedence_key, classify, ranked_matcher
from runsift.rules.language import parse_leaves, validate_parsed_rules
from runsift.rules.matching import RuleMatcher
from runsift.schema import CATEGORY_COLUMNS
from runsift.session import checkpoint


def build_id_matcher(rules: DataFrame) -> RuleMatcher:
    """Build a matcher for jobs that only need the IDs of the matching rules."""
    return RuleMatcher.of(rules.select("rule_id", "rule_query"))


def rule_usage(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's matches, wins and sole matches, and flag dead and shadowed rules."""
    leaves = checkpoint(parse_leaves(with_precedence_key(rules)))
    usage = (
        RuleMatcher(leaves)
        .match(logs)
        .selectExpr("stored_time", "sort_array(matches).rule_id AS rule_ids")
        .selectExpr("*", "posexplode_outer(rule_ids) AS (place, rule_id)")
        .groupBy("rule_id")
        .agg(
            expr("count(*) AS matched"),
            expr("count_if(place = 0) AS won"),
            expr("count_if(size(rule_ids) = 1) AS alone"),
            expr("max(stored_time) AS last_match"),
        )
    )
    state_sql = """CASE WHEN NOT is_valid THEN 'invalid' WHEN matched IS NULL THEN 'dead'
                    WHEN won = 0 THEN 'shadowed' ELSE 'active' END"""
    return (
        validate_parsed_rules(leaves)
        .join(usage, "rule_id", "left")
        .selectExpr(
            "rule_id",
            f"{state_sql} AS rule_state",
            "coalesce(matched, 0) AS match_count",
            "coalesce(won, 0) AS win_count",
            "coalesce(alone, 0) AS sole_count",
            "last_match",
        )
    )


def rule_conflicts(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Find pairs of rules that match the same logs but assign different categories.

    Logs are pre-aggregated by set of matching rules, so pairs are generated per set, not per log.
    """
    categories_differ_sql = " OR ".join(
        f"NOT rival.{name} <=> behind.{name}" for name in CATEGORY_COLUMNS
    )
    # The appended null is a sentinel whose group holds the total match count of the `behind` rule.
    conflicting_rules_sql = f"array_append(filter(slice(matches, 1, place), rival -> {categories_differ_sql}), NULL)"
    return (
        ranked_matcher(rules)
        .match(logs)
        .groupBy(expr("sort_array(matches) AS matches"))
        .count()
        .selectExpr("*", "posexplode_outer(matches) AS (place, behind)")
        .selectExpr("behind", f"explode({conflicting_rules_sql}) AS ahead", "count")
        .groupBy("ahead", "behind")
        .agg(expr("sum(count) AS shared_count"))
        .withColumn(
            "behind_count", F.max("shared_count").over(Window.partitionBy("behind"))
        )
        .filter("ahead IS NOT NULL")
        .selectExpr(
            "ahead.rule_id AS ahead_rule_id",
            "behind.rule_id AS behind_rule_id",
            "shared_count",
            "shared_count / behind_count AS behind_share",
            "ahead.priority <=> behind.priority AS same_priority",
        )
    )


def rule_change_impact(
    logs: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Compute the log count and run time that a rule reload would move between categories.

    Both rule sets share one matcher, so the logs are scanned and matched only once.
    """
    combined_rules = with_precedence_key(old_rules, "false AS is_new").union(
        with_precedence_key(new_rules, "true AS is_new")
    )
    transition_columns = [
        expr(
            f"if({version} IS NULL, {level}_category, {version}.{level}_category) AS {version}_{level}"
        )
        for version in ("old", "new")
        for level in ("large", "medium")
    ]
    return (
        RuleMatcher.of(combined_rules)
        .match(logs)
        .groupBy("matches", *CATEGORY_COLUMNS)
        .agg(expr("count(*) AS logs"), expr("sum(run_sec) AS seconds"))
        .selectExpr(
            "*",
            "array_min(filter(matches, rule -> NOT rule.is_new)) AS old",
            "array_min(filter(matches, rule -> rule.is_new)) AS new",
        )
        .groupBy(*transition_columns)
        .agg(
            expr("sum(logs) AS log_count"),
            expr("coalesce(sum(seconds), 0) AS run_sec_sum"),
            expr("sum(if(old IS NOT NULL AND new IS NULL, logs, 0)) AS lost_count"),
            expr("sum(if(old IS NULL AND new IS NOT NULL, logs, 0)) AS gained_count"),
        )
    )


def rule_removal_impact(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """For each winning rule, report how deleting only that rule would affect its logs.

    Its logs would fall back to the next matching rule or, if there is none (``orphaned_count``), to
    their stored categories. Deleting a rule whose ``changed_count`` is 0 changes no categories.
    """
    categories_unchanged_sql = " AND ".join(
        f"winner.{name} <=> if(heir IS NULL, {name}, heir.{name})"
        for name in CATEGORY_COLUMNS
    )
    return (
        ranked_matcher(rules)
        .match(logs)
        .groupBy(expr("slice(sort_array(matches), 1, 2) AS best"), *CATEGORY_COLUMNS)
        .count()
        .selectExpr("*", "get(best, 0) AS winner", "get(best, 1) AS heir")
        .groupBy("winner.rule_id")
        .agg(
            expr("sum(if(winner IS NULL, 0, count)) AS win_count"),
            expr(f"sum(if({categories_unchanged_sql}, 0, count)) AS changed_count"),
            expr("sum(if(heir IS NULL, count, 0)) AS orphaned_count"),
        )
        .filter("win_count > 0")
    )


def rule_coverage_gaps(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Rank the programs that have unmatched logs by descending unmatched count."""
    gaps = (
        _flag_unmatched(logs, rules)
        .groupBy("run_file", expr("if(is_unmatched, run_title, NULL) AS title"))
        .agg(
            expr("count(*) AS logs"),
            expr("count_if(is_unmatched) AS unmatched"),
            expr("sum(if(is_unmatched, run_sec, NULL)) AS seconds"),
        )
        .groupBy("run_file")
        .agg(
            expr("sum(logs) AS log_count"),
            expr("sum(unmatched) AS unmatched_count"),
            expr("coalesce(sum(seconds), 0) AS unmatched_sec"),
            most_frequent("title", "unmatched").alias("top_title"),
        )
        .filter("unmatched_count > 0")
    )
    return with_global_row_number(
        gaps, bucket_order("run_file", "unmatched_count"), "gap_rank"
    ).select(
        "run_file",
        "gap_rank",
        "log_count",
        "unmatched_count",
        "unmatched_sec",
        "top_title",
    )


def rule_suggestions(
    logs: DataFrame,
    rules: DataFrame,
    min_support: int = 3,
    min_confidence_pct: int = 80,
) -> DataFrame:
    """Suggest rules for programs whose unmatched logs mostly share the same stored categories."""
    labelled_logs = logs.dropna(subset=["run_file", *CATEGORY_COLUMNS])
    rule_query_sql = "to_json(struct(struct(array(run_file) AS run_file) AS terms))"
    return (
        _flag_unmatched(labelled_logs, rules)
        .groupBy("run_file", *CATEGORY_COLUMNS)
        .agg(expr("count_if(is_unmatched) AS support_count"))
        .groupBy("run_file")
        .agg(
            F.max(struct("support_count", *CATEGORY_COLUMNS)).alias("best"),
            expr("sum(support_count) AS labelled_count"),
        )
        .select("run_file", "best.*", "labelled_count")
        .filter(f"support_count >= {max(min_support, 1)}")
        .filter(f"support_count * 100 >= labelled_count * {min_confidence_pct}")
        .selectExpr(
            "run_file",
            *CATEGORY_COLUMNS,
            "support_count",
            "labelled_count",
            "support_count / labelled_count AS confidence",
            f"{rule_query_sql} AS rule_query",
        )
    )


def rule_latest_hits(
    logs: DataFrame, rules: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the latest ``size`` matching logs and the exact hit count for each rule."""
    log_columns = ("log_id", "run_file", "_datetime", "run_sec")
    matched_logs = checkpoint(
        build_id_matcher(rules)
        .match(logs)
        .selectExpr(*log_columns, "matches.rule_id AS ids")
    )
    hits = matched_logs.selectExpr(*log_columns, "explode(ids) AS rule_id")
    hit_counts = hits.groupBy("rule_id").agg(expr("count(*) AS total_hits"))
    return (
        top_per_group(hits, ["rule_id"], descending("_datetime"), size, "hit_rank")
        .join(hit_counts, "rule_id")
        .select("rule_id", "hit_rank", "total_hits", *log_columns)
    )


def rule_review_sample(
    logs: DataFrame, rules: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample logs uniformly, stratified by winning rule. Unmatched logs form their own stratum.

    Taking the lowest seeded hashes keeps the sample deterministic across row orders and retries.
    """
    classified_logs = checkpoint(
        classify(logs, ranked_matcher(rules)).select("rule_id", "log_id", "run_file")
    )
    group_sizes = classified_logs.groupBy("rule_id").agg(expr("count(*) AS group_size"))
    hashed_logs = classified_logs.withColumn("lot", xxhash64(lit(seed), "log_id"))
    sampled_logs = top_per_group(
        hashed_logs, ["rule_id"], [asc("lot"), asc("log_id")], sample_size, "sample_no"
    )
    return join_null_safe(sampled_logs, group_sizes, ["rule_id"]).selectExpr(
        "rule_id",
        "sample_no",
        "log_id",
        "run_file",
        "group_size",
        f"group_size / least(group_size, {sample_size}) AS sample_weight",
    )


def _flag_unmatched(logs: DataFrame, rules: DataFrame) -> DataFrame:
    matched_logs = build_id_matcher(rules).match(logs)
    return matched_logs.selectExpr(*logs.columns, "size(matches) = 0 AS is_unmatched")
