"""Queries that match, load and audit the rules in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runsift.functions.predicates import match_all
from runsift.maintenance.corrections import delete_by_query
from runsift.plans.workspace import build_rule_table
from runsift.rules import (
    audit,
    classify,
    cover,
    history,
    language,
    matching,
    near_misses,
)
from runsift.rules.uploads import validate_uploads, rule_load, get_latest_accepted_rules
from runsift.schema import CATEGORY_COLUMNS
from runsift.session import checkpoint, create_scratch_folder
from runsift.sources.datasets import read_dataset

_RULE_COLUMNS = ("upload_id", "priority", *CATEGORY_COLUMNS, "rule_query")


def rule_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored rule and report the reason for any failure."""
    rules_df = read_dataset(spark, data_dir, "match_rules")
    return language.rule_validate(rules_df.select("rule_id", "rule_query"))


def rule_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored rule queries into a table of typed conditions."""
    return language.rule_normalize(read_dataset(spark, data_dir, "match_rules"))


def percolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logs against the stored rules, returning one row per matching log and rule."""
    logs_df, rules_df = _read_logs_and_rules(spark, data_dir)
    matches_df = matching.percolate(
        logs_df, rules_df.select("rule_id", "priority", "rule_query")
    )
    return matches_df.select("log_id", "rule_id", "priority")


def percolate_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logs against rules in the extended language (wildcards, alternatives and nesting)."""
    logs_df, rules_df = _read_logs_and_rules(spark, data_dir)
    return matching.percolate(
        logs_df, rules_df.select("rule_id", "rule_query"), extended=True
    )


def classify_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log the categories of its top-priority matching rule."""
    return classify.classify_by_priority(*_read_logs_and_rules(spark, data_dir))


def rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of rule versions and their validity periods from the rule change log."""
    changes_df = read_dataset(spark, data_dir, "rule_changes")
    history_table = history.write_rule_history(
        changes_df, f"{create_scratch_folder(spark)}/rule_versions"
    )
    return history_table.scan().drop("rule_query")


def classify_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log using the rule versions in effect when it was stored."""
    versions_df = checkpoint(
        history.rule_versions(read_dataset(spark, data_dir, "rule_changes"))
    )
    return history.classify_as_of(_read_logs(spark, data_dir), versions_df)


def rule_table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the rule table, reload it from the uploads and return its contents."""
    rule_table = build_rule_table(spark, data_dir)
    delete_by_query(rule_table, match_all())
    rule_load(rule_table, read_dataset(spark, data_dir, "rule_uploads"))
    return rule_table.scan().select("rule_id", *_RULE_COLUMNS)


def rule_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into the rule table by ID and return the merged rules."""
    merged_df = rule_load(
        build_rule_table(spark, data_dir), read_dataset(spark, data_dir, "rule_uploads")
    )
    return merged_df.select("rule_id", "outcome", *_RULE_COLUMNS)


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and wins per rule, and flag invalid, dead or shadowed rules."""
    return audit.rule_usage(*_read_logs_and_rules(spark, data_dir))


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rules that match the same logs but assign different categories."""
    return audit.rule_conflicts(*_read_logs_and_rules(spark, data_dir))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run replacing the rules with the uploads and report the resulting category changes."""
    uploaded_rules_df = get_latest_accepted_rules(
        validate_uploads(read_dataset(spark, data_dir, "rule_uploads"))
    )
    return audit.rule_change_impact(
        *_read_logs_and_rules(spark, data_dir), checkpoint(uploaded_rules_df)
    )


def rule_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each winning rule, count the logs that deleting it would reassign or leave unmatched."""
    return audit.rule_removal_impact(*_read_logs_and_rules(spark, data_dir))


def rule_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programs with logs that match no rule, largest coverage gap first."""
    return audit.rule_coverage_gaps(*_read_logs_and_rules(spark, data_dir))


def rule_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each condition of a compound rule, report the logs that fail only that condition."""
    return near_misses.rule_near_misses(*_read_logs_and_rules(spark, data_dir))


def rule_latest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored rule's ten latest matching logs and its total hit count."""
    return audit.rule_latest_hits(*_read_logs_and_rules(spark, data_dir))


def rule_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random logs per winning rule for manual review."""
    return audit.rule_review_sample(*_read_logs_and_rules(spark, data_dir))


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new rules for uncovered programs whose stored categories have a clear majority."""
    return audit.rule_suggestions(*_read_logs_and_rules(spark, data_dir))


def rule_core_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 25 rules that together cover the most logs."""
    return cover.rule_core_cover(*_read_logs_and_rules(spark, data_dir))


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "run_logs")


def _read_logs_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_logs(spark, data_dir), read_dataset(spark, data_dir, "match_rules")
