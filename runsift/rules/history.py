"""Rule version history (SCD Type 2) from the change log, and point-in-time classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from runsift.functions.times import HOUR, period_number
from runsift.operators.ordering import with_preceding_aggregates
from runsift.rules.classify import ranked_matcher, apply_winning_rule
from runsift.rules.language import rule_validate
from runsift.schema import CATEGORY_COLUMNS
from runsift.session import checkpoint
from runsift.sources.table import Table

RULE_VERSIONS_SCHEMA = (
    "change_id bigint, rule_id bigint, priority int, large_category string, "
    "medium_category string, rule_query string, valid_from timestamp, valid_to timestamp, "
    "ended_by string"
)


def rule_versions(changes: DataFrame) -> DataFrame:
    """Return one version per valid put, ended by the rule's next put or delete or the next wipe."""
    puts = changes.filter("change_kind = 'put' AND rule_id IS NOT NULL")
    valid_puts = (
        rule_validate(puts.selectExpr("*", "rule_query AS query"))
        .filter("is_valid")
        .withColumnRenamed("query", "rule_query")
        .select(changes.columns)
    )
    effective_changes = checkpoint(
        valid_puts.union(changes.filter("change_kind IN ('delete', 'wipe')"))
    )

    # In descending time order, the next change is the minimum over the preceding rows.
    hour_bucket = -period_number("changed_at", HOUR)
    newest_first = [desc("changed_at"), desc("change_id")]
    change_sql = "struct(changed_at, change_id, change_kind)"
    next_wipe_agg = {
        "next_wipe": ("min", f"if(change_kind = 'wipe', {change_sql}, NULL)")
    }
    changes_with_next = with_preceding_aggregates(
        effective_changes, [], hour_bucket, newest_first, next_wipe_agg
    )
    changes_with_next = with_preceding_aggregates(
        changes_with_next,
        ["rule_id"],
        hour_bucket,
        newest_first,
        {"next_own": ("min", change_sql)},
    )
    return changes_with_next.filter("change_kind = 'put'").selectExpr(
        "change_id",
        "rule_id",
        "priority",
        *CATEGORY_COLUMNS,
        "rule_query",
        "changed_at AS valid_from",
        "least(next_wipe, next_own).changed_at AS valid_to",
        "least(next_wipe, next_own).change_kind AS ended_by",
    )


def write_rule_history(changes: DataFrame, path: str) -> Table:
    """Overwrite the rule history table with the versions derived from the change log."""
    table = Table.ensure(changes.sparkSession, path, RULE_VERSIONS_SCHEMA)
    table.rewrite(lambda _: rule_versions(changes), rebalance=False)
    return table


def classify_as_of(logs: DataFrame, versions: DataFrame) -> DataFrame:
    """Classify logs using the rules as of their ``stored_time``, and flag category mismatches."""
    nonempty_versions = versions.filter("valid_to IS NULL OR valid_to > valid_from")
    matcher = ranked_matcher(nonempty_versions, "change_id", "valid_from", "valid_to")
    is_effective_sql = (
        "rule.valid_from <= stored_time AND coalesce(stored_time < rule.valid_to, true)"
    )
    categories_sql = f"struct({', '.join(CATEGORY_COLUMNS)})"
    matched_logs = matcher.match(logs, only=is_effective_sql).selectExpr(
        "log_id", *CATEGORY_COLUMNS, f"{categories_sql} AS stored", "matches"
    )
    return apply_winning_rule(matched_logs).selectExpr(
        "log_id",
        "rule_id",
        "winner.change_id",
        *CATEGORY_COLUMNS,
        f"{categories_sql} != stored AS differs",
    )
