"""Correct stored rows: delete, upsert, reclassify and deduplicate."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, unix_date, when

from runsift.functions.documents import decode_documents, reject_reason
from runsift.functions.predicates import must_not_filter
from runsift.operators.lookup import LookupTable
from runsift.rules.classify import classify, ranked_matcher
from runsift.schema import CATEGORY_COLUMNS, LOG_SCHEMA, Schema
from runsift.session import checkpoint
from runsift.sources.datasets import SCHEMAS
from runsift.sources.log_table import with_stored_date
from runsift.sources.table import Table

logger = logging.getLogger(__name__)

# The natural key of a run.
RUN_KEY = ("run_title", "run_file", "_datetime", "at_timestamp", "run_sec")

DEDUPLICATED_LOG_SCHEMA = f"{SCHEMAS['run_logs']}, copy_count bigint, stored_date date"


class DeleteResult(NamedTuple):
    """Deleted row counts: the total, and ``rows_deleted`` for each affected day."""

    total: int
    by_day: DataFrame


def delete_by_query(table: Table, condition: Column) -> DeleteResult:
    """Delete matching rows from a log or rule table, rewriting only the affected day partitions."""
    day = (
        col(table.day_column)
        if table.day_column
        else lit(None).cast("date").alias("day")
    )
    by_day = checkpoint(
        table.scan()
        .filter(condition)
        .groupBy(day)
        .agg(expr("count(*) AS rows_deleted"))
    )
    # Safe to collect: one row per day.
    counts = dict(by_day.select(unix_date(by_day.columns[0]), "rows_deleted").collect())
    if counts:
        table.rewrite(
            lambda df: df.filter(must_not_filter(condition)), counts, rebalance=False
        )
    total = sum(counts.values())
    logger.info("deleted %d rows from %s", total, table.path)
    return DeleteResult(total, by_day)


def get_quarantine_table(log_table: Table) -> Table:
    """Return the table of rejected log writes and their rejection reasons."""
    return log_table.companion(
        "rejected_writes", f"{SCHEMAS['log_writes']}, reason string"
    )


def upsert_logs(table: Table, writes: DataFrame, schema: Schema = LOG_SCHEMA) -> None:
    """Insert, replace or delete whole logs by id.

    The valid write with the highest ``write_id`` is applied. This also holds across calls: a write
    older than the stored row, or than the log's deletion, is ignored.
    """
    reason = (
        when(isnull("log_id"), "no log_id")
        .when(col("write_kind") == "delete", None)
        .when(col("write_kind") == "index", reject_reason())
        .otherwise("unknown write_kind")
    )
    checked_writes = checkpoint(
        decode_documents(writes.distinct(), "log_doc", schema)
        .withColumn("reason", reason)
        .selectExpr(*writes.columns, *schema.columns, "reason")
    )
    get_quarantine_table(table).append_missing(
        checked_writes.filter("reason IS NOT NULL"), ["write_id"]
    )

    write_fields = ", ".join(
        ["write_id", "write_kind", "log_doc AS _source", *schema.columns]
    )
    valid_writes = checked_writes.filter("reason IS NULL")
    tombstones = table.companion("deletions", "log_id bigint, write_id bigint")
    tombstones.append_missing(
        valid_writes.filter("write_kind = 'delete'"), ["write_id"]
    )

    # Applied writes have a null write_kind, so only an equal or higher write_id supersedes them.
    applied_writes = (
        table.scan().select("log_id", "write_id").dropna().union(tombstones.scan())
    )
    latest_writes = checkpoint(
        valid_writes.unionByName(applied_writes, allowMissingColumns=True)
        .groupBy("log_id")
        .agg(expr(f"max(struct({write_fields})) AS last"))
        .select("log_id", "last.*")
        .filter("write_kind IS NOT NULL")
    )
    upserts = with_stored_date(latest_writes.filter("write_kind = 'index'"))
    log_ids = LookupTable.of(latest_writes.select("log_id"))

    def apply_writes(stored: DataFrame) -> DataFrame:
        by_day = upserts.hint("rebalance", "stored_date")
        return log_ids.join(stored, "log_id", "anti").unionByName(
            by_day, allowMissingColumns=True
        )

    # A broadcast join keeps the stored rows partitioned by day, so they need no rebalancing.
    affected_days = table.stored_days_in(log_ids.join(table.scan(), "log_id", "semi"))
    table.rewrite(apply_writes, affected_days, rebalance=not log_ids.fits_broadcast)


def reclassify_logs(
    table: Table, rules: DataFrame, schema: Schema = LOG_SCHEMA, extended: bool = False
) -> DataFrame:
    """Reclassify stored logs with ``rules``, and return the category changes as stored.

    Only day partitions with a change are rewritten, and the logs are not shuffled.
    """
    matcher = ranked_matcher(rules, schema=schema, extended=extended)
    categories = f"struct({', '.join(CATEGORY_COLUMNS)})"

    def reclassify(stored: DataFrame) -> DataFrame:
        classified = classify(
            stored.selectExpr("*", f"{categories} AS _before"), matcher
        )
        replaced_expr = f"if(_before = {categories}, NULL, _before)"
        return classified.withColumn("replaced_categories", expr(replaced_expr))

    by_day = reclassify(table.scan()).groupBy(unix_date("stored_date"))
    change_counts = by_day.agg(F.count("replaced_categories"))
    affected_days = {day for day, count in change_counts.collect() if count}
    rewritten = (
        table.rewrite(reclassify, affected_days, rebalance=False)
        if affected_days
        else []
    )
    return (
        table.read(rewritten)
        .filter("replaced_categories IS NOT NULL")
        .selectExpr(
            "log_id",
            "rule_id",
            "replaced_categories.large_category AS old_large",
            "replaced_categories.medium_category AS old_medium",
            "large_category AS new_large",
            "medium_category AS new_medium",
        )
    )


def deduplicate_runs(logs: DataFrame) -> DataFrame:
    """Return the earliest stored row for each run, with its ``copy_count``.

    Rows with a null ``at_timestamp`` are all kept, since they may belong to distinct runs.
    """
    key_columns = [*RUN_KEY, "client_ip"]
    first = f"min(struct(stored_time IS NULL, stored_time, log_id, {', '.join(CATEGORY_COLUMNS)}))"
    return (
        logs.groupBy(*key_columns, expr("if(at_timestamp IS NULL, log_id, NULL)"))
        .agg(expr(f"{first} AS first"), expr("count(*) AS copy_count"))
        .selectExpr(*key_columns, "first.*", "copy_count")
        .selectExpr("log_id", *LOG_SCHEMA.columns, "client_ip", "copy_count")
    )


def write_deduplicated_logs(logs: DataFrame, path: str) -> Table:
    """Deduplicate the logs and write them as a day-partitioned table."""
    table = Table.ensure(
        logs.sparkSession, path, DEDUPLICATED_LOG_SCHEMA, "stored_date"
    )
    table.rewrite(lambda _: with_stored_date(deduplicate_runs(logs)))
    return table
