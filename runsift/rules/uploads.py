"""Validate uploaded rule documents and load them into the rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runsift.functions.documents import (
    decode_documents,
    extract_json_member,
    reject_reason,
)
from runsift.rules.language import rule_validate
from runsift.schema import LOG_SCHEMA, PRIORITY_FIELD, RULE_SCHEMA, Schema
from runsift.session import checkpoint
from runsift.sources.datasets import SCHEMAS
from runsift.sources.table import Table


def validate_uploads(
    uploads_df: DataFrame, schema: Schema = LOG_SCHEMA, extended: bool = False
) -> DataFrame:
    """Return each upload with its typed fields, ``rule_query`` and a ``reason`` if rejected."""
    decoded_df = (
        decode_documents(uploads_df, "rule_doc", schema.extended(PRIORITY_FIELD))
        .withColumns(
            {"fault": reject_reason(), "query": extract_json_member("_source", "query")}
        )
        .selectExpr(
            *uploads_df.columns,
            *RULE_SCHEMA.columns,
            "fault",
            "query",
            "query AS rule_query",
        )
    )
    return rule_validate(decoded_df, schema, extended).selectExpr(
        *uploads_df.columns,
        *RULE_SCHEMA.columns,
        "query AS rule_query",
        "coalesce(if(rule_id IS NULL, 'no rule_id', NULL), fault, reason) AS reason",
    )


def get_latest_accepted_rules(validated_df: DataFrame) -> DataFrame:
    """Return the latest accepted upload for each rule, ignoring any later rejected uploads."""
    columns_sql = ", ".join(["upload_id", *RULE_SCHEMA.columns, "rule_query"])
    return (
        validated_df.filter("reason IS NULL")
        .groupBy("rule_id")
        .agg(expr(f"max(struct({columns_sql})) AS last"))
        .select("rule_id", "last.*")
    )


def upsert_rules(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the uploaded rules into the existing rules by ``rule_id``."""
    return existing_df.join(updates_df, "rule_id", "anti").unionByName(
        updates_df, allowMissingColumns=True
    )


def upload_quarantine(rule_table: Table) -> Table:
    """Return the quarantine table of rejected uploads and their rejection reasons."""
    return rule_table.companion(
        "rejected_uploads", f"{SCHEMAS['rule_uploads']}, reason string"
    )


def rule_load(
    table: Table,
    uploads_df: DataFrame,
    replace: bool = False,
    schema: Schema = LOG_SCHEMA,
    extended: bool = False,
) -> DataFrame:
    """Atomically upsert rules by id, or overwrite the whole rule set if ``replace`` is set.

    With ``extended``, uploads may use the extended rule language.
    Returns the updated table contents, with each rule's ``outcome``: added, replaced or kept.
    """
    validated_df = checkpoint(validate_uploads(uploads_df, schema, extended))
    quarantine = upload_quarantine(table)
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        quarantine.schema.names
    )
    quarantine.merge(rejected_df, lambda df: df.distinct())

    previous_df = table.scan()
    accepted_df = get_latest_accepted_rules(validated_df)
    table.rewrite(
        lambda existing_df: (
            accepted_df if replace else upsert_rules(existing_df, accepted_df)
        )
    )

    outcome_sql = "CASE WHEN uploaded IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'added' END"
    return (
        table.scan()
        .join(previous_df.selectExpr("rule_id", "true AS existed"), "rule_id", "left")
        .join(accepted_df.selectExpr("rule_id", "true AS uploaded"), "rule_id", "left")
        .selectExpr(*table.schema.names, f"{outcome_sql} AS outcome")
    )
