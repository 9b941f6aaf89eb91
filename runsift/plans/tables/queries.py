"""Jobs on stored tables, each run on a new table populated from the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, split

from runsift.analytics.rankings import run_file_rank
from runsift.functions.documents import encode_json
from runsift.functions.predicates import bool_must, range_filter, terms_filter
from runsift.maintenance import backfill, corrections, housekeeping, slot_summary
from runsift.maintenance.reindex import reindex, reindex_quarantine
from runsift.maintenance.replay import replay_quarantine
from runsift.plans.workspace import (
    SAVED_RANGE,
    build_ingested_log_table,
    build_log_table,
    build_rule_table,
)
from runsift.rules.uploads import (
    validate_uploads,
    upsert_rules,
    get_latest_accepted_rules,
)
from runsift.schema import (
    CLIENT_IP_FIELD,
    EXTENDED_LOG_SCHEMA,
    LOCAL_ADDRESSES,
    LOG_SCHEMA,
)
from runsift.session import checkpoint, create_scratch_folder
from runsift.sources import bulk
from runsift.sources.datasets import dataset_path, read_dataset
from runsift.sources.log_table import append_logs, read_log_table, create_log_table
from runsift.sources.messages import (
    MESSAGE_ID_COLUMNS,
    decode_accepted_messages,
    message_quarantine,
    with_log_id,
)


def stored_table_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ranking from a stored log table, reading only the relevant partition."""
    return run_file_rank(
        read_log_table(spark, build_log_table(spark, data_dir).path), *SAVED_RANGE
    )


def log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections in ``log_writes`` into the log table and return its contents."""
    log_table = build_log_table(spark, data_dir)
    corrections.upsert_logs(log_table, read_dataset(spark, data_dir, "log_writes"))
    return log_table.scan().select("log_id", *LOG_SCHEMA.columns, "write_id")


def log_delete_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete old local traffic and report deleted and remaining totals per day."""
    log_table = build_log_table(spark, data_dir, EXTENDED_LOG_SCHEMA)
    before_df = log_table.scan()
    is_old_local_traffic = bool_must(
        terms_filter("client_ip", LOCAL_ADDRESSES, EXTENDED_LOG_SCHEMA),
        range_filter("stored_time", to=SAVED_RANGE[1]),
    )
    delete_result = corrections.delete_by_query(log_table, is_old_local_traffic)
    after_df = log_table.scan().selectExpr(
        "stored_date", "1 AS rows_after", "run_sec AS run_sec_after"
    )
    metric_cols = ("rows_before", "rows_deleted", "rows_after", "run_sec_after")
    return (
        before_df.selectExpr("stored_date", "1 AS rows_before")
        .unionByName(delete_result.by_day, allowMissingColumns=True)
        .unionByName(after_df, allowMissingColumns=True)
        .groupBy("stored_date")
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols])
    )


def log_reclassify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded rules, reclassify the logs and return those whose categories changed."""
    uploads_df = read_dataset(spark, data_dir, "rule_uploads")
    uploaded_rules_df = checkpoint(
        get_latest_accepted_rules(validate_uploads(uploads_df))
    )
    rules_df = upsert_rules(
        read_dataset(spark, data_dir, "match_rules"), uploaded_rules_df
    )
    return corrections.reclassify_logs(
        build_log_table(spark, data_dir), checkpoint(rules_df)
    )


def log_replay_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log table without the duplicates that replayed batches stored under new IDs."""
    logs_df = read_dataset(spark, data_dir, "run_logs")
    deduplicated_table = corrections.write_deduplicated_logs(
        logs_df, f"{create_scratch_folder(spark)}/cleaned_logs"
    )
    return deduplicated_table.scan().drop("stored_date")


def log_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a seven-day retention policy and return the daily rollup of the expired logs."""
    log_table = build_log_table(spark, data_dir)
    summary_table = housekeeping.apply_retention(
        log_table, f"{create_scratch_folder(spark)}/daily_summary"
    )
    return housekeeping.read_daily_summary(summary_table)


def log_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log table from archived messages and return the inserted rows."""
    rule_table = build_rule_table(spark, data_dir)
    log_table = build_log_table(spark, data_dir)
    archive_path = dataset_path(data_dir, "run_messages")
    inserted_df = backfill.backfill_logs(
        spark, archive_path, rule_table.path, log_table.path
    )
    return inserted_df.select(*MESSAGE_ID_COLUMNS, *LOG_SCHEMA.columns)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined messages with ISO 8601 timestamps allowed and report each outcome."""
    rule_table = build_rule_table(spark, data_dir)
    log_table = build_ingested_log_table(spark, data_dir, rule_table)
    quarantine_table = message_quarantine(log_table)
    retried_ids_df = quarantine_table.scan().select(*MESSAGE_ID_COLUMNS)
    replay_quarantine(log_table, rule_table)
    recovered_df = log_table.scan().join(
        retried_ids_df, list(MESSAGE_ID_COLUMNS), "semi"
    )
    return (
        recovered_df.unionByName(quarantine_table.scan(), allowMissingColumns=True)
        .withColumn("reason", split(coalesce("reason", lit("recovered")), ": "))
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "reason[0] outcome",
            "get(reason, 1) bad_fields",
            *LOG_SCHEMA.columns,
        )
    )


def mapping_extend_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the log table with ``client_ip`` mapped and report each stored message's outcome."""
    scratch_dir = create_scratch_folder(spark)
    messages_df = read_dataset(spark, data_dir, "run_messages").distinct()
    source_table = create_log_table(spark, f"{scratch_dir}/logs")
    append_logs(with_log_id(decode_accepted_messages(messages_df)), source_table)

    target_table = reindex(
        source_table, f"{scratch_dir}/extended_logs", CLIENT_IP_FIELD
    )
    moved_df = target_table.scan().withColumn("outcome", lit("moved"))
    rejected_df = (
        reindex_quarantine(target_table).scan().withColumn("outcome", lit("rejected"))
    )
    return moved_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *MESSAGE_ID_COLUMNS,
        "outcome",
        "client_ip",
        "run_file",
        "at_timestamp",
        "run_sec",
    )


def slot_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge messages into the slot summary and return counts per ten-minute slot and program."""
    logs_df = read_dataset(spark, data_dir, "run_logs")
    messages_df = read_dataset(spark, data_dir, "run_messages")
    summary_table = slot_summary.build_slot_summary(
        logs_df, f"{create_scratch_folder(spark)}/slot_summary"
    )
    slot_summary.merge_messages(
        summary_table, messages_df, increment="archived messages"
    )
    # Simulate a scheduler retry: the merge is idempotent, so repeating an increment is a no-op.
    slot_summary.merge_messages(
        summary_table, messages_df, increment="archived messages"
    )
    return summary_table.scan().selectExpr(
        "slot_start",
        "run_file",
        "doc_count",
        "added_count",
        "double(run_sec_sum) AS rank_sum",
    )


def bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export logs in a search cluster's bulk format and read back the action/document pairs."""
    output_dir = f"{create_scratch_folder(spark)}/bulk"
    logs_df = read_dataset(spark, data_dir, "run_logs")
    bulk.bulk_export(logs_df, "run-logs", output_dir)
    return bulk.read_bulk(spark, output_dir)


def log_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each log as a JSON document using the schema's declared formats."""
    logs_df = read_dataset(spark, data_dir, "run_logs")
    return logs_df.select("log_id", encode_json().alias("log_doc"))
