"""Streaming jobs that process all input in a data directory and return the final output table.

Messages are timestamped with ``msg_time`` rather than the batch time, so runs are reproducible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from runsift.operators.lookup import LookupTable
from runsift.plans.workspace import build_ingested_log_table, build_rule_table
from runsift.rules.language import rule_validate
from runsift.rules.uploads import rule_load
from runsift.schema import CATEGORY_COLUMNS, LOG_SCHEMA
from runsift.session import create_scratch_folder
from runsift.sources.datasets import read_dataset, stream_dataset
from runsift.sources.messages import MESSAGE_ID_COLUMNS
from runsift.sources.table import Table
from runsift.streaming import activity, entities, rankings, windows


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, timestamp, classify and store all messages, then return the log table."""
    log_table = build_ingested_log_table(
        spark, data_dir, build_rule_table(spark, data_dir)
    )
    return log_table.scan().select(
        *MESSAGE_ID_COLUMNS, *LOG_SCHEMA.columns, "stored_date"
    )


def extended_rule_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads and ingest with the extended rule language; return each log's winning rule."""
    rule_table = build_rule_table(spark, data_dir)
    rule_load(rule_table, read_dataset(spark, data_dir, "rule_uploads"), extended=True)
    log_table = build_ingested_log_table(spark, data_dir, rule_table, extended=True)
    validated_rules_df = rule_validate(
        rule_table.scan().select("rule_id", "upload_id", "rule_query")
    )
    return (
        LookupTable.of(
            validated_rules_df.selectExpr(
                "rule_id", "upload_id", "NOT is_valid AS is_extended"
            )
        )
        .join(log_table.scan(), "rule_id", "left")
        .select(
            *MESSAGE_ID_COLUMNS,
            "stored_time",
            "rule_id",
            "upload_id",
            "is_extended",
            *CATEGORY_COLUMNS,
        )
    )


def stream_window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten programs by run count per ten-minute slot, including late-arriving logs."""
    logs_df = stream_dataset(spark, data_dir, "run_logs")
    return _run_streaming_job(spark, rankings.stream_window_rank, logs_df).drop(
        "slot_date"
    )


def stream_closed_slot_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each slot's ranking once, when the latest log is ten minutes past the slot's end."""
    logs_df = stream_dataset(spark, data_dir, "run_logs")
    scratch_dir = create_scratch_folder(spark)
    ranking_table = rankings.rank_closed_slots(
        logs_df, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    )
    return ranking_table.scan().drop("slot_date")


def stream_sliding_category_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs and run time per category over a one-hour window sliding every ten minutes."""
    messages_df = stream_dataset(spark, data_dir, "run_messages")
    rule_table = build_rule_table(spark, data_dir)
    job = windows.stream_sliding_category_load
    return _run_streaming_job(
        spark, job, messages_df, rule_table.path, clock=col("msg_time")
    ).drop("slot_date")


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots in which an urgent rule matched at least three times."""
    messages_df = stream_dataset(spark, data_dir, "run_messages")
    rule_table = build_rule_table(spark, data_dir)
    job = windows.stream_rule_alerts
    return _run_streaming_job(
        spark, job, messages_df, rule_table.path, clock=col("msg_time")
    ).drop("slot_date")


def stream_diag_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnostic entries and errors per host and slot, flagging high error rates."""
    lines_df = stream_dataset(spark, data_dir, "diag_lines")
    return _run_streaming_job(spark, windows.stream_diag_error_rate, lines_df).drop(
        "slot_date"
    )


def stream_resend_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents that producers resend at new offsets."""
    messages_df = stream_dataset(spark, data_dir, "run_messages")
    return _run_streaming_job(spark, entities.stream_resend_dedupe, messages_df).drop(
        "shipped_date"
    )


def stream_program_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each program's latest run and running totals."""
    messages_df = stream_dataset(spark, data_dir, "run_messages")
    return _run_streaming_job(spark, entities.stream_program_status, messages_df)


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each external client's runs into sessions."""
    logs_df = stream_dataset(spark, data_dir, "run_logs")
    return _run_streaming_job(spark, activity.stream_client_sessions, logs_df).drop(
        "first_log_id", "end_date"
    )


def stream_producer_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than three hours in which a host shipped no messages."""
    messages_df = stream_dataset(spark, data_dir, "run_messages")
    return _run_streaming_job(spark, activity.stream_producer_silence, messages_df)


def _run_streaming_job(
    spark: SparkSession,
    job: Callable[..., StreamingQuery],
    *inputs: object,
    **options: object,
) -> DataFrame:
    """Run a streaming job to completion and scan its output table.

    ``job`` takes its inputs, followed by a table path and a checkpoint location.
    """
    scratch_dir = create_scratch_folder(spark)
    job(
        *inputs, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint", **options
    ).awaitTermination()
    return Table(spark, f"{scratch_dir}/table").scan()
