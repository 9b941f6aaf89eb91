"""Decoding and audits of ``run_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from runsift.analytics import clocks, delivery
from runsift.functions.documents import decode_json, split_by_validity
from runsift.schema import LOG_SCHEMA
from runsift.sources.datasets import read_dataset
from runsift.sources.messages import (
    MESSAGE_ID_COLUMNS,
    decode_accepted_messages,
    decode_messages,
    deduplicate_messages,
    with_stored_time,
)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct message into its validation status and eight typed fields."""
    return delivery.message_decode(_read_messages(spark, data_dir))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected messages by producer, day and invalid field."""
    return delivery.reject_report(_read_messages(spark, data_dir))


def unmapped_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields sent by producers that are unmapped in the schema and so not searchable."""
    return delivery.count_unmapped_fields(_read_messages(spark, data_dir))


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock skew per producer and day."""
    return delivery.producer_clock_skew(_read_messages(spark, data_dir))


def clock_corrected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in ``fleet_messages``, corrected for host clock skew."""
    return clocks.clock_corrected_runs(read_dataset(spark, data_dir, "fleet_messages"))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that were never delivered or were delivered more than once."""
    return delivery.audit_offset_gaps(read_dataset(spark, data_dir, "run_messages"))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages."""
    return delivery.audit_late_messages(read_dataset(spark, data_dir, "run_messages"))


def message_fields_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct message's mapped fields as raw strings, flagging malformed messages."""
    raw_fields = [
        col("_fields")[field.name].alias(field.column) for field in LOG_SCHEMA
    ]
    decoded_df = decode_json(
        deduplicate_messages(_read_messages(spark, data_dir)), "msg_value"
    )
    return decoded_df.select(
        *MESSAGE_ID_COLUMNS, expr("_json IS NULL AS is_malformed"), *raw_fields
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct messages that would be quarantined, with their rejection reasons."""
    _, rejected_df = split_by_validity(decode_messages(_read_messages(spark, data_dir)))
    return rejected_df.select(
        *MESSAGE_ID_COLUMNS, "msg_key", "msg_time", "reason"
    ).distinct()


def stamped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct accepted messages as typed logs, using ``msg_time`` as the stored time."""
    accepted_df = decode_accepted_messages(
        deduplicate_messages(_read_messages(spark, data_dir), "msg_time")
    )
    return with_stored_time(accepted_df, "msg_time").select(
        *MESSAGE_ID_COLUMNS, *LOG_SCHEMA.columns
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "run_messages")
