"""Incrementally aggregate log counts and run time per ten-minute slot and program."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from runsift.functions.times import slot_start, utc_day
from runsift.operators.aggregations import doc_count
from runsift.sources.messages import MESSAGE_ID_COLUMNS, decode_accepted_messages
from runsift.sources.table import BatchId, Table

SLOT_SUMMARY_SCHEMA = (
    "slot_start timestamp, run_file string, doc_count bigint, added_count bigint, "
    "run_sec_sum bigint, slot_date date"
)


def summarize_slots(logs: DataFrame, is_increment: bool) -> DataFrame:
    """Aggregate logs by slot and program. ``added_count`` counts logs added after the initial build."""
    return (
        logs.dropna(subset=["stored_time", "run_file"])
        .groupBy(slot_start("stored_time").alias("slot_start"), "run_file")
        .agg(doc_count(), expr("coalesce(sum(run_sec), 0) AS run_sec_sum"))
        .withColumns(
            {
                "added_count": expr("doc_count" if is_increment else "0L"),
                "slot_date": utc_day("slot_start"),
            }
        )
    )


def build_slot_summary(logs: DataFrame, path: str) -> Table:
    """Create the summary table from the stored logs."""
    table = Table.ensure(logs.sparkSession, path, SLOT_SUMMARY_SCHEMA, "slot_date")
    table.append(summarize_slots(logs, is_increment=False), BatchId("initial build"))
    return table


def merge_logs(summary: Table, logs: DataFrame, batch_id: BatchId) -> None:
    """Merge logs into the summary, rewriting only affected partitions. Idempotent per batch ID."""
    sums = [
        F.sum(name).alias(name) for name in ("doc_count", "added_count", "run_sec_sum")
    ]
    summary.merge(
        summarize_slots(logs, is_increment=True),
        lambda df: df.groupBy("slot_date", "slot_start", "run_file").agg(*sums),
        batch_id,
    )


def merge_messages(summary: Table, messages: DataFrame, increment: str) -> None:
    """Deduplicate and merge the valid messages of a named increment, bucketed by message time."""
    logs = decode_accepted_messages(messages).selectExpr(
        *MESSAGE_ID_COLUMNS, "msg_time AS stored_time", "run_file", "run_sec"
    )
    merge_logs(summary, logs.distinct(), BatchId(increment))
