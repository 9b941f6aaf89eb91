"""Streaming jobs that maintain metrics tables per time slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from runsift.functions.diag_layout import (
    parse_app_log,
    level_at_least,
    extract_host,
    filter_by_level,
)
from runsift.functions.times import HOUR, SLOT, slot_start
from runsift.operators.aggregations import doc_count
from runsift.rules.classify import classify
from runsift.rules.matching import explode_matches
from runsift.sources.messages import decode_accepted_messages, with_stored_time
from runsift.sources.table import BatchId, Table
from runsift.streaming.ingest import RuleReloader
from runsift.streaming.ledger import DeliveryLedger
from runsift.streaming.runner import start_foreach_batch
from runsift.streaming.slots import SlotMetrics, SlotTotals

CATEGORY_LOAD_SCHEMA = (
    "window_start timestamp, large_category string, doc_count bigint, run_sec_sum bigint, "
    "run_sec_max int, slot_date date"
)
RULE_ALERTS_SCHEMA = (
    "rule_id bigint, slot_start timestamp, match_count bigint, file_count bigint, "
    "first_match timestamp, last_match timestamp, slot_date date"
)
ERROR_RATES_SCHEMA = (
    "host_name string, slot_start timestamp, entry_count bigint, error_count bigint, "
    "is_alert boolean, slot_date date"
)


def stream_sliding_category_load(
    messages: DataFrame,
    rule_table: str,
    path: str,
    checkpoint: str,
    clock: Column | None = None,
    every: str | None = None,
    extended: bool = False,
) -> StreamingQuery:
    """Track run count and duration per large category in one-hour windows sliding by one slot."""
    spark = messages.sparkSession
    totals = SlotTotals(
        Table.ensure(
            spark,
            path,
            CATEGORY_LOAD_SCHEMA,
            "slot_date",
            ["window_start", "large_category"],
        ),
        by="large_category string",
        sum="doc_count bigint, run_sec_sum bigint",
        max="run_sec_max int",
    )
    load_metrics = SlotMetrics(
        totals, lambda df: df.withColumnRenamed("slot_start", "window_start")
    )
    rule_reloader = RuleReloader(Table(spark, rule_table), extended=extended)
    ledger = DeliveryLedger.of_messages(totals.output)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        _, matcher = rule_reloader.current()
        with ledger.first_deliveries(batch_df, batch_id) as deduped_df:
            logs_df = with_stored_time(decode_accepted_messages(deduped_df), clock)
            # Pre-aggregate by slot so only the aggregates are expanded into six sliding windows.
            windowed_df = (
                classify(logs_df.filter("at_timestamp IS NOT NULL"), matcher)
                .groupBy(slot_start("at_timestamp").alias("slot"), "large_category")
                .agg(
                    doc_count(),
                    expr("coalesce(sum(run_sec), 0) AS run_sec_sum"),
                    expr("max(run_sec) AS run_sec_max"),
                )
                .withColumn(
                    "window", window("slot", f"{HOUR} seconds", f"{SLOT} seconds")
                )
                .withColumn("slot_start", col("window.start"))
            )
            load_metrics.update(windowed_df, batch_id)

    return start_foreach_batch(messages, process_batch, checkpoint, every)


def stream_rule_alerts(
    messages: DataFrame,
    rule_table: str,
    path: str,
    checkpoint: str,
    max_priority: int = 20,
    min_matches: int = 3,
    clock: Column | None = None,
    every: str | None = None,
    extended: bool = False,
) -> StreamingQuery:
    """Maintain an alert for each urgent rule and slot with at least ``min_matches`` matches.

    A match counts even if another rule takes precedence when the log is classified.
    """
    spark = messages.sparkSession
    totals = SlotTotals(
        Table.ensure(
            spark, path, RULE_ALERTS_SCHEMA, "slot_date", ["slot_start", "rule_id"]
        ),
        by="rule_id bigint, run_file string",
        sum="match_count bigint",
        min="first_match timestamp",
        max="last_match timestamp",
    )

    def compute_alerts(file_totals_df: DataFrame) -> DataFrame:
        file_count = expr("count(run_file) AS file_count")
        rule_totals_df = file_totals_df.groupBy(
            "slot_date", "slot_start", "rule_id"
        ).agg(*totals.totals, file_count)
        return rule_totals_df.filter(f"match_count >= {min_matches}")

    alerts = SlotMetrics(totals, compute_alerts)
    ledger = DeliveryLedger.of_messages(totals.output)
    is_urgent = f"priority <= {max_priority}"
    rule_reloader = RuleReloader(
        Table(spark, rule_table), condition=is_urgent, extended=extended
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        _, matcher = rule_reloader.current()
        with ledger.first_deliveries(batch_df, batch_id) as deduped_df:
            logs_df = with_stored_time(decode_accepted_messages(deduped_df), clock)
            matches_df = explode_matches(
                matcher.match(logs_df), "stored_time", "run_file"
            ).withColumns(
                {
                    "slot_start": slot_start("stored_time"),
                    "match_count": lit(1),
                    "first_match": col("stored_time"),
                    "last_match": col("stored_time"),
                }
            )
            alerts.update(matches_df, batch_id)

    return start_foreach_batch(messages, process_batch, checkpoint, every)


def stream_diag_error_rate(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    min_errors: int = 3,
    min_error_percent: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Track diagnostic log entry and error counts per host and slot, and flag high error rates."""
    spark = lines.sparkSession
    totals = SlotTotals(
        Table.ensure(
            spark, path, ERROR_RATES_SCHEMA, "slot_date", ["slot_start", "host_name"]
        ),
        by="host_name string",
        sum="entry_count bigint, error_count bigint",
    )
    is_alert = f"""error_count >= {min_errors}
        AND error_count * 100 >= entry_count * {min_error_percent}"""
    error_rates = SlotMetrics(
        totals, lambda df: df.withColumn("is_alert", expr(is_alert))
    )
    ledger = DeliveryLedger.of_entries(totals.output)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with ledger.first_deliveries(batch_df, batch_id) as deduped_df:
            counts_df = deduped_df.withColumns(
                {
                    "host_name": extract_host("log_file"),
                    "slot_start": slot_start("logged_at"),
                    "entry_count": lit(1),
                    "error_count": level_at_least("ERROR").cast("int"),
                }
            )
            error_rates.update(counts_df, batch_id)

    entries_df = filter_by_level(parse_app_log(lines), "DEBUG")
    return start_foreach_batch(
        entries_df.select("log_file", "line_no", "logged_at", "log_level"),
        process_batch,
        checkpoint,
        every,
    )
