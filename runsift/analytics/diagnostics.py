"""Reports on the ingest job's own diagnostic text logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from runsift.functions.diag_layout import (
    parse_app_log,
    level_at_least,
    extract_host,
    filter_by_level,
)
from runsift.functions.times import SLOT, period_number
from runsift.operators.ordering import with_preceding_aggregates
from runsift.session import checkpoint

_LINE_KEY = ("log_file", "line_no")

# Each file is processed in blocks of about 65,000 lines.
_LINE_BLOCK = "shiftright(line_no, 16)"

_EXCEPTION_PATTERN = r"\A(?:Caused by: )?([A-Za-z0-9._$]*(?:Exception|Error))(?::|\z)"


def parse_diag_lines(lines: DataFrame) -> DataFrame:
    """Return one row per distinct line, with parsed fields if it matches the log layout."""
    return parse_app_log(lines.distinct()).drop("line_text")


def assemble_diag_entries(lines: DataFrame) -> DataFrame:
    """Merge stack traces and other continuation lines into the preceding log entry.

    Lines are shuffled once, by file and block, and merged within each block. Only fragments at
    block boundaries are shuffled again, and each collected list holds at most one entry's lines.
    """
    block_window = "OVER (PARTITION BY log_file, block ORDER BY line_no)"
    deduplicated_lines = (
        lines.withColumn("block", expr(_LINE_BLOCK))
        .selectExpr("*", f"lead(line_no) {block_window} AS next_line")
        .filter("NOT next_line <=> line_no")
    )
    fragments = _merge_entry_fragments(
        parse_app_log(deduplicated_lines).selectExpr(
            "log_file",
            "block",
            f"max(if(is_entry, line_no, NULL)) {block_window} AS entry_line",
            "line_no AS first_line",
            "line_no AS last_line",
            "1L AS line_count",
            "logged_at",
            "log_level",
            "if(is_entry, message, line_text) AS full_message",
            "next_line IS NULL AS ends_block",
        ),
        "block",
    )
    fragments = fragments.withColumn(
        "at_edge", expr("entry_line IS NULL OR ends_block")
    )
    filled_entry_line = expr(
        "max(entry_line) OVER (PARTITION BY log_file ORDER BY first_line)"
    )
    boundary_entries = _merge_entry_fragments(
        fragments.filter("at_edge").withColumn("entry_line", filled_entry_line)
    )
    interior_entries = fragments.filter("NOT at_edge").select(boundary_entries.columns)
    return interior_entries.union(boundary_entries).drop("entry_line", "ends_block")


def summarise_root_causes(lines: DataFrame) -> DataFrame:
    """Aggregate errors by code location and innermost exception, across all hosts and days."""
    error_entry = when(
        level_at_least("ERROR"), struct("class_name", "source_line", "logged_at")
    )
    return (
        with_root_causes(lines, error_entry)
        .groupBy("entry.class_name", "entry.source_line", "root_cause")
        .agg(
            expr("count(*) AS entry_count"),
            count_distinct(extract_host("log_file")).alias("host_count"),
            expr("min(entry.logged_at) AS first_seen"),
            expr("max(entry.logged_at) AS last_seen"),
        )
    )


def with_root_causes(lines: DataFrame, entry: Column) -> DataFrame:
    """Return entries with a non-null ``entry``, adding the innermost exception as ``root_cause``.

    Stack frames are dropped before any shuffle, and the full entry text is never assembled.
    """
    exception_class = nullif(
        regexp_extract("line_text", _EXCEPTION_PATTERN, 1), lit("")
    )
    entry_details = when(col("is_entry"), entry)
    relevant_lines = (
        parse_app_log(lines)
        .select(
            *_LINE_KEY,
            "is_entry",
            entry_details.alias("entry"),
            exception_class.alias("exception"),
        )
        .filter("is_entry OR exception IS NOT NULL")
        .distinct()
    )
    return (
        _with_entry_line(relevant_lines)
        .filter("entry IS NOT NULL OR exception IS NOT NULL")
        .groupBy("log_file", "entry_line")
        .agg(
            expr("max(entry) AS entry"),
            expr("max_by(exception, line_no) AS root_cause"),
        )
        .filter("entry IS NOT NULL")
    )


def compare_errors_to_ingest(lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Count warnings, errors, shipped logs, stored logs and the backlog per ten-minute slot."""
    diagnostic_events = (
        filter_by_level(parse_app_log(lines), "WARN")
        .select(*_LINE_KEY, period_number("logged_at", SLOT).alias("slot"), "log_level")
        .distinct()
        .selectExpr(
            "slot", "if(log_level = 'WARN', 'warn', 'error') AS event", "0 AS waiting"
        )
    )
    # A log enters the backlog in the slot in which it is shipped and leaves when it is stored.
    ingest_events = (
        logs.dropna(subset=["at_timestamp", "stored_time"])
        .select(
            period_number("at_timestamp", SLOT).alias("shipped"),
            period_number("stored_time", SLOT).alias("stored"),
        )
        .selectExpr(
            """inline(array(
                struct(shipped AS slot, 'shipped' AS event, int(shipped < stored) AS waiting),
                struct(stored AS slot, 'stored' AS event, -int(shipped < stored) AS waiting)))"""
        )
    )
    event_types = ("warn", "error", "shipped", "stored")
    count_aggs = [
        expr(f"count_if(event = '{event}') AS {event}_count") for event in event_types
    ]
    slot_counts = checkpoint(
        diagnostic_events.union(ingest_events)
        .groupBy("slot")
        .agg(*count_aggs, expr("sum(waiting) AS change"))
    )
    preceding_aggs = {"waiting_before": ("sum", "change")}
    return with_preceding_aggregates(
        slot_counts, [], expr("shiftright(slot, 10)"), ["slot"], preceding_aggs
    ).selectExpr(
        f"timestamp_seconds(slot * {SLOT}) AS slot_start",
        *[f"{event}_count" for event in event_types],
        "coalesce(waiting_before, 0) + change AS backlog",
    )


def _merge_entry_fragments(fragments: DataFrame, *extra_keys: str) -> DataFrame:
    """Concatenate lines or fragments with the same ``entry_line``, in line order."""
    sorted_messages_expr = (
        "sort_array(collect_list(struct(first_line, full_message))).full_message"
    )
    return fragments.groupBy("log_file", *extra_keys, "entry_line").agg(
        expr("min(first_line) AS first_line"),
        expr("max(last_line) AS last_line"),
        expr("sum(line_count) AS line_count"),
        expr("max(logged_at) AS logged_at"),
        expr("max(log_level) AS log_level"),
        expr(f"array_join({sorted_messages_expr}, '\\n') AS full_message"),
        expr("bool_or(ends_block) AS ends_block"),
    )


def _with_entry_line(parsed_lines: DataFrame) -> DataFrame:
    """Add ``entry_line``, the entry's starting line number; null before a file's first entry."""
    preceding_aggs = {"entry_line": ("max", "if(is_entry, line_no, NULL)")}
    lines = checkpoint(parsed_lines)
    annotated_lines = with_preceding_aggregates(
        lines, ["log_file"], expr(_LINE_BLOCK), ["line_no"], preceding_aggs
    )
    return annotated_lines.withColumn(
        "entry_line", expr("if(is_entry, line_no, entry_line)")
    )
