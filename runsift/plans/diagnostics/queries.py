"""Queries that write, parse and analyse the diagnostic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from runsift.analytics import diagnostics
from runsift.functions.diag_layout import parse_app_log, filter_by_level
from runsift.models.templates import mine_templates
from runsift.session import create_scratch_folder
from runsift.sources.datasets import read_dataset
from runsift.sources.diag_files import read_diag_files, write_daily_logs


def diag_daily_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append diagnostic events at DEBUG or above to one text folder per day and return them."""
    events_df = read_dataset(spark, data_dir, "diag_events")
    return write_daily_logs(
        events_df, f"{create_scratch_folder(spark)}/diagnostics", min_level="DEBUG"
    )


def diag_daily_log_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily log files at INFO or above, then count their lines per day and level.

    Lines that do not start a log entry are counted under a null level.
    """
    log_dir = f"{create_scratch_folder(spark)}/diagnostics"
    write_daily_logs(
        read_dataset(spark, data_dir, "diag_events"), log_dir, min_level="INFO"
    )
    log_date = expr("date(regexp_extract(log_file, '^log_date=([^/]+)')) AS log_date")
    lines_df = parse_app_log(read_diag_files(spark, log_dir))
    return lines_df.groupBy(log_date, "log_level").agg(
        expr("count(line_no) AS line_count")
    )


def diag_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct diagnostic events at WARN or above."""
    return filter_by_level(
        read_dataset(spark, data_dir, "diag_events"), "WARN"
    ).distinct()


def diag_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each diagnostic line into fields, flagging lines that do not match the log layout."""
    return diagnostics.parse_diag_lines(_read_diag_lines(spark, data_dir))


def diag_entry_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble multiline diagnostic entries, including stack traces and other continuations."""
    return diagnostics.assemble_diag_entries(_read_diag_lines(spark, data_dir))


def diag_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by code location and innermost exception."""
    return diagnostics.summarise_root_causes(_read_diag_lines(spark, data_dir))


def diag_errors_vs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warnings and errors with shipped, stored and pending logs per ten-minute slot."""
    logs_df = read_dataset(spark, data_dir, "run_logs")
    return diagnostics.compare_errors_to_ingest(
        _read_diag_lines(spark, data_dir), logs_df
    )


def diag_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from diagnostic messages, count them per day and flag new ones."""
    return mine_templates(_read_diag_lines(spark, data_dir))


def _read_diag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "diag_lines")
