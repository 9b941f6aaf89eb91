"""Saved searches over ``run_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runsift.analytics import search
from runsift.functions.predicates import match_all, range_filter, terms_filter
from runsift.operators.topk import limit_size, sort_desc
from runsift.plans.workspace import SAVED_RANGE
from runsift.schema import EXTENDED_LOG_SCHEMA, LOCAL_ADDRESSES, LOG_SCHEMA
from runsift.session import create_scratch_folder
from runsift.sources.datasets import read_dataset


def latest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest logs by producer timestamp."""
    return search.latest_logs(read_dataset(spark, data_dir, "run_logs"))


def latest_logs_excluding_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently shipped logs after applying a local IP exclusion filter.

    The search runs once with ``client_ip`` unmapped and once with it mapped.
    """
    logs_df = read_dataset(spark, data_dir, "run_logs")
    declared_df, extended_df = (
        search.latest_logs_excluding_ips(
            logs_df, LOCAL_ADDRESSES, schema=schema
        ).selectExpr(f"'{name}' AS schema_name", "*")
        for name, schema in (
            ("declared", LOG_SCHEMA),
            ("extended", EXTENDED_LOG_SCHEMA),
        )
    )
    return declared_df.union(extended_df)


def bool_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recent customer-facing runs of moderate duration.

    Returns, refunds and local clients are excluded.
    """
    return search.bool_search(
        read_dataset(spark, data_dir, "run_logs"),
        must=[
            terms_filter("large_category", ["billing", "delivery", "알림"]),
            range_filter("run_sec", 5, 600),
            range_filter("stored_time", from_=SAVED_RANGE[0]),
        ],
        must_not=[
            terms_filter("medium_category", ["returns", "refunds"]),
            terms_filter("client_ip", LOCAL_ADDRESSES, EXTENDED_LOG_SCHEMA),
        ],
    )


def logs_in_ip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logs whose client IP is on a named IP list, with one row per log and list."""
    logs_df, ip_lists_df = (
        read_dataset(spark, data_dir, name) for name in ("run_logs", "ip_lists")
    )
    matched_df = search.logs_in_ip_lists(logs_df, ip_lists_df)
    return matched_df.select(
        "list_name", "log_id", "client_ip", "run_file", "at_timestamp"
    )


def logs_outside_ip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logs whose client IP is not on any IP list, including logs with no client IP."""
    logs_df, ip_lists_df = (
        read_dataset(spark, data_dir, name) for name in ("run_logs", "ip_lists")
    )
    unmatched_df = search.logs_outside_ip_lists(logs_df, ip_lists_df)
    return unmatched_df.select(
        "log_id", "client_ip", "run_file", "at_timestamp", "run_sec"
    )


def sorted_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logs newest first, with exact row numbers and page numbers."""
    logs_df = read_dataset(spark, data_dir, "run_logs")
    export_cols = ("at_timestamp", "run_title", "run_file", "run_sec")
    output_dir = f"{create_scratch_folder(spark)}/pages"
    exported_df = search.export_sorted_logs(
        logs_df.select("log_id", *export_cols), output_dir
    )
    return exported_df.select("log_id", "hit_rank", "page_no", *export_cols)


def all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log using a match-all search."""
    return search.bool_search(
        read_dataset(spark, data_dir, "run_logs"), must=[match_all()]
    )


def local_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logs from local clients."""
    is_local = terms_filter("client_ip", LOCAL_ADDRESSES, EXTENDED_LOG_SCHEMA)
    return search.bool_search(
        read_dataset(spark, data_dir, "run_logs"), must=[is_local]
    )


def non_local_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out logs from local clients, keeping logs with no client IP."""
    is_local = terms_filter("client_ip", LOCAL_ADDRESSES, EXTENDED_LOG_SCHEMA)
    return search.bool_search(
        read_dataset(spark, data_dir, "run_logs"), must_not=[is_local]
    )


def unmapped_exclusion_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs per local IP that an exclusion filter misses when ``client_ip`` is unmapped."""
    leaked_df = search.bool_search(
        read_dataset(spark, data_dir, "run_logs"),
        must=[terms_filter("client_ip", LOCAL_ADDRESSES, EXTENDED_LOG_SCHEMA)],
        must_not=[terms_filter("client_ip", LOCAL_ADDRESSES, LOG_SCHEMA)],
    )
    return (
        leaked_df.groupBy("client_ip").count().withColumnRenamed("count", "doc_count")
    )


def saved_range_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logs stored within ``SAVED_RANGE``, the input to the saved ranking."""
    in_range = range_filter("stored_time", *SAVED_RANGE)
    return search.bool_search(
        read_dataset(spark, data_dir, "run_logs"), must=[in_range]
    )


def slow_billing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing runs that took at least one minute."""
    filters = [
        terms_filter("large_category", ["billing"]),
        range_filter("run_sec", from_=60),
    ]
    return search.bool_search(read_dataset(spark, data_dir, "run_logs"), filters)


def logs_last_stored_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs sorted by ``stored_time`` descending, with nulls last."""
    logs_df = read_dataset(spark, data_dir, "run_logs")
    return sort_desc(logs_df.select("log_id", "stored_time", "run_file"), "stored_time")


def longest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 logs with the longest durations."""
    return limit_size(
        sort_desc(read_dataset(spark, data_dir, "run_logs"), "run_sec"), "100"
    )
