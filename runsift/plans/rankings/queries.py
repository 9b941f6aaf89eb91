"""Rankings and approximate aggregations over ``run_logs``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runsift.analytics import names, rankings, requests, sketches
from runsift.operators.aggregations import agg_totals, terms_agg, terms_sum
from runsift.plans.workspace import SAVED_RANGE
from runsift.session import create_scratch_folder, get_shared_folder
from runsift.sources.datasets import read_dataset


def run_file_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten programs in ``SAVED_RANGE`` by run count, with run time and grand totals."""
    return rankings.run_file_rank(
        read_dataset(spark, data_dir, "run_logs"), *SAVED_RANGE
    )


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent run titles."""
    return terms_agg(read_dataset(spark, data_dir, "run_logs"), "run_title")


def medium_category_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent medium categories with their total run time."""
    return terms_sum(
        read_dataset(spark, data_dir, "run_logs"), "medium_category", "run_sec"
    )


def run_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total log count and the count for programs outside the top ten."""
    return agg_totals(read_dataset(spark, data_dir, "run_logs"), "run_file")


def keyword_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten values of each keyword field, with counts of missing and other values."""
    return rankings.keyword_facets(read_dataset(spark, data_dir, "run_logs"))


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break logs down by large category, then medium category, then program."""
    return rankings.category_drilldown(read_dataset(spark, data_dir, "run_logs"))


def rank_request_batch(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Run all saved ranking requests and return their results.

    Invalid requests are written to ``report_path``, which defaults to a new folder under
    ``reports`` in shared storage. The report persists after the job ends.
    """
    requests_df = read_dataset(spark, data_dir, "rank_requests")
    report_path = (
        report_path
        or f"{get_shared_folder(spark)}/reports/invalid-requests-{uuid.uuid4().hex}"
    )
    requests.report_invalid_requests(requests_df, report_path)
    return requests.answer_requests(
        read_dataset(spark, data_dir, "run_logs"), requests_df
    )


def rank_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programs that entered, left or changed rank within the daily top ten."""
    return rankings.rank_movers_daily(read_dataset(spark, data_dir, "run_logs"))


def run_time_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all programs by total run time, with cumulative shares."""
    return rankings.rank_programs_by_run_time(read_dataset(spark, data_dir, "run_logs"))


def keyword_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles and file names that differ only in case, padding or Unicode form."""
    return names.find_keyword_variants(read_dataset(spark, data_dir, "run_logs"))


def program_family_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank programs across renames by grouping files that share titles into families."""
    return names.rank_program_families(read_dataset(spark, data_dir, "run_logs"))


def approx_run_file_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's top ten programs by run count, using bounded memory."""
    return sketches.approx_run_file_rank(read_dataset(spark, data_dir, "run_logs"))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct clients per category from stored sketches."""
    logs_df = read_dataset(spark, data_dir, "run_logs")
    sketch_table = sketches.store_client_sketches(
        logs_df, f"{create_scratch_folder(spark)}/clients", "all logs"
    )
    return sketches.approx_distinct_clients(sketch_table.scan())
