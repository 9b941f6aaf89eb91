"""Run time and log volume reports over ``run_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runsift.analytics import durations, sketches, volume
from runsift.sources.datasets import read_dataset


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of the lag between shipping and storing a log."""
    return volume.ingest_lag_by_hour(read_dataset(spark, data_dir, "run_logs"))


def category_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series of run counts and run time per large category."""
    return volume.category_timeline(read_dataset(spark, data_dir, "run_logs"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute windows whose log volume is far above or below that of earlier days."""
    return volume.volume_anomalies(read_dataset(spark, data_dir, "run_logs"))


def slow_run_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual runs that took far longer than usual for their program."""
    return durations.find_slow_run_outliers(read_dataset(spark, data_dir, "run_logs"))


def run_time_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a program's median run time at least doubled from the previous week."""
    return durations.run_time_regressions(read_dataset(spark, data_dir, "run_logs"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs, overall and per program."""
    return durations.peak_concurrency(read_dataset(spark, data_dir, "run_logs"))


def missed_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in which a scheduled program did not run."""
    return durations.missed_scheduled_runs(read_dataset(spark, data_dir, "run_logs"))


def approx_run_sec_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of run time per program."""
    return sketches.approx_run_sec_percentiles(
        read_dataset(spark, data_dir, "run_logs")
    )
