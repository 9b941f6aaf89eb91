"""Log table maintenance: retention with a daily rollup, and small-file compaction."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from runsift.schema import CATEGORY_COLUMNS
from runsift.sources.filesystem import FileSystem
from runsift.sources.table import BatchId, Table

DAILY_SUMMARY_SCHEMA = (
    "run_file string, large_category string, medium_category string, doc_count bigint, "
    "timed_count bigint, run_sec_sum bigint, run_sec_max int, sweep int, stored_date date"
)

DEFAULT_FILE_BYTES = 128 * 2**20

_SUMMARY_KEY = ("stored_date", "run_file", *CATEGORY_COLUMNS)


def apply_retention(logs: Table, summary_path: str, retention_days: int = 7) -> Table:
    """Roll up the partitions before the last ``retention_days`` into a summary, then drop them.

    Summary rows record their retention run in ``sweep``. A run is complete only once the log table
    has dropped the expired partitions. Retrying an interrupted run overwrites its summary rows,
    while late-arriving logs for a day already rolled up are added by the next run.
    """
    summary = Table.ensure(
        logs.spark, summary_path, DAILY_SUMMARY_SCHEMA, "stored_date"
    )
    version = logs.version()
    partition_days = version.days - {None}
    latest_day = max(partition_days, default=None)
    expired_days = {day for day in partition_days if latest_day - day >= retention_days}
    if not expired_days:
        return summary

    sweep_id = version.batches.get("retention", 0) + 1
    folders = version.folders_of(expired_days)
    rollup_df = (
        logs.read(folders)
        .groupBy(*_SUMMARY_KEY)
        .agg(
            expr("count(*) AS doc_count"),
            expr("count(run_sec) AS timed_count"),
            expr("coalesce(sum(run_sec), 0) AS run_sec_sum"),
            expr("max(run_sec) AS run_sec_max"),
        )
        .withColumn("sweep", lit(sweep_id))
    )
    summary.rewrite(
        lambda df: df.filter(f"sweep < {sweep_id}").unionByName(rollup_df), expired_days
    )
    logs.retire(folders, BatchId("retention", sweep_id))
    return summary


def read_daily_summary(summary: Table) -> DataFrame:
    """Aggregate all retention runs into one row per day, program and category pair."""
    sums = [
        F.sum(name).alias(name) for name in ("doc_count", "timed_count", "run_sec_sum")
    ]
    max_duration = F.max("run_sec_max").alias("run_sec_max")
    return summary.scan().groupBy(*_SUMMARY_KEY).agg(*sums, max_duration)


class DailyFileCounts(NamedTuple):
    """A partition's data file counts before and after compaction. ``day`` is an epoch day."""

    day: int | None
    files_before: int
    files_after: int


def compact(
    table: Table, target_bytes: int = DEFAULT_FILE_BYTES, max_workers: int = 8
) -> list[DailyFileCounts]:
    """Compact each day's small files into files of about ``target_bytes``, without a shuffle.

    Each partition is committed atomically, so a retry resumes with the remaining partitions.
    In partitions larger than ``target_bytes``, folders whose files average at least half that size
    are skipped.
    """
    fs = FileSystem(table.spark, table.path)
    version = table.version()

    def compact_partition(day: int | None) -> DailyFileCounts:
        folders = version.folders_of([day])
        paths = dict(zip(folders, table.locate(folders)))
        counts = {folder: fs.file_count(path) for folder, path in paths.items()}
        sizes = {folder: fs.size(path) for folder, path in paths.items()}
        if sum(sizes.values()) > target_bytes:
            folders = [
                name
                for name in folders
                if 2 * sizes[name] < counts[name] * target_bytes
            ]
        files_before = sum(counts.values())
        small_file_count = sum(map(counts.get, folders))
        target_count = max(1, math.ceil(sum(map(sizes.get, folders)) / target_bytes))
        if target_count >= small_file_count:
            return DailyFileCounts(day, files_before, files_before)
        compacted = table.replace(
            folders, table.read(folders).coalesce(target_count), rebalance=False
        )
        files_after = (
            files_before
            - small_file_count
            + sum(map(fs.file_count, table.locate(compacted)))
        )
        return DailyFileCounts(day, files_before, files_after)

    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(compact_partition, sorted(version.days, key=str)))
