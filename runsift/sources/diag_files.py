"""Read and write diagnostic text logs, partitioned by date."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runsift.functions.diag_layout import format_app_log, filter_by_level
from runsift.functions.times import utc_day
from runsift.operators.ordering import with_preceding_aggregates
from runsift.session import configure
from runsift.sources.filesystem import FileSystem


def daily_rolling_sink(
    df: DataFrame, time_column: str, text_column: str, path: str
) -> None:
    """Append each row's text to the ``log_date=DAY`` partition for its UTC date."""
    (
        df.select(utc_day(time_column).alias("log_date"), text_column)
        .hint("rebalance", "log_date")
        .write.mode("append")
        .partitionBy("log_date")
        .text(path)
    )


def write_daily_logs(
    events_df: DataFrame, path: str, min_level: str = "DEBUG"
) -> DataFrame:
    """Format events at or above ``min_level``, append them to daily partitions and return them."""
    configure(events_df.sparkSession)
    entries_df = (
        filter_by_level(events_df, min_level)
        .select("diag_id", "logged_at", format_app_log().alias("entry_text"))
        .distinct()
    )
    daily_rolling_sink(entries_df, "logged_at", "entry_text", path)
    return entries_df.select(
        "diag_id", utc_day("logged_at").alias("log_date"), "entry_text"
    )


def list_diag_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list non-empty files with their ``log_file``, ``size`` and ``modified`` time."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files_df.selectExpr(
        _relative_name_sql(spark, folder),
        "length AS size",
        "modificationTime AS modified",
    )


def read_diag_files(
    spark: SparkSession, folder: str, file_names: Sequence[str] = ("",)
) -> DataFrame:
    """Read all text files under a folder, or only ``file_names``, into the ``diag_lines`` schema.

    File names are relative to the folder. Lines are numbered within each split and offset by the
    line counts of preceding splits, so a large file can still be read in parallel.
    """
    paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", f"{folder}/{name}") for name in file_names
    ]
    lines_df = spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        _relative_name_sql(spark, folder),
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    aggregates = {"above": ("sum", "1")}
    numbered_df = with_preceding_aggregates(
        lines_df, ["log_file"], col("split"), ["place"], aggregates
    )
    return numbered_df.selectExpr(
        "log_file", "coalesce(above, 0) + 1 AS line_no", "line_text"
    )


def _relative_name_sql(spark: SparkSession, folder: str) -> str:
    relative_path_sql = (
        f"substr(_metadata.file_path, {len(FileSystem(spark, folder).uri(folder)) + 2})"
    )
    return f"url_decode(replace({relative_path_sql}, '+', '%2B')) AS log_file"
