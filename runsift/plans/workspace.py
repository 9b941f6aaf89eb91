"""Build the tables used by the named queries from the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from runsift.schema import LOG_SCHEMA, Schema
from runsift.session import create_scratch_folder
from runsift.sources.datasets import dataset_path, read_dataset
from runsift.sources.log_table import append_logs, create_log_table
from runsift.sources.rule_table import create_rule_table
from runsift.sources.table import Table
from runsift.streaming.ingest import stream_ingest

# The ten-minute window covered by the saved ranking.
SAVED_RANGE = ("2021-03-30 00:20:00", "2021-03-30 00:29:59")


def build_log_table(
    spark: SparkSession, data_dir: str, schema: Schema = LOG_SCHEMA
) -> Table:
    """Create a log table and load ``run_logs`` into it."""
    table = create_log_table(spark, f"{create_scratch_folder(spark)}/logs", schema)
    append_logs(read_dataset(spark, data_dir, "run_logs"), table)
    return table


def build_rule_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a rule table and load ``match_rules`` into it."""
    rules = read_dataset(spark, data_dir, "match_rules")
    return create_rule_table(spark, f"{create_scratch_folder(spark)}/rules", rules)


def build_ingested_log_table(
    spark: SparkSession, data_dir: str, rule_table: Table, extended: bool = False
) -> Table:
    """Stream ``run_messages`` into a new log table, using message time as the ingestion time."""
    scratch_dir = create_scratch_folder(spark)
    stream_ingest(
        spark,
        dataset_path(data_dir, "run_messages"),
        topics=None,
        rule_table=rule_table.path,
        log_table=f"{scratch_dir}/logs",
        checkpoint=f"{scratch_dir}/checkpoint",
        clock=col("msg_time"),
        extended=extended,
    ).awaitTermination()
    return Table(spark, f"{scratch_dir}/logs")
