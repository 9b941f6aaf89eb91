"""The log table: typed logs, partitioned by UTC ingestion date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runsift.functions.predicates import range_filter, time_literal
from runsift.functions.times import utc_day
from runsift.schema import LOG_SCHEMA, Schema, to_storage_schema
from runsift.sources.table import BatchId, Table

# Provenance columns record a row's source and last update. Each job populates those it has.
_PROVENANCE_COLUMNS_DDL = (
    "topic string, msg_partition int, msg_offset bigint, _source string, "
    "rule_id bigint, rule_version int, write_id bigint, "
    "replaced_categories struct<large_category: string, medium_category: string>"
)


def create_log_table(
    spark: SparkSession, path: str, schema: Schema = LOG_SCHEMA
) -> Table:
    """Create an empty log table. Raise FileExistsError if it already exists."""
    return Table.create(spark, path, _build_table_ddl(schema), "stored_date")


def get_or_create_log_table(
    spark: SparkSession, path: str, schema: Schema = LOG_SCHEMA
) -> Table:
    """Open a log table, creating it if it does not exist."""
    return Table.ensure(spark, path, _build_table_ddl(schema), "stored_date")


def with_stored_date(logs: DataFrame) -> DataFrame:
    return logs.withColumn("stored_date", utc_day("stored_time"))


def append_logs(
    logs: DataFrame, table: Table, batch: BatchId | str | None = None
) -> list[str]:
    """Append a batch of logs and return the new folders. Already committed batches are skipped."""
    return table.append(
        with_stored_date(logs), BatchId(batch) if isinstance(batch, str) else batch
    )


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a log table."""
    return Table(spark, path).scan()


def filter_by_stored_time(
    logs: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Filter logs to an inclusive ``stored_time`` range, with partition pruning on log tables."""
    logs = logs.filter(range_filter("stored_time", start, end))
    if "stored_date" in logs.columns:
        if start is not None:
            logs = logs.filter(col("stored_date") >= utc_day(time_literal(start)))
        if end is not None:
            logs = logs.filter(col("stored_date") <= utc_day(time_literal(end)))
    return logs


def _build_table_ddl(schema: Schema) -> str:
    return f"log_id bigint, {to_storage_schema(schema).ddl}, {_PROVENANCE_COLUMNS_DDL}, stored_date date"
