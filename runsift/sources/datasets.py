"""Read input datasets from a data folder. Each is a file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runsift.schema import EXTENDED_LOG_SCHEMA
from runsift.session import configure
from runsift.sources.filesystem import FileSystem

_RULE_COLUMNS_DDL = (
    "priority int, large_category string, medium_category string, rule_query string"
)
_MESSAGES_SCHEMA = (
    "msg_offset bigint, topic string, msg_partition int, msg_key string, msg_value binary, "
    "msg_time timestamp, time_type int"
)

SCHEMAS = {
    "run_logs": f"log_id bigint, {EXTENDED_LOG_SCHEMA.ddl}",
    "run_messages": _MESSAGES_SCHEMA,
    "fleet_messages": _MESSAGES_SCHEMA,
    "log_writes": "write_id bigint, write_kind string, log_id bigint, log_doc string",
    "match_rules": f"rule_id bigint, {_RULE_COLUMNS_DDL}",
    "rule_uploads": "upload_id bigint, rule_id bigint, rule_doc string",
    "rule_changes": (
        f"change_id bigint, changed_at timestamp, change_kind string, rule_id bigint, {_RULE_COLUMNS_DDL}"
    ),
    "ip_lists": "list_name string, client_ip string",
    "rank_requests": (
        "request_id bigint, group_field string, range_from string, range_to string, "
        "bucket_limit string"
    ),
    "diag_events": (
        "diag_id bigint, host_name string, logged_at timestamp, log_level string, "
        "diag_context string, class_name string, source_line int, message string"
    ),
    "diag_lines": "log_file string, line_no bigint, line_text string",
}

# Limit the micro-batch size when processing a backlog, so each batch fits in the executors' cache.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return read_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return configure(spark).read.schema(schema).parquet(path)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream. See :func:`read_dataset` for the batch equivalent."""
    return stream_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet file, or a folder that receives new files."""
    if "maxFilesPerTrigger" not in options:
        batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        options = {"maxBytesPerTrigger": str(batch_bytes), **options}
    reader = configure(spark).readStream.schema(schema).options(**options)
    if FileSystem(spark, path).is_folder(path):
        return reader.parquet(path)
    # The file stream source accepts only folders and globs, so match the single file with a glob.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
