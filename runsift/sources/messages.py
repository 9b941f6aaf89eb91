"""Read and decode run messages: broker records whose value is one JSON log document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, date_trunc, expr

from runsift.functions.documents import ACCEPTED, decode_documents, split_by_validity
from runsift.schema import LOG_SCHEMA, Schema, to_storage_schema
from runsift.session import configure
from runsift.sources.datasets import SCHEMAS, stream_parquet
from runsift.sources.table import Table

# Deduplication key: rows with equal values in these columns are deliveries of the same message.
MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")

_KAFKA_PREFIX = "kafka://"
_BATCH_MESSAGES_PER_CORE = 2_000_000


def open_source(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    **options: str,
) -> DataFrame:
    """Open a message stream from ``kafka://HOST:PORT[,...]``, or from a Parquet file or folder.

    Options such as ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger`` are passed to the reader.
    """
    if source.startswith(_KAFKA_PREFIX):
        return read_kafka_stream(
            spark, source.removeprefix(_KAFKA_PREFIX), topics or [], **options
        )
    return _filter_by_topics(
        stream_parquet(spark, source, SCHEMAS["run_messages"], **options), topics
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Read messages from Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package."""
    batch_size = spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
    options.setdefault("maxOffsetsPerTrigger", str(batch_size))
    kafka_options = build_kafka_options(bootstrap_servers, topics, **options)
    reader = configure(spark).readStream.format("kafka").options(**kafka_options)
    return from_kafka_records(reader.load(), topics)


def build_kafka_options(
    bootstrap_servers: str, topics: Sequence[str], **options: str
) -> dict[str, str]:
    """Build Kafka reader options. New jobs start from the earliest offsets by default."""
    if not topics:
        raise ValueError("a Kafka source needs at least one topic")
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        **options,
    }


def from_kafka_records(
    records: DataFrame, topics: Sequence[str] | None = None
) -> DataFrame:
    """Map Kafka source records to the ``run_messages`` schema, optionally filtering by topic."""
    return _filter_by_topics(records, topics).selectExpr(
        "offset AS msg_offset",
        "topic",
        "partition AS msg_partition",
        "string(key) AS msg_key",
        "value AS msg_value",
        "timestamp AS msg_time",
        "timestampType AS time_type",
    )


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Select distinct rows of message ID, value and ``columns``, to avoid decoding redeliveries."""
    return messages.select(*MESSAGE_ID_COLUMNS, "msg_value", *columns).distinct()


def decode_messages(messages: DataFrame, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Decode each message, adding its validation verdict and typed fields."""
    return decode_documents(messages, "msg_value", schema)


def decode_accepted_messages(
    messages: DataFrame, schema: Schema = LOG_SCHEMA
) -> DataFrame:
    """Decode messages and return those that pass schema validation."""
    accepted, _ = split_by_validity(decode_messages(messages, schema))
    return accepted


def decode_for_storage(messages: DataFrame, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Decode messages, keeping the payload in ``_source`` if accepted, else in ``msg_value``."""
    is_accepted = f"verdict = '{ACCEPTED}'"
    payload_columns = {
        "_source": expr(f"if({is_accepted}, _source, NULL)"),
        "msg_value": expr(f"if({is_accepted}, NULL, msg_value)"),
    }
    return (
        decode_messages(messages, to_storage_schema(schema))
        .drop("_json")
        .withColumns(payload_columns)
    )


def message_quarantine(table: Table) -> Table:
    """Get or create the quarantine table of rejected messages, with raw values and reasons."""
    return table.companion(
        "rejected_messages", f"{SCHEMAS['run_messages']}, reason string"
    )


def with_stored_time(df: DataFrame, timestamp: Column | str | None = None) -> DataFrame:
    """Set ``stored_time`` to ``timestamp`` (default: the batch time), truncated to the second."""
    stored_time = current_timestamp() if timestamp is None else timestamp
    return df.withColumn("stored_time", date_trunc("second", stored_time))


def with_log_id(messages: DataFrame) -> DataFrame:
    """Add a deterministic ``log_id`` to each message.

    The offset is XORed in unhashed, so IDs never collide within a partition, and two partitions
    collide only if their hashes match in all bits above those used by the offsets.
    """
    return messages.withColumn(
        "log_id", expr("xxhash64(topic, msg_partition) ^ msg_offset")
    )


def _filter_by_topics(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return df.filter(col("topic").isin(*topics)) if topics else df
