"""Backfill the log table from archived messages in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from runsift.functions.documents import split_by_validity
from runsift.maintenance.corrections import RUN_KEY
from runsift.rules.classify import classify, ranked_matcher
from runsift.schema import LOG_SCHEMA, Schema, to_storage_schema
from runsift.session import checkpoint_and_measure
from runsift.sources.datasets import SCHEMAS, read_parquet
from runsift.sources.log_table import append_logs, get_or_create_log_table
from runsift.sources.messages import (
    MESSAGE_ID_COLUMNS,
    decode_for_storage,
    message_quarantine,
    with_stored_time,
    with_log_id,
)
from runsift.sources.table import Table
from runsift.streaming.ledger import DeliveryLedger


def backfill_logs(
    spark: SparkSession,
    message_folder: str,
    rule_table: str,
    log_table: str,
    schema: Schema = LOG_SCHEMA,
    extended: bool = False,
) -> DataFrame:
    """Insert archived runs missing from the log table, and return the inserted rows as stored.

    Each missing run is inserted once, using its earliest message and that message's timestamp.
    Messages stored or quarantined here are marked as delivered, so ingest jobs will skip them.
    """
    table = get_or_create_log_table(spark, log_table, schema)
    messages = read_parquet(spark, message_folder, SCHEMAS["run_messages"])
    decoded, bounds = checkpoint_and_measure(
        decode_for_storage(messages, schema),
        first="coalesce(unix_micros(min(at_timestamp)), 0)",
        last="coalesce(unix_micros(max(at_timestamp)), 0)",
    )
    valid, rejected = split_by_validity(decoded)
    message_quarantine(table).append_missing(rejected.distinct(), MESSAGE_ID_COLUMNS)

    value_columns = [
        column for column in to_storage_schema(schema).columns if column not in RUN_KEY
    ]
    message_fields = ", ".join(
        ["msg_time", *MESSAGE_ID_COLUMNS, *value_columns, "_source"]
    )
    # A struct join key is null-safe and lets the join reuse the partitioning of both aggregations.
    run_key = struct(*RUN_KEY).alias("run")
    runs = valid.groupBy(run_key).agg(
        expr(f"min(struct({message_fields})) AS earliest")
    )
    # An archive usually covers a short period, so restrict the scan to its time range.
    time_range = (
        f"timestamp_micros({bounds['first']}) AND timestamp_micros({bounds['last']})"
    )
    time_filter = f"at_timestamp IS NULL OR at_timestamp BETWEEN {time_range}"
    existing = table.scan().filter(time_filter)
    missing = runs.join(
        existing.select(run_key).distinct().hint("merge"), "run", "anti"
    )

    logs = with_log_id(
        with_stored_time(missing.select("run.*", "earliest.*"), "msg_time")
    )
    matcher = ranked_matcher(
        Table(spark, rule_table).scan(), schema=schema, extended=extended
    )
    inserted = append_logs(classify(logs, matcher), table)

    # Check against the table so that a retry also marks rows from an attempt that failed here.
    delivered = valid.join(
        table.scan().filter(time_filter), list(MESSAGE_ID_COLUMNS), "semi"
    )
    DeliveryLedger.of_messages(table).record(
        delivered.unionByName(rejected.drop("reason"))
    )
    return table.read(inserted)
