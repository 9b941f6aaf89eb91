"""Tables with one row per document or program, updated incrementally from the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from runsift.functions.times import utc_day
from runsift.sources.messages import MESSAGE_ID_COLUMNS, decode_accepted_messages
from runsift.sources.table import Table
from runsift.streaming.runner import start_stateful_stream

DOCUMENTS_SCHEMA = (
    "msg_key string, log_doc string, run_file string, at_timestamp timestamp, run_sec int, "
    "topic string, msg_partition int, msg_offset bigint, shipped_date date"
)
PROGRAM_STATUS_SCHEMA = (
    "run_file string, last_shipped timestamp, last_title string, last_run_sec int, "
    "run_count bigint, run_sec_sum bigint"
)


def stream_resend_dedupe(
    messages: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and store each producer's documents, with no time limit on resends.

    State is one digest per document, and each batch looks up only its own digests.
    """
    documents = Table.ensure(
        messages.sparkSession, path, DOCUMENTS_SCHEMA, "shipped_date"
    )
    # The length prefix marks the key/document boundary and distinguishes null from empty keys.
    digest_expr = (
        "unhex(sha2(concat_ws(' ', string(length(msg_key)), msg_key, log_doc), 256))"
    )
    deduplicated = (
        decode_accepted_messages(messages)
        .withColumns(
            {"log_doc": col("_source"), "shipped_date": utc_day("at_timestamp")}
        )
        .selectExpr(*documents.schema.names, f"{digest_expr} AS digest")
        .dropDuplicates(["digest"])
    )
    return start_stateful_stream(deduplicated, documents, checkpoint, every)


def stream_program_status(
    messages: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each program's latest run and running totals, writing only programs with new runs."""
    status_table = Table.ensure(
        messages.sparkSession, path, PROGRAM_STATUS_SCHEMA, key=["run_file"]
    )
    run_columns = [
        "at_timestamp",
        "msg_time",
        *MESSAGE_ID_COLUMNS,
        "run_title",
        "run_sec",
    ]
    updates = (
        decode_accepted_messages(messages)
        .filter("run_file IS NOT NULL")
        .select("run_file", *run_columns)
        .dropDuplicates(list(MESSAGE_ID_COLUMNS))
        .groupBy("run_file")
        .agg(
            F.max(struct(*run_columns)).alias("latest"),
            expr("count(*) AS run_count"),
            expr("coalesce(sum(run_sec), 0) AS run_sec_sum"),
        )
        .selectExpr(
            "*",
            "latest.at_timestamp AS last_shipped",
            "latest.run_title AS last_title",
            "latest.run_sec AS last_run_sec",
        )
    )
    return start_stateful_stream(updates, status_table, checkpoint, every)
