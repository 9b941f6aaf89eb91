"""Message feed audits: producer data quality and broker delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from runsift.functions.documents import ACCEPTED, MALFORMED
from runsift.functions.times import MICROS, utc_day
from runsift.operators.ordering import with_preceding_aggregates
from runsift.operators.quantiles import cumulative_histogram, percentile
from runsift.schema import LOG_SCHEMA, MAX_RUN_SEC, Schema
from runsift.sources.messages import (
    MESSAGE_ID_COLUMNS,
    decode_accepted_messages,
    decode_messages,
    deduplicate_messages,
)

_PARTITION_KEY = ["topic", "msg_partition"]

# Each broker partition is processed in blocks of about 260,000 offsets.
_OFFSET_BLOCK = "shiftright(msg_offset, 18)"


def message_decode(messages: DataFrame, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Return one row per distinct message, with its validation verdict and typed fields."""
    decoded = decode_messages(deduplicate_messages(messages), schema)
    return decoded.selectExpr(
        *MESSAGE_ID_COLUMNS, "verdict", "bad_fields", *schema.columns
    )


def reject_report(messages: DataFrame, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Return message rejection counts and rates per day, producer and problem."""
    # Also count every message under a null problem to get the producer's daily total.
    problems_expr = f"""CASE verdict WHEN '{ACCEPTED}' THEN array(NULL)
                                WHEN '{MALFORMED}' THEN array(NULL, verdict)
                                ELSE array_append(split(bad_fields, ','), NULL) END"""
    producer_day_window = Window.partitionBy("msg_date", "msg_key")
    return (
        decode_messages(messages, schema)
        .selectExpr(*MESSAGE_ID_COLUMNS, "msg_key", "msg_time", "verdict", "bad_fields")
        .distinct()
        .selectExpr("msg_key", "msg_time", f"explode({problems_expr}) AS problem")
        .groupBy(utc_day("msg_time").alias("msg_date"), "msg_key", "problem")
        .agg(
            expr("count(*) AS rejected_count"),
            expr("min(msg_time) AS first_seen"),
            expr("max(msg_time) AS last_seen"),
        )
        .withColumn("sent_count", F.max("rejected_count").over(producer_day_window))
        .filter("problem IS NOT NULL")
        .selectExpr(
            "msg_date",
            "msg_key",
            "problem",
            "rejected_count",
            "sent_count",
            "rejected_count / sent_count AS reject_share",
            "first_seen",
            "last_seen",
        )
    )


def count_unmapped_fields(
    messages: DataFrame, schema: Schema = LOG_SCHEMA
) -> DataFrame:
    """Count top-level keys in accepted messages that are unmapped and therefore not searchable."""
    json_type_expr = """
        CASE substring_index(schema_of_variant(value), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
    message_columns = (*MESSAGE_ID_COLUMNS, "msg_key", "msg_time")
    return (
        decode_accepted_messages(messages, schema)
        .selectExpr(
            *message_columns,
            "explode(CAST(_json AS map<string, variant>)) AS (field_name, value)",
        )
        .filter(~col("field_name").isin([field.name for field in schema]))
        .selectExpr(*message_columns, "field_name", f"{json_type_expr} AS json_type")
        .distinct()
        .groupBy("field_name", "json_type")
        .agg(
            expr("count(*) AS message_count"),
            expr("count(DISTINCT msg_key) AS producer_count"),
            expr("min(msg_time) AS first_seen"),
            expr("max(msg_time) AS last_seen"),
        )
    )


def producer_clock_skew(messages: DataFrame, tolerance_sec: int = 300) -> DataFrame:
    """Estimate the clock skew of ``_datetime`` per producer and day.

    A log is shipped when its run ends, so the skew is start time plus duration minus shipping
    time. Logs from a clock that runs ahead stay at the top of every newest-first search.
    """
    skew_expr = "unix_seconds(_datetime) + run_sec - unix_seconds(at_timestamp)"
    skews = (
        decode_accepted_messages(messages)
        .filter(f"run_sec BETWEEN 0 AND {MAX_RUN_SEC}")
        .selectExpr(*MESSAGE_ID_COLUMNS, "msg_key", "msg_time", f"{skew_expr} AS skew")
        .filter("skew IS NOT NULL")
        .distinct()
        .withColumn("msg_date", utc_day("msg_time"))
    )
    return (
        cumulative_histogram(skews, ["msg_date", "msg_key"], "skew")
        .groupBy("msg_date", "msg_key")
        .agg(
            expr("sum(frequency) AS message_count"),
            percentile("skew", 50).alias("median_skew_sec"),
            expr(f"sum(if(skew > {tolerance_sec}, frequency, 0)) AS ahead_count"),
            expr(f"sum(if(skew < {-tolerance_sec}, frequency, 0)) AS behind_count"),
        )
    )


def audit_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find contiguous offset ranges that are missing or were delivered more than once."""
    offsets = messages.groupBy(*MESSAGE_ID_COLUMNS).agg(expr("count(*) - 1 AS extra"))
    preceding_aggs = {
        "previous": ("max", "msg_offset"),
        "repeats_before": ("sum", "int(extra > 0)"),
    }
    # Gaps and islands: msg_offset - repeats_before is constant within a redelivered range.
    findings_expr = """stack(2,
        if(previous + 1 < msg_offset, 'missing', NULL),
            msg_offset, previous + 1, try_subtract(msg_offset, 1), 0L,
        if(extra > 0, 'redelivered', NULL),
            msg_offset - coalesce(repeats_before, 0), msg_offset, msg_offset, extra
    ) AS (finding, run, first, last, extra)"""
    return (
        with_preceding_aggregates(
            offsets, _PARTITION_KEY, expr(_OFFSET_BLOCK), ["msg_offset"], preceding_aggs
        )
        .filter("extra > 0 OR previous + 1 < msg_offset")
        .selectExpr(*_PARTITION_KEY, findings_expr)
        .filter("finding IS NOT NULL")
        .groupBy(*_PARTITION_KEY, "finding", "run")
        .agg(
            expr("min(first) AS first_offset"),
            expr("max(last) AS last_offset"),
            expr("sum(extra) AS extra_rows"),
        )
        .selectExpr(
            *_PARTITION_KEY,
            "first_offset",
            "last_offset",
            "finding",
            "last_offset - first_offset + 1 AS offset_count",
            "extra_rows",
        )
    )


def audit_late_messages(
    messages: DataFrame, delays_sec: Sequence[int] = (10, 60, 600, 3600, 86400)
) -> DataFrame:
    """Count messages per partition whose lateness exceeds each threshold in ``delays_sec``.

    Lateness is measured against the maximum timestamp at any earlier offset.
    """
    timestamps = messages.selectExpr(
        *MESSAGE_ID_COLUMNS, "unix_micros(msg_time) AS time"
    ).distinct()
    preceding_aggs = {"newest": ("max", "time")}
    late_counts_expr = ", ".join(
        f"struct({delay} AS delay_sec, count_if(lateness > {delay * MICROS}) AS late_count)"
        for delay in delays_sec
    )
    return (
        with_preceding_aggregates(
            timestamps,
            _PARTITION_KEY,
            expr(_OFFSET_BLOCK),
            ["msg_offset"],
            preceding_aggs,
        )
        .selectExpr(*_PARTITION_KEY, "greatest(newest - time, 0) AS lateness")
        .groupBy(*_PARTITION_KEY)
        .agg(
            expr(f"array({late_counts_expr}) AS late_counts"),
            expr("count(*) AS message_count"),
            expr(f"max(lateness) / {MICROS} AS max_late_sec"),
        )
        .selectExpr(
            *_PARTITION_KEY, "inline(late_counts)", "message_count", "max_late_sec"
        )
    )
