"""Evaluate a batch of ranking requests in a single scan of the logs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, unix_micros, when

from runsift.functions.convert import parse_datetime_sec
from runsift.functions.times import MICROS
from runsift.operators.aggregations import bucket_order, unpivot_fields, rank_sum
from runsift.operators.intervals import join_points_to_ranges
from runsift.operators.lookup import LookupTable
from runsift.operators.topk import DEFAULT_SIZE, top_per_group
from runsift.schema import LOG_SCHEMA
from runsift.session import checkpoint, checkpoint_and_measure

logger = logging.getLogger(__name__)

# Sentinel for an unbounded range endpoint, in epoch microseconds.
_UNBOUNDED = 2**61

# Number of 32-second cells per block. An interval spans at most one block, about nine hours.
_CELLS_PER_BLOCK = 1024


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's bounds ``low`` and ``high``, its ``size`` and a ``reason`` if invalid."""
    allowed_fields = ", ".join(f"'{name}'" for name in LOG_SCHEMA.keywords)
    reason_expr = rf"""
        CASE WHEN group_field IS NULL OR group_field NOT IN ({allowed_fields})
                 THEN 'group_field is not a keyword field'
             WHEN low IS NULL THEN 'range_from is not a time written yyyy-MM-dd HH:mm:ss'
             WHEN high IS NULL THEN 'range_to is not a time written yyyy-MM-dd HH:mm:ss'
             WHEN bucket_limit NOT RLIKE r'\A\d{{1,9}}\z' THEN 'bucket_limit is not 1 to 9 digits'
        END"""

    def parse_bound(column: str, default: int) -> Column:
        return when(isnull(column), default).otherwise(
            unix_micros(parse_datetime_sec(col(column)))
        )

    return requests.withColumns(
        {
            "low": parse_bound("range_from", -_UNBOUNDED),
            "high": parse_bound("range_to", _UNBOUNDED),
        }
    ).selectExpr(
        "*",
        f"coalesce(try_cast(bucket_limit AS int), {DEFAULT_SIZE}) AS size",
        f"{reason_expr} AS reason",
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, each with a ``reason``."""
    return (
        validate_requests(requests)
        .filter("reason IS NOT NULL")
        .select(*requests.columns, "reason")
    )


def report_invalid_requests(requests: DataFrame, path: str) -> dict[str, int]:
    """Write :func:`invalid_requests` as JSON to a new folder; log and return counts per reason."""
    invalid = invalid_requests(requests)
    invalid.write.json(path)
    counts = dict(invalid.groupBy("reason").count().collect())
    for reason, count in sorted(counts.items()):
        logger.warning(
            "%d ranking requests are invalid, see %s: %s", count, path, reason
        )
    return counts


def answer_requests(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top buckets for each valid request, using its field, time range and size.

    Request bounds split time into disjoint intervals, each fully inside or outside any request's
    range. Logs are pre-aggregated per interval, so only the aggregates are replicated per request.
    """
    valid_requests, request_stats = checkpoint_and_measure(
        validate_requests(requests)
        .filter("reason IS NULL AND size > 0")
        .selectExpr("request_id", "group_field AS field_name", "low", "high", "size"),
        fields="collect_set(field_name)",
        low="coalesce(min(low), 0)",
        high="coalesce(max(high), -1)",
        size="coalesce(max(size), 1)",
    )
    range_expr = f"timestamp_micros({request_stats['low']}) AND timestamp_micros({request_stats['high']})"
    logs_in_range = logs.filter(f"stored_time BETWEEN {range_expr}")
    fields = sorted(request_stats["fields"]) or LOG_SCHEMA.keywords
    interval_counts = (
        unpivot_fields(
            _with_interval_start(logs_in_range, valid_requests),
            fields,
            "point",
            "run_sec",
        )
        .groupBy("field_name", "point", "bucket_key")
        .agg(expr("count(*) AS logs"), expr("sum(run_sec) AS run_sec"))
    )
    counts = checkpoint(
        join_points_to_ranges(interval_counts, valid_requests, "field_name")
        .groupBy("request_id", "size", "bucket_key")
        .agg(expr("sum(logs) AS doc_count"), rank_sum())
    )
    totals = LookupTable.of(
        counts.groupBy("request_id").agg(expr("sum(doc_count) AS total_hits"))
    )
    buckets = counts.filter("bucket_key IS NOT NULL")
    order = bucket_order("bucket_key")
    ranked_buckets = top_per_group(
        buckets, ["request_id"], order, request_stats["size"], "bucket_rank"
    )
    return totals.join(
        ranked_buckets.filter("bucket_rank <= size"), "request_id"
    ).select(
        "request_id", "bucket_rank", "bucket_key", "doc_count", "rank_sum", "total_hits"
    )


def _with_interval_start(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``point``: the latest request boundary or block start at or before ``stored_time``.

    Bounds are whole seconds, so a timestamp can be reduced to a *tick*: twice its epoch second,
    plus one if it has a fractional part. Each 64-tick cell stores a bitmask of its boundaries and
    the last preceding boundary, so each log needs one lookup regardless of the number of requests.
    """
    block_mask = _CELLS_PER_BLOCK - 1
    next_cell_expr = f"lead(first_cell) OVER (PARTITION BY first_cell | {block_mask} ORDER BY first_cell)"
    cells = LookupTable.of(
        requests.selectExpr(
            f"explode(array(low DIV {MICROS} * 2, high DIV {MICROS} * 2 + 1)) tick"
        )
        .groupBy(expr("shiftright(tick, 6) AS first_cell"))
        .agg(
            expr("bit_or(shiftleft(1L, int(tick & 63))) AS edges"),
            expr("max(tick) AS last"),
        )
        .selectExpr(
            "*",
            f"coalesce({next_cell_expr} - 1, first_cell | {block_mask}) AS last_cell",
            f"lag(last) OVER (PARTITION BY first_cell | {block_mask} ORDER BY first_cell) AS before",
        )
        .selectExpr("*", "explode(sequence(first_cell, last_cell)) AS cell")
        .selectExpr(
            "cell",
            "if(cell = first_cell, edges, 0L) AS edges",
            "if(cell = first_cell, before, last) AS edge_before",
        )
    )
    tick_expr = (
        f"unix_seconds(stored_time) * 2 + int(unix_micros(stored_time) % {MICROS} != 0)"
    )
    logs_with_cell = logs.selectExpr("*", f"{tick_expr} AS tick").selectExpr(
        "*", "shiftright(tick, 6) AS cell"
    )
    # Shift the log's tick to the top bit; leading zeros then count ticks since the last boundary.
    boundary_expr = (
        "tick - 64 + length(bin(nullif(shiftleft(edges, 63 - int(tick & 63)), 0)))"
    )
    start_expr = f"coalesce({boundary_expr}, edge_before, shiftleft(cell & ~{block_mask}, 6)) AS start"
    return (
        cells.join(logs_with_cell, "cell", "left")
        .selectExpr("*", start_expr)
        .selectExpr("*", f"shiftright(start, 1) * {MICROS} + (start & 1) AS point")
    )
