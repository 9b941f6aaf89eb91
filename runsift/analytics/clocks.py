"""Correct run timestamps for host clock skew, using the broker's clock as the reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc,
    expr,
    last,
    lower,
    sort_array,
    trim,
)

from runsift.functions.times import SLOT, period_number
from runsift.operators.lookup import LookupTable
from runsift.operators.quantiles import cumulative_histogram, percentile
from runsift.session import checkpoint
from runsift.sources.messages import MESSAGE_ID_COLUMNS, decode_accepted_messages

# The time_type of a record whose timestamp was assigned by the broker.
_LOG_APPEND_TIME = 1


def clock_corrected_runs(
    messages: DataFrame, window_radius: int = 3, tolerance_sec: int = 30
) -> DataFrame:
    """Return accepted messages with ``clock_offset_sec`` and corrected start and shipping times.

    A host's offset from the broker is measured per ten-minute slot of the host's clock. A rolling
    median over ``window_radius`` measured slots on either side tracks clock drift and jumps while
    ignoring delayed messages and isolated bad timestamps. An offset within ``tolerance_sec`` is
    treated as shipping latency and set to 0. If the host or shipping time is missing, or the host
    has no broker-timestamped records, the offset is null and the timestamps are unchanged.
    Host names are trimmed and lowercased.
    """
    offset_expr = "unix_seconds(at_timestamp) - unix_seconds(msg_time)"
    runs = checkpoint(
        decode_accepted_messages(messages)
        .select(
            *MESSAGE_ID_COLUMNS,
            lower(trim("msg_key")).alias("host_name"),
            "run_file",
            "_datetime",
            "at_timestamp",
            period_number("at_timestamp", SLOT).alias("slot"),
            expr(f"if(time_type = {_LOG_APPEND_TIME}, {offset_expr}, NULL) AS lead"),
        )
        .distinct()
    )
    offsets = _smoothed_clock_offsets(
        runs.dropna(subset=["host_name", "slot"]), window_radius
    ).selectExpr(
        "host_name",
        "slot",
        f"if(abs(lead) <= {tolerance_sec}, 0, lead) AS clock_offset_sec",
    )
    correction_expr = "coalesce(clock_offset_sec, 0) * INTERVAL 1 SECOND"
    return (
        LookupTable.of(offsets)
        .join(runs, ["host_name", "slot"], "left")
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "host_name",
            "run_file",
            "clock_offset_sec",
            f"_datetime - {correction_expr} AS started_at",
            f"at_timestamp - {correction_expr} AS shipped_at",
        )
    )


def _smoothed_clock_offsets(runs: DataFrame, window_radius: int) -> DataFrame:
    """Return the rolling median ``lead`` per host and slot; forward-fill, then backfill gaps."""
    slot_keys = ["host_name", "slot"]
    asc_window = Window.partitionBy("host_name").orderBy("slot")
    desc_window = Window.partitionBy("host_name").orderBy(desc("slot"))
    window_offsets = sort_array(
        collect_list("lead").over(asc_window.rowsBetween(-window_radius, window_radius))
    )
    smoothed_offsets = (
        cumulative_histogram(runs.filter("lead IS NOT NULL"), slot_keys, "lead")
        .groupBy(slot_keys)
        .agg(percentile("lead", 50).alias("lead"))
        .withColumn("around", window_offsets)
        .selectExpr(*slot_keys, "around[int(size(around) / 2)] AS lead")
    )
    fill_values = [
        last("lead", ignorenulls=True).over(window)
        for window in (asc_window, desc_window)
    ]
    slots = runs.select(slot_keys).distinct().join(smoothed_offsets, slot_keys, "left")
    return slots.withColumn("lead", coalesce(*fill_values))
