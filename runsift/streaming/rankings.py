"""Streaming top-K ranking of the most frequently run programs per ten-minute slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from runsift.functions.times import DAY, SLOT, period_number, slot_start
from runsift.operators.aggregations import bucket_order
from runsift.operators.topk import DEFAULT_SIZE, top_per_group
from runsift.sources.datasets import SCHEMAS
from runsift.sources.log_table import append_logs
from runsift.sources.table import BatchId, Table
from runsift.streaming.runner import start_foreach_batch
from runsift.streaming.slots import SlotMetrics, SlotTotals

SLOT_RANKING_SCHEMA = (
    "slot_start timestamp, bucket_rank int, run_file string, doc_count bigint, rank_sum double, "
    "slot_date date"
)

_LAST_CLOSED = "last closed slot"
_MIN_SLOT_SENTINEL = -(2**40)


def stream_window_rank(
    logs: DataFrame,
    path: str,
    checkpoint: str,
    size: int = DEFAULT_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that incrementally updates the ranking for each slot.

    Counts are stored for all programs, since late data can move any of them into the top K.
    """
    key_cols = ["slot_start", "bucket_rank"]
    totals = _get_slot_totals(
        Table.ensure(
            logs.sparkSession, path, SLOT_RANKING_SCHEMA, "slot_date", key_cols
        )
    )
    ranking = SlotMetrics(totals, lambda totals_df: _rank_within_slots(totals_df, size))
    return start_foreach_batch(_runs(logs), ranking.update, checkpoint, every)


def rank_closed_slots(
    logs: DataFrame,
    path: str,
    checkpoint: str,
    delay_slots: int = 1,
    size: int = DEFAULT_SIZE,
) -> Table:
    """Aggregate all available logs in a stream, then append rankings for newly closed slots.

    Intended to run on a schedule. Unlike :func:`stream_window_rank`, the output is append-only,
    which suits consumers that read each ranking once. A slot closes when ``delay_slots`` full
    slots separate it from the latest log that is not future-dated. A log is late only if a
    previous run closed its slot, regardless of micro-batch boundaries. Late logs are written to
    :func:`late_logs_table`.
    """
    ranking_table = Table.ensure(
        logs.sparkSession, path, SLOT_RANKING_SCHEMA, "slot_date"
    )
    totals = _get_slot_totals(ranking_table)
    late_table = late_logs_table(ranking_table)
    last_closed_slot = ranking_table.version().batches.get(
        _LAST_CLOSED, _MIN_SLOT_SENTINEL
    )
    is_late = period_number("stored_time", SLOT) <= last_closed_slot

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        append_logs(batch_df.filter(is_late), late_table, batch_id)
        totals.append(totals.add_up(_runs(batch_df.filter(~is_late))), batch_id)

    start_foreach_batch(
        logs.filter("run_file IS NOT NULL"), process_batch, checkpoint
    ).awaitTermination()

    open_days = [
        day
        for day in totals.table.version().days
        if day >= last_closed_slot * SLOT // DAY
    ]
    slot = period_number("slot_start", SLOT)
    pending_df = totals.table.scan(open_days).filter(slot > last_closed_slot)
    (latest_slot,) = (
        pending_df.filter("slot_start <= current_timestamp()")
        .select(F.max(slot))
        .first()
    )
    if latest_slot is not None:
        cutoff_slot = latest_slot - delay_slots - 1
        closed_df = totals.add_up(pending_df.filter(slot <= cutoff_slot))
        ranking_table.append(
            _rank_within_slots(closed_df, size), BatchId(_LAST_CLOSED, cutoff_slot)
        )
    return ranking_table


def late_logs_table(ranking_table: Table) -> Table:
    """Return the table of logs that arrived after :func:`rank_closed_slots` closed their slots."""
    return ranking_table.companion(
        "late", f"{SCHEMAS['run_logs']}, stored_date date", "stored_date"
    )


def _get_slot_totals(ranking_table: Table) -> SlotTotals:
    return SlotTotals(
        ranking_table, by="run_file string", sum="doc_count bigint, rank_sum bigint"
    )


def _runs(logs: DataFrame) -> DataFrame:
    return logs.dropna(subset=["stored_time", "run_file"]).select(
        slot_start("stored_time").alias("slot_start"),
        "run_file",
        expr("1 AS doc_count"),
        expr("coalesce(run_sec, 0) AS rank_sum"),
    )


def _rank_within_slots(totals_df: DataFrame, size: int) -> DataFrame:
    return top_per_group(
        totals_df, ["slot_start"], bucket_order("run_file"), size, "bucket_rank"
    )
