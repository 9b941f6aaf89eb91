"""Streaming sessionization and producer inactivity detection, supporting out-of-order events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead
from pyspark.sql.streaming import StreamingQuery

from runsift.functions.predicates import must_not_filter, terms_filter
from runsift.functions.times import DAY, HOUR, MICROS, MINUTE, period_number, utc_day
from runsift.operators.intervals import sessionize_spans
from runsift.schema import EXTENDED_LOG_SCHEMA, LOCAL_ADDRESSES
from runsift.session import cached, checkpoint
from runsift.sources.table import BatchId, Table
from runsift.streaming.runner import start_foreach_batch

SESSIONS_SCHEMA = (
    "client_ip string, session_start timestamp, session_end timestamp, run_count bigint, "
    "file_count bigint, run_sec_sum bigint, first_file string, first_log_id bigint, end_date date"
)
# One row per session and program, so row size stays bounded as a session grows.
_SESSION_FILES_SCHEMA = (
    "client_ip string, session_start timestamp, run_file string, start_date date"
)
SILENCES_SCHEMA = (
    "msg_key string, silent_from timestamp, silent_until timestamp, silent_sec bigint"
)
_ACTIVE_SPANS_SCHEMA = "msg_key string, first_time timestamp, last_time timestamp"


def stream_client_sessions(
    logs: DataFrame,
    path: str,
    checkpoint: str,
    max_gap_sec: int = 30 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize logs per external client. Late logs can extend a session or merge two sessions.

    Each batch writes only the changed sessions and their newly seen programs.
    """
    session_key = ["client_ip", "session_start"]
    sessions = Table.ensure(
        logs.sparkSession, path, SESSIONS_SCHEMA, "end_date", session_key
    )
    files = sessions.companion("files", _SESSION_FILES_SCHEMA, "start_date")
    process_batch = partial(
        _update_sessions, sessions=sessions, files=files, max_gap_sec=max_gap_sec
    )
    is_local = terms_filter("client_ip", LOCAL_ADDRESSES, EXTENDED_LOG_SCHEMA)
    runs = (
        logs.dropna(subset=["client_ip", "at_timestamp"])
        .filter(must_not_filter(is_local))
        .select("log_id", "client_ip", "at_timestamp", "run_file", "run_sec")
    )
    return start_foreach_batch(runs, process_batch, checkpoint, every)


def stream_producer_silence(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    max_quiet_sec: int = 3 * HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Track periods in which a host sent no messages, including ongoing ones.

    State is one row per continuous span of activity, so it grows with the number of gaps rather
    than the number of messages.
    """
    silences = Table.ensure(messages.sparkSession, path, SILENCES_SCHEMA)
    active_spans = silences.companion("alive", _ACTIVE_SPANS_SCHEMA)
    bounds = (
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
    )

    def merge_spans(spans: DataFrame) -> DataFrame:
        sessionized = sessionize_spans(spans, "msg_key", max_quiet_sec)
        return sessionized.groupBy("msg_key", "chain_start").agg(*bounds)

    def process_batch(df: DataFrame, batch: BatchId) -> None:
        slot = period_number("first_time", max_quiet_sec).alias("slot")
        active_spans.merge(
            df.groupBy("msg_key", slot).agg(*bounds).drop("slot"), merge_spans, batch
        )
        silences.rewrite(
            lambda _: _detect_silences(active_spans.scan(), max_quiet_sec), None, batch
        )

    # Messages with a null key belong to no host, but still advance the stream's event time.
    events = messages.selectExpr(
        "msg_key", "msg_time AS first_time", "msg_time AS last_time"
    )
    return start_foreach_batch(events, process_batch, checkpoint, every)


def _update_sessions(
    runs: DataFrame, batch: BatchId, sessions: Table, files: Table, max_gap_sec: int
) -> None:
    """Upsert the sessions affected by a micro-batch.

    Programs are committed first: a replay produces the same counts even if they are already stored.
    """
    if sessions.version().has(batch):
        return
    with cached(_aggregate_by_slot(runs, max_gap_sec)) as batch_slots:
        spans = checkpoint(_sessionize_slots(sessions, batch_slots, max_gap_sec))
        programs = checkpoint(_get_session_programs(spans, files, batch_slots))
    files.append(programs.filter("is_new"), batch)
    sessions.append(_build_session_changes(spans, programs), batch)
    files.fold()
    sessions.fold()


def _aggregate_by_slot(runs: DataFrame, max_gap_sec: int) -> DataFrame:
    """Pre-aggregate runs by client, time slot and program.

    A slot is no longer than the session gap, so a client's runs in one slot always share a session.
    """
    slot = period_number("at_timestamp", max_gap_sec).alias("slot")
    return runs.groupBy("client_ip", slot, "run_file").agg(
        expr("min(at_timestamp) AS first_time"),
        expr("max(at_timestamp) AS last_time"),
        expr("count(*) AS run_count"),
        expr("sum(run_sec) AS run_sec_sum"),
        expr("min(struct(at_timestamp, log_id, run_file)) AS first_run"),
    )


def _aggregate_session_parts(spans: DataFrame, *group_keys: str) -> DataFrame:
    return spans.groupBy("client_ip", *group_keys).agg(
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
        expr("sum(run_count) AS run_count"),
        expr("coalesce(sum(run_sec_sum), 0) AS run_sec_sum"),
        expr("min(first_run) AS first_run"),
    )


def _sessionize_slots(
    sessions: Table, batch_slots: DataFrame, max_gap_sec: int
) -> DataFrame:
    """Sessionize the batch's slots together with stored sessions within the session gap.

    Rows from stored sessions have a null ``slot``.
    """
    gap = f"INTERVAL {max_gap_sec} SECONDS"
    lookup_ranges = batch_slots.groupBy(
        expr("client_ip AS caller"), utc_day("first_time")
    ).agg(
        expr(f"min(first_time) - {gap} AS low"), expr(f"max(last_time) + {gap} AS high")
    )
    days = sessions.version().days
    min_day = (
        lookup_ranges.select(period_number(F.min("low"), DAY)).first()[0]
        if days
        else None
    )
    candidates = sessions.scan(
        [] if min_day is None else [day for day in days if day >= min_day]
    )
    overlaps = expr(
        "client_ip = caller AND session_end >= low AND session_start <= high"
    )
    reopened = candidates.join(lookup_ranges, overlaps, "semi").selectExpr(
        "client_ip",
        "session_start AS first_time",
        "session_end AS last_time",
        "run_count",
        "run_sec_sum",
        "struct(session_start AS at_timestamp, first_log_id AS log_id, first_file AS run_file)"
        " AS first_run",
    )
    spans = _aggregate_session_parts(batch_slots, "slot").unionByName(
        reopened, allowMissingColumns=True
    )
    return sessionize_spans(spans, "client_ip", max_gap_sec)


def _get_session_programs(
    spans: DataFrame, files: Table, batch_slots: DataFrame
) -> DataFrame:
    """Return each session's programs, flagging those not yet stored under its start time."""
    reopened = spans.filter("slot IS NULL").withColumns(
        {"session_start": col("first_time"), "start_date": utc_day("first_time")}
    )
    columns = ["client_ip", "chain_start", "run_file"]
    stored_programs = (
        files.scan(files.stored_days_in(reopened))
        .join(reopened, ["client_ip", "session_start"])
        .selectExpr(*columns, "session_start != chain_start AS is_new")
    )
    batch_programs = batch_slots.join(spans, ["client_ip", "slot"]).selectExpr(
        *columns, "true"
    )
    return (
        stored_programs.union(batch_programs)
        .filter("run_file IS NOT NULL")
        .groupBy("client_ip", expr("chain_start AS session_start"), "run_file")
        .agg(expr("bool_and(is_new) AS is_new"))
        .withColumn("start_date", utc_day("session_start"))
    )


def _build_session_changes(spans: DataFrame, programs: DataFrame) -> DataFrame:
    """Build session upserts, plus tombstones for sessions whose start time or end date changed."""
    bounds = {
        "session_start": col("first_time"),
        "session_end": col("last_time"),
        "end_date": utc_day("last_time"),
    }
    session_key = ["client_ip", "session_start"]
    upserts = _aggregate_session_parts(spans, "chain_start").withColumns(bounds)
    tombstones = (
        spans.filter("slot IS NULL")
        .withColumns(bounds)
        .join(upserts, [*session_key, "end_date"], "anti")
        .selectExpr(*session_key, "end_date", "true AS _deleted")
    )
    return (
        upserts.join(programs.groupBy(session_key).count(), session_key, "left")
        .selectExpr(
            "*",
            "coalesce(count, 0) AS file_count",
            "first_run.run_file AS first_file",
            "first_run.log_id AS first_log_id",
        )
        .unionByName(tombstones, allowMissingColumns=True)
    )


def _detect_silences(spans: DataFrame, max_quiet_sec: int) -> DataFrame:
    max_event_time = spans.selectExpr("max(last_time)").scalar()
    next_start = lead("first_time").over(
        Window.partitionBy("msg_key").orderBy("first_time")
    )
    return (
        spans.filter("msg_key IS NOT NULL")
        .withColumns({"silent_until": next_start, "now": max_event_time})
        .selectExpr(
            "*", "unix_micros(nvl(silent_until, now)) - unix_micros(last_time) AS quiet"
        )
        .filter(f"quiet > {max_quiet_sec * MICROS}")
        .selectExpr(
            "msg_key",
            "last_time AS silent_from",
            "silent_until",
            f"quiet DIV {MICROS} AS silent_sec",
        )
    )
