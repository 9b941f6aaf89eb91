"""Reprocess quarantined messages with a more permissive schema."""

from __future__ import annotations

from runsift.functions.documents import split_by_validity
from runsift.rules.classify import classify, ranked_matcher
from runsift.schema import ISO_TIME_PATTERN, LOG_SCHEMA, Schema
from runsift.session import cached
from runsift.sources.log_table import with_stored_date
from runsift.sources.messages import (
    MESSAGE_ID_COLUMNS,
    decode_for_storage,
    message_quarantine,
    with_stored_time,
    with_log_id,
)
from runsift.sources.table import Table


def replay_quarantine(
    logs: Table,
    rules: Table,
    time_pattern: str = ISO_TIME_PATTERN,
    schema: Schema = LOG_SCHEMA,
    extended: bool = False,
) -> None:
    """Revalidate quarantined messages, allowing ``time_pattern``, and move valid ones to ``logs``.

    Recovered logs use their message time as ``stored_time`` and are classified. Invalid messages
    stay quarantined with updated reasons. Logs are written first, skipping those already stored, so
    a retry after a failure at any point neither loses nor duplicates records.
    """
    quarantine = message_quarantine(logs)
    folders = quarantine.version().folders
    quarantined_df = quarantine.read(folders).drop("reason")
    with cached(
        decode_for_storage(quarantined_df, schema.accepting_times(time_pattern))
    ) as decoded_df:
        valid_df, rejected_df = split_by_validity(decoded_df)
        recovered_df = with_stored_date(
            with_log_id(with_stored_time(valid_df, "msg_time"))
        )
        existing_ids = logs.scan(logs.stored_days_in(recovered_df)).select(
            *MESSAGE_ID_COLUMNS
        )
        matcher = ranked_matcher(rules.scan(), schema=schema, extended=extended)
        logs.append(
            classify(
                recovered_df.join(existing_ids, list(MESSAGE_ID_COLUMNS), "anti"),
                matcher,
            )
        )
        quarantine.replace(folders, rejected_df)
