"""Tests for table storage and maintenance jobs, including idempotency and failure recovery."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from runsift.functions.predicates import match_all, range_filter
from runsift.functions.times import to_epoch_day
from runsift.maintenance import backfill, corrections, housekeeping
from runsift.maintenance.replay import replay_quarantine
from runsift.maintenance.vacuum import find_unused_folders, vacuum
from runsift.rules.uploads import rule_load, upload_quarantine
from runsift.sources.bulk import bulk_export, read_bulk
from runsift.sources.log_table import append_logs, read_log_table, create_log_table
from runsift.sources.messages import message_quarantine
from runsift.sources.rule_table import create_rule_table
from runsift.sources.table import ConcurrentChangeError, Table
from tests.support import (
    create_arrow_table,
    create_df,
    message,
    rule,
    settings,
    collect_sorted_tuples,
    parse_utc,
)

MARCH_1 = to_epoch_day("2021-03-01")
MARCH_20 = to_epoch_day("2021-03-20")


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failure."""


def stop(*_):
    raise SimulatedJobFailure


def create_logs_for_days(spark, days_by_id):
    rows = [
        {
            "log_id": n,
            "run_sec": n,
            "stored_time": day and parse_utc(f"2021-03-{day:02} 12:00:00"),
        }
        for n, day in days_by_id.items()
    ]
    return create_df(spark, "run_logs", rows)


def ids(table):
    return [log_id for (log_id,) in collect_sorted_tuples(table.scan(), "log_id")]


@pytest.fixture
def table(spark, tmp_path):
    log_table = create_log_table(spark, f"{tmp_path}/logs")
    append_logs(
        create_logs_for_days(spark, {1: 1, 2: 1, 3: 20, 4: None}), log_table, "first"
    )
    return log_table


def test_new_table_is_empty_with_expected_schema(spark, tmp_path):
    create_log_table(spark, f"{tmp_path}/new")
    logs = read_log_table(spark, f"{tmp_path}/new")
    assert logs.count() == 0
    assert {("run_sec", "int"), ("at_timestamp", "timestamp")} <= set(logs.dtypes)
    with pytest.raises(FileNotFoundError):
        read_log_table(spark, f"{tmp_path}/elsewhere")


def test_create_rejects_existing_table_and_batch_replay_is_idempotent(spark, table):
    with pytest.raises(FileExistsError):
        create_log_table(spark, table.path)
    for _ in range(2):
        append_logs(create_logs_for_days(spark, {5: 1}), table, "second")
    assert ids(table) == [1, 2, 3, 4, 5]


def test_uncommitted_write_is_not_visible(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "_commit", stop)
        append_logs(create_logs_for_days(spark, {5: 1}), table, "second")
    assert ids(table) == [1, 2, 3, 4]
    append_logs(create_logs_for_days(spark, {5: 1}), table, "second")
    assert ids(table) == [1, 2, 3, 4, 5]


def test_rewrite_preserves_concurrent_append_but_fails_on_concurrent_rewrite(
    spark, table
):
    def transform_with_concurrent_append(df):
        append_logs(create_logs_for_days(spark, {5: 1}), table)
        return df.filter("log_id != 1")

    def transform_with_concurrent_rewrite(df):
        table.rewrite(lambda other_df: other_df.filter("log_id != 2"))
        return df

    table.rewrite(transform_with_concurrent_append)
    with pytest.raises(ConcurrentChangeError):
        table.rewrite(transform_with_concurrent_rewrite)
    assert ids(table) == [3, 4, 5]


def test_delete_rewrites_only_partitions_with_matches(table):
    snapshot = table.scan()
    original_version = table.version()
    assert corrections.delete_by_query(table, range_filter("run_sec", to=1)).total == 1
    assert corrections.delete_by_query(table, range_filter("run_sec", to=1)).total == 0
    assert ids(table) == [2, 3, 4]
    assert find_unused_folders(table) == table.locate(
        original_version.folders_of([MARCH_1])
    )
    assert snapshot.count() == 4


def test_upsert_moves_rows_between_partitions_and_is_idempotent(spark, table):
    updated_doc = json.dumps({"stored_time": "2021-03-01 00:00:00"})
    writes = [(1, "index", 3, updated_doc), (2, "delete", 4, None)]
    writes += [(3, "index", 1, "{"), (4, "drop", 2, None)]
    for _ in range(2):
        corrections.upsert_logs(table, create_df(spark, "log_writes", writes))
    assert ids(table) == [1, 2, 3]
    assert table.version().days == {MARCH_1}
    assert collect_sorted_tuples(
        corrections.get_quarantine_table(table).scan(), "write_id", "reason"
    ) == [
        (3, "malformed"),
        (4, "unknown write_kind"),
    ]


def test_upsert_ignores_stale_writes(spark, table):
    newer_writes = [
        (9, "index", 1, '{"run_sec": 90}'),
        (8, "delete", 2, None),
        (7, "index", 3, "{}"),
    ]
    stale_writes = [
        (3, "index", 1, '{"run_sec": 30}'),
        (2, "index", 2, "{}"),
        (1, "delete", 3, None),
    ]
    for writes in (newer_writes, stale_writes):
        corrections.upsert_logs(table, create_df(spark, "log_writes", writes))
    assert collect_sorted_tuples(table.scan(), "log_id", "write_id") == [
        (1, 9),
        (3, 7),
        (4, None),
    ]


def test_table_opens_without_old_version_files(spark, table):
    Path(table.path, "versions", "0.json").unlink()
    reopened = Table(spark, table.path)
    append_logs(create_logs_for_days(spark, {5: 1}), reopened)
    assert ids(reopened) == [1, 2, 3, 4, 5]


def test_keyed_table_returns_latest_row_per_key_across_compactions(spark, tmp_path):
    keyed_table = Table.create(
        spark, f"{tmp_path}/keyed", "name string, n int", key=["name"]
    )
    changes = [
        ("a", 1, None),
        (None, 2, None),
        ("b", 3, None),
        ("a", 4, True),
        (None, 5, None),
    ]
    for change in changes + [("b", n, None) for n in range(6, 10)]:
        keyed_table.append(
            create_df(spark, "name string, n int, _deleted boolean", [change])
        )
        keyed_table.fold()
    assert collect_sorted_tuples(keyed_table.scan()) == [(None, 5), ("b", 9)]
    assert len(keyed_table.version().folders) == 2


def test_vacuum_removes_own_unused_folders_and_only_reports_those_of_other_jobs(
    spark, table, monkeypatch
):
    corrections.delete_by_query(table, range_filter("run_sec", to=1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "_commit", stop)
        message_quarantine(table).append(
            create_df(spark, "run_messages", [message(1, "{")])
        )
    other_job_folder = Path(table.path, "data", "write=0-of-another-job")
    other_job_folder.mkdir()
    unused_folders = find_unused_folders(table)
    removed, skipped = vacuum(table)
    assert sorted(removed + skipped) == sorted(unused_folders) and len(removed) == 2
    assert skipped == [str(other_job_folder)] and other_job_folder.exists()
    assert not any(Path(folder).exists() for folder in removed)
    assert vacuum(table) == ([], skipped) and ids(table) == [2, 3, 4]


def test_replay_moves_recovered_messages_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    recoverable = {
        "_datetime": "2021-03-30T01:02:03.999999999Z",
        "@timestamp": "2021-03-30 01:02:03.4567",
    }
    payloads = [
        recoverable,
        recoverable | {"run_sec": "x"},
        {"_datetime": "2021-02-30T00:00:00"},
        "{",
    ]
    logs = create_log_table(spark, f"{tmp_path}/logs")
    message_quarantine(logs).append(
        create_df(spark, "run_messages", map(message, range(4), payloads))
    )
    match_all_rules = create_df(spark, "match_rules", [rule(1, {"match_all": {}})])
    rules = create_rule_table(spark, f"{tmp_path}/rules", match_all_rules)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "replace", stop)
        replay_quarantine(logs, rules)
    replay_quarantine(logs, rules)
    times = ["01:02:03", "01:02:03.456", "00:20:00"]
    assert collect_sorted_tuples(
        logs.scan(), "_datetime", "at_timestamp", "stored_time", "large_category"
    ) == [(*[parse_utc(f"2021-03-30 {time}") for time in times], "large")]
    assert collect_sorted_tuples(
        message_quarantine(logs).scan(), "msg_offset", "reason"
    ) == [
        (1, "ill_typed: run_sec"),
        (2, "ill_typed: _datetime"),
        (3, "malformed"),
    ]


def test_retention_counts_logs_once_despite_failures_and_late_data(
    spark, table, tmp_path, monkeypatch
):
    def run_retention():
        summary = housekeeping.apply_retention(table, f"{tmp_path}/summary")
        return collect_sorted_tuples(
            housekeeping.read_daily_summary(summary), "doc_count", "run_sec_sum"
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "retire", stop)
        run_retention()
    append_logs(create_logs_for_days(spark, {10: 1}), table)
    assert run_retention() == run_retention() == [(3, 13)]
    append_logs(create_logs_for_days(spark, {100: 1}), table)
    assert run_retention() == [(4, 113)]
    assert ids(table) == [3, 4]


def test_compaction_recovers_from_failure_and_skips_compacted_partitions(
    spark, table, monkeypatch
):
    append_logs(create_logs_for_days(spark, {5: 1, 6: None}), table)
    original_rows = collect_sorted_tuples(table.scan())
    compacted_folders = table.version().folders_of([MARCH_20])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "_commit", stop)
        housekeeping.compact(table)
    assert housekeeping.compact(table) == [
        (MARCH_1, 2, 1),
        (MARCH_20, 1, 1),
        (None, 2, 1),
    ]
    assert collect_sorted_tuples(table.scan()) == original_rows
    assert table.version().folders_of([MARCH_20]) == compacted_folders


def test_backfill_is_idempotent(spark, table, tmp_path):
    archive_path = f"{tmp_path}/archive.parquet"
    payloads = [
        {"run_sec": 1},
        {"run_sec": 9},
        {"run_sec": 9, "note": "sent again"},
        "{",
    ]
    pq.write_table(
        create_arrow_table("run_messages", map(message, range(4), payloads)),
        archive_path,
    )
    rules = create_rule_table(spark, f"{tmp_path}/rules")

    first_result = backfill.backfill_logs(spark, archive_path, rules.path, table.path)
    second_result = backfill.backfill_logs(spark, archive_path, rules.path, table.path)
    assert collect_sorted_tuples(first_result, "msg_offset", "run_sec") == [(1, 9)]
    assert second_result.count() == 0
    assert collect_sorted_tuples(
        message_quarantine(table).scan(), "msg_value", "reason"
    ) == [(b"{", "malformed")]


def test_rule_table_supports_atomic_replace_and_delete_all(spark, tmp_path):
    initial_rules = create_df(
        spark, "match_rules", [rule(1, {"match_all": {}}), rule(2, None)]
    )
    rules = create_rule_table(spark, f"{tmp_path}/rules", initial_rules)
    valid, invalid = (
        json.dumps({"query": {kind: {}}}) for kind in ("match_all", "match_some")
    )
    uploads = create_df(
        spark, "rule_uploads", [(1, 7, valid), (2, 7, invalid), (3, None, valid)]
    )

    version = rules.version().number
    assert collect_sorted_tuples(
        rule_load(rules, uploads, replace=True), "rule_id", "upload_id"
    ) == [(7, 1)]
    assert rules.version().number == version + 1
    assert collect_sorted_tuples(
        upload_quarantine(rules).scan(), "upload_id", "reason"
    ) == [
        (2, "unknown clause: match_some"),
        (3, "no rule_id"),
    ]
    assert corrections.delete_by_query(rules, match_all()).total == 1
    assert rules.scan().count() == 0 and "rule_query" in rules.scan().columns


def test_bulk_export_writes_complete_pairs_and_round_trips_across_splits(
    spark, tmp_path
):
    rows = [{"log_id": n, "run_title": '\n{"index":{' * (n % 3)} for n in range(60)]
    bulk_export(
        create_df(spark, "run_logs", rows).repartition(2),
        "run-logs",
        f"{tmp_path}/bulk",
    )
    for file in Path(tmp_path, "bulk").glob("part-*"):
        *lines, trailing_text = file.read_text().split("\n")
        assert trailing_text == ""
        keys = [key for line in lines for key in json.loads(line)]
        assert keys == ["index", "run_title"] * (len(lines) // 2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        actual = collect_sorted_tuples(
            read_bulk(spark, f"{tmp_path}/bulk"), "doc_id", "run_title"
        )
    assert actual == sorted((str(row["log_id"]), row["run_title"]) for row in rows)
