"""Tests of named queries on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from runsift.plans.catalog import named_queries
from runsift.sources.datasets import dataset_path
from tests.support import (
    create_arrow_table,
    message,
    collect_dicts,
    rule,
    collect_sorted_tuples,
    parse_utc,
)

MATCH_ALL_QUERY = {"match_all": {}}
SLOW_RUN_QUERY = {"range": {"run_sec": {"from": 10}}}
FILE_A_QUERY = {"terms": {"run_file": ["a"]}}


def at(seconds=0, days=0):
    return parse_utc("2021-03-01 00:00:00") + timedelta(days=days, seconds=seconds)


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, *options, **datasets):
        for dataset, rows in datasets.items():
            pq.write_table(
                create_arrow_table(dataset, rows), dataset_path(str(tmp_path), dataset)
            )
        return named_queries()[name](spark, str(tmp_path), *options)

    return run_query


def test_logs_sort_by_stored_time_desc_nulls_last_then_by_id(query):
    stored_times = {1: None, 4: at(5), 2: at(1), 3: at(5), 5: at(9)}
    logs = [
        {"log_id": log_id, "stored_time": time} for log_id, time in stored_times.items()
    ]
    sorted_logs = collect_dicts(query("logs_last_stored_first", run_logs=logs))
    assert [log["log_id"] for log in sorted_logs] == [5, 3, 4, 2, 1]


def test_peak_concurrency_treats_back_to_back_runs_as_non_overlapping(query):
    runs = [
        ("a", 0, 10),
        ("a", 5, 10),
        ("a", 15, 5),
        ("b", 8, 1),
        (None, 8, 1),
        ("b", 8, 0),
    ]
    logs = [
        {"run_file": name, "_datetime": at(start), "run_sec": sec}
        for name, start, sec in runs
    ]
    assert collect_sorted_tuples(query("peak_concurrency", run_logs=logs)) == [
        ("all", None, 5, 4, at(8), 5),
        ("file", "a", 3, 2, at(5), 5),
        ("file", "b", 1, 1, at(8), 0),
    ]


def test_volume_spikes_and_drops_must_exceed_thresholds(query):
    baseline_counts = [1, 6, 5, 1]
    eighth_day_counts = [9, 0, 0, 8]
    logs = [
        {"run_file": "a", "stored_time": at(600 * bucket, day)}
        for day, counts in enumerate([baseline_counts] * 7 + [eighth_day_counts])
        for bucket, count in enumerate(counts)
        for _ in range(count)
    ]
    assert collect_sorted_tuples(query("volume_anomalies", run_logs=logs)) == [
        (at(0, 7), "spike", 9, 1, "a"),
        (at(600, 7), "drop", 0, 6, None),
    ]


def test_gap_of_two_and_a_half_periods_counts_as_two_missed_runs(query):
    starts = [*range(0, 2001, 100), 2000, 2150, 2400]
    logs = [
        {"client_ip": "192.0.2.1", "run_file": "a", "_datetime": at(start)}
        for start in starts
    ]
    assert collect_sorted_tuples(query("missed_scheduled_runs", run_logs=logs)) == [
        ("192.0.2.1", "a", at(2150), at(2400), 100, 2)
    ]


def test_run_time_regression_uses_previous_seven_days_as_baseline(query):
    durations_by_day = {0: [900] * 10, 1: [4] * 5, 7: [6] * 5, 8: [7, 8, 50, 60, -1]}
    logs = [
        {"run_file": "a", "stored_time": at(0, day), "run_sec": seconds}
        for day, durations in durations_by_day.items()
        for seconds in durations
    ]
    assert collect_sorted_tuples(query("run_time_regressions", run_logs=logs)) == [
        ("a", date(2021, 3, 9), 4, 8, 10, 4, 2.0)
    ]


def test_rank_movers_reports_day_over_day_rank_changes(query):
    logs = [
        {"run_file": name, "stored_time": at(0, day)}
        for day, names in enumerate(["aabcd", "bbbaace"])
        for name in names
    ]
    movers_df = query("rank_movers_daily", run_logs=logs).filter(
        "stored_date = '2021-03-02'"
    )
    assert collect_sorted_tuples(movers_df.drop("stored_date")) == [
        ("a", 2, 1, 2, 2, "down"),
        ("b", 1, 2, 3, 1, "up"),
        ("c", 3, 3, 1, 1, "same"),
        ("d", None, 4, 0, 1, "left"),
        ("e", 4, None, 1, 0, "entered"),
    ]


def test_rank_request_batch_uses_inclusive_bounds_and_reports_invalid_requests(
    query, tmp_path
):
    runs = [
        ("a", 9.5),
        ("b", 10),
        ("a", 15),
        ("b", 20),
        ("a", 20.5),
        (None, 12),
        ("a", 90_000),
    ]
    logs = [
        {"run_file": name, "stored_time": at(time), "run_sec": 2} for name, time in runs
    ]
    ts_10s = "2021-03-01 00:00:10"
    ts_20s = "2021-03-01 00:00:20"
    requests = [
        (1, "run_file", ts_10s, ts_20s, None),
        (2, "run_file", ts_20s, None, "1"),
        (3, "run_file", ts_20s, ts_10s, None),
        (4, "run_sec", None, None, None),
        (5, "run_file", "today", None, None),
        (6, "run_file", None, "2021-02-30 00:00:00", None),
        (7, "run_file", None, None, "-1"),
    ]
    report_dir = tmp_path / "report"
    ranks_df = query(
        "rank_request_batch", str(report_dir), run_logs=logs, rank_requests=requests
    )
    assert collect_sorted_tuples(ranks_df) == [
        (1, 1, "b", 2, 4, 4),
        (1, 2, "a", 1, 2, 4),
        (2, 1, "a", 2, 4, 3),
    ]
    lines = [
        line
        for file in report_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    invalid_fields = {
        row["request_id"]: row["reason"].split()[0] for row in map(json.loads, lines)
    }
    assert invalid_fields == {
        4: "group_field",
        5: "range_from",
        6: "range_to",
        7: "bucket_limit",
    }


RULE_CHANGELOG = [
    (1, at(10), "put", *rule(1, MATCH_ALL_QUERY, 5, "first")),
    (2, at(30), "put", *rule(1, FILE_A_QUERY, 5, "second")),
    (3, at(20), "put", *rule(1, "{", 5, "invalid")),
    (4, at(30), "put", *rule(2, SLOW_RUN_QUERY, 1, "slow")),
    (5, at(40), "delete", *rule(2, None)),
    (6, at(50), "wipe", *rule(None, None)),
]


def test_rule_versions_end_at_next_valid_change(query):
    history_df = query("rule_history", rule_changes=RULE_CHANGELOG)
    assert collect_sorted_tuples(
        history_df, "change_id", "valid_from", "valid_to", "ended_by"
    ) == [
        (1, at(10), at(30), "put"),
        (2, at(30), at(50), "wipe"),
        (4, at(30), at(40), "delete"),
    ]


def test_logs_are_classified_by_rules_as_of_stored_time(query):
    run = {
        "run_file": "a",
        "run_sec": 10,
        "large_category": "first",
        "medium_category": "medium",
    }
    logs = [run | {"log_id": n, "stored_time": at(n)} for n in (9, 10, 30, 40, 50)]
    audit_df = query("classify_as_of", run_logs=logs, rule_changes=RULE_CHANGELOG)
    assert collect_sorted_tuples(
        audit_df, "log_id", "change_id", "large_category", "differs"
    ) == [
        (9, None, "first", False),
        (10, 1, "first", False),
        (30, 4, "slow", True),
        (40, 2, "second", True),
        (50, None, "first", False),
    ]


def test_near_misses_count_logs_failing_exactly_one_leaf_clause(query):
    runs = [("a", 1)] * 8 + [("a", 20)] * 4 + [("b", 1)] * 2 + [(None, 20)]
    logs = [{"run_file": name, "run_sec": seconds} for name, seconds in runs]
    rules = [
        rule(1, {"bool": {"must": [SLOW_RUN_QUERY], "must_not": [FILE_A_QUERY]}}),
        rule(2, SLOW_RUN_QUERY),
    ]
    assert collect_sorted_tuples(
        query("rule_near_misses", run_logs=logs, match_rules=rules)
    ) == [
        (1, "must", 1, 5, 2, 1),
        (1, "must_not", 1, 3, 4, 1),
    ]


def test_rule_normalize_deduplicates_terms_after_type_coercion(query):
    clauses = {
        "must": [{"terms": {"run_sec": [5, "5", 5.9, 6]}}],
        "must_not": [MATCH_ALL_QUERY, SLOW_RUN_QUERY],
    }
    rules = [rule(1, {"bool": clauses}), rule(2, "")]
    assert collect_sorted_tuples(query("rule_normalize", match_rules=rules)) == [
        (1, "must", 1, "terms", "run_sec", "5", None, None),
        (1, "must", 1, "terms", "run_sec", "6", None, None),
        (1, "must_not", 1, "match_all", None, None, None, None),
        (1, "must_not", 2, "range", "run_sec", None, "10", None),
    ]


def test_rule_removal_reassigns_logs_to_next_matching_rule(query):
    logs = [{"run_file": "a", "run_sec": 20}] * 2 + [{"run_file": "a"}, {"run_sec": 20}]
    rules = [rule(1, SLOW_RUN_QUERY, priority=1), rule(2, FILE_A_QUERY, priority=2)]
    impact_df = query("rule_removal_impact", run_logs=logs, match_rules=rules)
    assert collect_sorted_tuples(impact_df) == [(1, 3, 1, 1), (2, 1, 1, 1)]


def test_clock_skew_is_run_end_time_minus_shipping_time(query):
    run = {"run_sec": 60, "@timestamp": "2021-03-30 12:01:00.000"}
    starts = ["12:00:00", "13:00:00", "13:00:00", "03:00:00", "14:00:00"]
    messages = [
        message(n, run | {"_datetime": f"2021-03-30 {t}"}) for n, t in enumerate(starts)
    ]
    assert collect_sorted_tuples(
        query("producer_clock_skew", run_messages=messages + messages[:1])
    ) == [(date(2021, 3, 30), "host.example", 5, 3600, 3, 1)]


def test_clock_correction_adjusts_for_clock_jumps_but_not_delivery_delays(query):
    def make_message(hour, skew_sec, delay=2, **columns):
        document = {"@timestamp": f"{at(3600 * hour + skew_sec):%Y-%m-%d %H:%M:%S}.000"}
        time_columns = {"msg_time": at(3600 * hour + delay), "time_type": 1}
        return message(hour, document, **time_columns | columns)

    messages = [
        make_message(hour, 0, delay=9000 if hour == 2 else 2) for hour in range(8)
    ]
    messages += [make_message(hour, 902) for hour in range(8, 16)]
    messages += [
        make_message(16, 902, 904, time_type=0, msg_key=" HOST.example"),
        make_message(17, 5, msg_key=None),
    ]
    corrected_df = query("clock_corrected_runs", fleet_messages=messages + messages[:1])
    assert collect_sorted_tuples(
        corrected_df, "msg_offset", "clock_offset_sec", "shipped_at"
    ) == [
        *[(hour, 0, at(3600 * hour)) for hour in range(8)],
        *[(hour, 900, at(3600 * hour + 2)) for hour in range(8, 17)],
        (17, None, at(3600 * 17 + 5)),
    ]


def test_ingest_applies_uploaded_extended_and_existing_basic_rules_by_priority(query):
    upload = {
        "priority": 0,
        "large_category": "shell",
        "query": {"prefix": {"run_file": "sh"}},
    }
    documents = [
        {"run_file": "sh1", "run_sec": 20},
        {"run_sec": 20},
        {"large_category": "own"},
    ]
    ingested_df = query(
        "extended_rule_ingest",
        run_messages=map(message, range(3), documents),
        match_rules=[rule(1, SLOW_RUN_QUERY)],
        rule_uploads=[(7, 2, json.dumps(upload))],
    )
    assert collect_sorted_tuples(
        ingested_df.drop("topic", "msg_partition", "stored_time")
    ) == [
        (0, 2, 7, True, "shell", None),
        (1, 1, None, False, "large", "medium"),
        (2, None, None, None, "own", None),
    ]


def test_each_quarantined_message_has_one_outcome(query):
    iso_document = {"_datetime": "2021-03-01T00:00:07Z"}
    messages = map(
        message, range(4), [{}, iso_document, iso_document | {"run_sec": "x"}, "{"]
    )
    replayed_df = query("quarantine_replay", run_messages=messages, match_rules=[])
    assert collect_sorted_tuples(
        replayed_df, "msg_offset", "outcome", "bad_fields", "_datetime"
    ) == [
        (1, "recovered", None, at(7)),
        (2, "ill_typed", "run_sec", None),
        (3, "malformed", None, None),
    ]
