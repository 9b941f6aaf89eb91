"""Tests for search filters and newest-first result ordering."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from runsift.analytics.search import bool_search, latest_logs, export_sorted_logs
from runsift.functions.predicates import range_filter, terms_filter
from runsift.schema import EXTENDED_LOG_SCHEMA
from runsift.sources.datasets import read_dataset
from tests.support import create_df, settings, collect_sorted_tuples, parse_utc


@pytest.fixture(scope="module")
def logs(spark):
    times = ["00:19:59", "00:20:00", "00:29:59", "00:30:00"]
    rows = [
        {
            "log_id": n,
            "run_sec": n,
            "_datetime": parse_utc(f"2021-03-30 {time}"),
            "client_ip": f"192.0.2.{n}",
        }
        for n, time in enumerate(times, start=1)
    ]
    return create_df(spark, "run_logs", [*rows, {"log_id": 5}])


def ids(df):
    return [log_id for (log_id,) in collect_sorted_tuples(df, "log_id")]


@pytest.mark.parametrize(
    ("condition", "arguments", "expected"),
    [
        (
            range_filter,
            ("_datetime", "2021-03-30 00:20:00", "2021-03-30 00:29:59"),
            [2, 3],
        ),
        (range_filter, ("run_sec", None, None), [1, 2, 3, 4]),
        (range_filter, ("run_sec", 3, 2), []),
        (terms_filter, ("run_sec", ["1", 2.9]), [1, 2]),
        (terms_filter, ("run_sec", []), []),
        (terms_filter, ("client_ip", ["192.0.2.1"]), []),
        (terms_filter, ("client_ip", ["192.0.2.1"], EXTENDED_LOG_SCHEMA), [1]),
    ],
)
def test_must_and_must_not_return_complementary_results(
    logs, condition, arguments, expected
):
    assert ids(bool_search(logs, must=[condition(*arguments)])) == expected
    unmatched_ids = ids(bool_search(logs, must_not=[condition(*arguments)]))
    assert unmatched_ids == [n for n in range(1, 6) if n not in expected]


@pytest.mark.parametrize(
    ("field", "bound"),
    [
        ("stored_time", "2021-03-30"),
        ("stored_time", "2021-02-30 00:00:00"),
        ("stored_time", "2021-03-30T00:20:00"),
        ("@timestamp", "2021-03-30 00:20:00"),
        ("run_sec", "ten"),
        ("run_sec", 2**31),
    ],
)
def test_range_filter_rejects_invalid_bound(spark, field, bound):
    with pytest.raises(ValueError):
        range_filter(field, bound)


def test_latest_logs_orders_null_timestamps_last(logs):
    assert collect_sorted_tuples(latest_logs(logs, 2), "hit_rank", "log_id") == [
        (1, 4),
        (2, 3),
    ]
    assert collect_sorted_tuples(latest_logs(logs, 5), "hit_rank", "log_id")[-1] == (
        5,
        5,
    )
    assert latest_logs(logs, 0).count() == 0


def test_export_files_contain_sorted_contiguous_ranges(spark, awkward_dir, tmp_path):
    logs = read_dataset(spark, awkward_dir, "run_logs")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_sorted_logs(logs, f"{tmp_path}/pages")
    files = sorted(Path(tmp_path, "pages").glob("*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["hit_rank"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == list(range(1, logs.count() + 1))
