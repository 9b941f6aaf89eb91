"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from runsift.analytics import sketches
from runsift.plans.timing.queries import approx_run_sec_percentiles
from runsift.sources.datasets import read_dataset
from tests.support import collect_dicts, collect_sorted_tuples


def test_approx_daily_rank_when_cardinality_exceeds_sketch_capacity(spark):
    # Day 0 has a few heavy hitters and a long tail, day 1 has only programs that run once,
    # and day 2 has only three distinct programs.
    logs = spark.range(0, 150_000, numPartitions=4).selectExpr(
        "timestamp_seconds(id % 3 * 86400) AS stored_time",
        """string(CASE WHEN id % 3 = 2 THEN id % 9 WHEN id % 6 = 0 THEN -int(log2(id + 2))
                       ELSE id END) AS run_file""",
    )
    exact_counts = defaultdict(Counter)
    for stored_time, file in collect_sorted_tuples(logs):
        exact_counts[stored_time.date()][file] += 1

    estimates = collect_sorted_tuples(sketches.approx_run_file_rank(logs))
    for day, counts in exact_counts.items():
        top_rows = [row[1:] for row in estimates if row[0] == day]
        top_files = {file for _, file, _, _ in top_rows}
        assert [rank for rank, *_ in top_rows] == list(
            range(1, min(10, len(counts)) + 1)
        )
        assert len(top_files) == len(top_rows) and top_files <= set(counts)
        assert top_rows == sorted(top_rows, key=lambda row: (-row[2], row[1]))
        max_omitted_count = max(
            (n for file, n in counts.items() if file not in top_files), default=0
        )
        for _, file, estimate, total in top_rows:
            assert total == counts.total()
            assert abs(estimate - counts[file]) <= 0.001 * total
            assert max_omitted_count - counts[file] <= 0.002 * total


def test_approx_distinct_clients_merges_sketches_across_batches(
    spark, sample_dir, tmp_path
):
    logs = read_dataset(spark, sample_dir, "run_logs")
    for batch_filter in (
        "run_sec > 10",
        "run_sec <= 10 OR run_sec IS NULL",
        "run_sec > 10",
    ):
        table = sketches.store_client_sketches(
            logs.filter(batch_filter), f"{tmp_path}/clients", batch_filter
        )
    clients = defaultdict(list)
    non_null_logs = logs.dropna(subset=["stored_time", "client_ip"])
    for stored_time, category, client_ip in collect_sorted_tuples(
        non_null_logs, "stored_time", "large_category", "client_ip"
    ):
        clients[stored_time.date(), category].append(client_ip)

    estimates = collect_sorted_tuples(sketches.approx_distinct_clients(table.scan()))
    assert {row[:2] for row in estimates} == set(clients)
    for day, category, log_count, daily, weekly in estimates:
        daily_ips = [
            clients.get((day - timedelta(days_ago), category), [])
            for days_ago in range(7)
        ]
        assert log_count == len(daily_ips[0])
        for estimate, exact in (
            (daily, len(set(daily_ips[0]))),
            (weekly, len(set().union(*daily_ips))),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, awkward_dir):
    logs = read_dataset(spark, awkward_dir, "run_logs")
    logs = logs.filter("run_file IS NOT NULL AND run_sec >= 0")
    durations_by_file = defaultdict(list)
    for file, run_sec in collect_sorted_tuples(logs, "run_file", "run_sec"):
        durations_by_file[file].append(run_sec)

    estimates = collect_dicts(approx_run_sec_percentiles(spark, awkward_dir))
    assert len(estimates) == len(durations_by_file)
    for row in estimates:
        durations = durations_by_file[row["run_file"]]
        assert (row["run_count"], row["min_sec"], row["max_sec"]) == (
            len(durations),
            durations[0],
            durations[-1],
        )
        for percentile in (50, 95, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * len(durations)))
            max_rank = math.ceil((percentile + 0.5) / 100 * len(durations))
            assert row[f"p{percentile}_sec"] in durations[min_rank - 1 : max_rank]
