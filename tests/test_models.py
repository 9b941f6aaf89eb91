"""Tests that evaluate models on held-out rows against baselines computed in this module."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, median_low, mode

import numpy as np
import pytest

from runsift.models.category import predict_category, train_category_model
from runsift.models.forecast import load_forecast
from runsift.plans.models import queries
from runsift.rules.induction import evaluate_rules, induce_rules
from runsift.sources.datasets import read_dataset
from tests import brute_force
from tests.support import create_df, collect_dicts, collect_sorted_tuples, parse_utc


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_run_logs(spark, data_dir):
    return collect_dicts(read_dataset(spark, data_dir, "run_logs"))


def split(logs, is_valid):
    cutoff = parse_utc(queries.TRAINING_CUTOFF)
    training, holdout = [], []
    for log in logs:
        is_before_cutoff = (
            log["stored_time"] is not None and log["stored_time"] < cutoff
        )
        (training if is_before_cutoff and is_valid(log) else holdout).append(log)
    return training, holdout


def summarize_by_file(training, column, agg_func):
    """Aggregate a column by run file, with the overall aggregate under the key None."""
    values_by_file = defaultdict(list)
    for log in training:
        for file in {None, log["run_file"]}:
            values_by_file[file].append(log[column])
    return {file: agg_func(values) for file, values in values_by_file.items()}


def test_category_model_outperforms_baseline_on_unseen_programs(spark, data_dir):
    logs = read_run_logs(spark, data_dir)
    training, holdout = split(logs, lambda log: log["large_category"] is not None)
    baseline = summarize_by_file(
        training, "large_category", lambda labels: mode(sorted(labels))
    )
    predictions = {
        row["log_id"]: row
        for row in collect_dicts(queries.category_model(spark, data_dir))
    }

    assert sorted(predictions) == sorted(log["log_id"] for log in holdout)
    labels = {log["large_category"] for log in training}
    assert {row["predicted_category"] for row in predictions.values()} <= labels
    assert all(0 <= row["confidence"] <= 1 for row in predictions.values())

    def compute_accuracy_gain(logs):
        return fmean(
            (predictions[log["log_id"]]["predicted_category"] == log["large_category"])
            - (baseline.get(log["run_file"], baseline[None]) == log["large_category"])
            for log in logs
        )

    labelled = [log for log in holdout if log["large_category"] is not None]
    assert compute_accuracy_gain(labelled) >= 0
    training_files = set(baseline) - {None}
    assert (
        compute_accuracy_gain(
            log for log in labelled if log["run_file"] not in training_files
        )
        > 0.2
    )


def test_category_model_handles_single_label_and_null_run_file(spark, tmp_path):
    train_category_model(
        create_df(spark, "run_logs", [{"large_category": ""}]), f"{tmp_path}/model"
    )
    logs = create_df(
        spark, "run_logs", [{"log_id": 1}, {"log_id": 2, "run_file": "/new"}]
    )
    predictions = predict_category(logs, f"{tmp_path}/model")
    assert (
        collect_sorted_tuples(predictions, "predicted_category", "confidence")
        == [("", 1.0)] * 2
    )


def test_duration_model_is_no_worse_than_per_file_median(spark, data_dir):
    def has_valid_duration(log):
        return log["run_sec"] is not None and 0 <= log["run_sec"] <= 604_800

    training, holdout = split(read_run_logs(spark, data_dir), has_valid_duration)
    medians = summarize_by_file(training, "run_sec", median_low)
    predictions = dict(
        collect_sorted_tuples(
            queries.run_sec_model(spark, data_dir), "log_id", "predicted_sec"
        )
    )

    assert sorted(predictions) == sorted(log["log_id"] for log in holdout)
    assert all(0 <= seconds < math.inf for seconds in predictions.values())

    def compute_log_mae(predict):
        valid_logs = filter(has_valid_duration, holdout)
        return fmean(
            abs(math.log1p(predict(log)) - math.log1p(log["run_sec"]))
            for log in valid_logs
        )

    baseline_error = compute_log_mae(
        lambda log: medians.get(log["run_file"], medians[None])
    )
    assert (
        compute_log_mae(lambda log: predictions[log["log_id"]]) <= 1.05 * baseline_error
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, data_dir):
    counts = Counter(
        (log["large_category"], int(log["stored_time"].timestamp()) // 3600)
        for log in read_run_logs(spark, data_dir)
        if log["stored_time"]
    )
    cutoff_hour = int(parse_utc(queries.FORECAST_CUTOFF).timestamp()) // 3600
    rows = collect_dicts(queries.load_forecast(spark, data_dir))

    assert len(rows) == 72 * len(
        {category for category, hour in counts if hour < cutoff_hour}
    )
    for row in rows:
        category, hour = (
            row["large_category"],
            int(row["hour_start"].timestamp()) // 3600,
        )
        assert row["actual_count"] == counts[category, hour]
        assert row["baseline_count"] == counts[category, hour - 7 * 24]
        assert 0 <= row["forecast_count"] < math.inf
    forecast_error, baseline_error = (
        sum(abs(row[column] - row["actual_count"]) for row in rows)
        for column in ("forecast_count", "baseline_count")
    )
    assert forecast_error <= 1.1 * baseline_error


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    logs = read_dataset(spark, awkward_dir, "run_logs")
    with_future_logs, without_future_logs = (
        collect_sorted_tuples(
            load_forecast(df, queries.FORECAST_CUTOFF).drop("actual_count")
        )
        for df in (logs, logs.filter(f"stored_time < '{queries.FORECAST_CUTOFF}'"))
    )
    assert with_future_logs == without_future_logs


def test_forecast_preserves_weekly_seasonality(spark):
    fridays = [parse_utc(f"2021-03-{day:02} 05:00:00") for day in (5, 12, 19, 26)]
    weekly_logs = [{"stored_time": time} for time in fridays for _ in range(40)]
    forecast = load_forecast(
        create_df(spark, "run_logs", weekly_logs), queries.FORECAST_CUTOFF
    )
    nonzero_hours = collect_sorted_tuples(
        forecast.filter("forecast_count > 0"), "hour_start", "forecast_count"
    )
    assert nonzero_hours == [(parse_utc("2021-04-02 05:00:00"), 40)]


def test_forecast_uses_history_older_than_four_weeks(spark):
    """Daily counts exceed ten only on days more than four weeks before the cutoff."""
    noon = parse_utc(queries.FORECAST_CUTOFF) - timedelta(hours=12)
    logs = [
        {"stored_time": noon - timedelta(days=days_ago)}
        for days_ago in range(60)
        for _ in range(2 if 7 <= days_ago < 14 else 10 if days_ago < 29 else 14)
    ]
    forecast = load_forecast(
        create_df(spark, "run_logs", logs), queries.FORECAST_CUTOFF
    )
    counts = [
        count
        for (count,) in collect_sorted_tuples(
            forecast.filter("forecast_count > 0"), "forecast_count"
        )
    ]
    assert len(counts) == 3 and 10 < max(counts) < 14


def test_cluster_inertia_is_no_worse_than_six_hour_peak_buckets(spark, awkward_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for log in read_run_logs(spark, awkward_dir):
        if log["run_file"] is not None and log["_datetime"]:
            hourly_counts[log["run_file"]][log["_datetime"].hour] += 1
    rows = collect_dicts(queries.program_load_clusters(spark, awkward_dir))
    counts = np.array([hourly_counts[row["run_file"]] for row in rows])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_squared_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in labels]
        )
        return ((profiles - centroids) ** 2).sum(axis=1)

    clusters = np.array([row["cluster_no"] for row in rows])
    assert {row["run_file"] for row in rows} == {
        f for f, runs in hourly_counts.items() if runs.sum() >= 10
    }
    assert [row["peak_hour"] for row in rows] == list(counts.argmax(axis=1))
    assert set(clusters) <= {1, 2, 3, 4}
    assert [row["distance_sq"] for row in rows] == pytest.approx(
        compute_squared_distances(clusters)
    )
    assert (
        compute_squared_distances(clusters).sum()
        <= compute_squared_distances(counts.argmax(axis=1) // 6).sum()
    )


def test_induced_rule_set_is_valid_compact_and_accurate_on_holdout(spark, sample_dir):
    _, holdout = split(read_run_logs(spark, sample_dir), lambda log: True)
    labels = {
        log["log_id"]: (log["large_category"], log["medium_category"])
        for log in holdout
    }
    labelled = [log for log in holdout if None not in labels[log["log_id"]]]
    rules = collect_dicts(queries.rule_induction(spark, sample_dir))
    matches_by_rule = brute_force.matches(labelled, rules)
    assert len(matches_by_rule) == len(rules) <= 200

    classified_ids, total_correct = set(), 0
    for rule in sorted(rules, key=lambda rule: (rule["priority"], rule["rule_id"])):
        assigned_ids = matches_by_rule[rule["rule_id"]] - classified_ids
        rule_correct = sum(
            labels[log_id] == (rule["large_category"], rule["medium_category"])
            for log_id in assigned_ids
        )
        assert (rule["test_count"], rule["test_correct"]) == (
            len(assigned_ids),
            rule_correct,
        )
        classified_ids = classified_ids | assigned_ids
        total_correct = total_correct + rule_correct
    assert rules[0]["test_accuracy"] == pytest.approx(total_correct / len(labelled))
    assert total_correct / len(labelled) > 0.9


def test_induced_rules_cover_deep_paths_and_pruned_prefixes(spark):
    def make_logs(folder, label, count):
        labels = {"large_category": label, "medium_category": label}
        return [
            labels | {"run_file": f"/a/b/c/d/e/f/g/{folder}/{n % 4}"}
            for n in range(count)
        ]

    rows = (
        make_logs("x", "one", 40) + make_logs("y", "two", 24) + make_logs("z", "two", 8)
    )
    logs = create_df(spark, "run_logs", rows)
    rules = collect_dicts(evaluate_rules(induce_rules(logs, max_rules=2), logs))
    assert [rule["test_accuracy"] for rule in rules] == [1, 1]
    assert any('"from":"/a/b/c/d/e/f/g/x/"' in rule["rule_query"] for rule in rules)
