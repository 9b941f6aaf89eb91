"""Reports on run durations, concurrency and missed scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from runsift.functions.times import DAY, utc_day
from runsift.operators.lookup import LookupTable
from runsift.operators.ordering import with_preceding_aggregates
from runsift.operators.quantiles import cumulative_histogram, percentile
from runsift.schema import MAX_RUN_SEC
from runsift.session import checkpoint

_HAS_VALID_DURATION = "run_file IS NOT NULL AND run_sec >= 0"
_DAY_OF_SECOND = f"floor(second / {DAY})"


def find_slow_run_outliers(
    logs: DataFrame, min_runs: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find runs more than ``iqr_multiplier`` IQRs above their program's third-quartile duration."""
    runs = logs.filter(_HAS_VALID_DURATION).select("log_id", "run_file", "run_sec")
    thresholds = LookupTable.of(
        cumulative_histogram(runs, ["run_file"], "run_sec")
        .filter(f"group_size >= {min_runs}")
        .groupBy("run_file")
        .agg(
            percentile("run_sec", 25).alias("q1_sec"),
            percentile("run_sec", 50).alias("median_sec"),
            percentile("run_sec", 75).alias("q3_sec"),
        )
        .selectExpr(
            "*",
            f"q3_sec + {iqr_multiplier}L * greatest(q3_sec - q1_sec, 1) AS limit_sec",
        )
    )
    return (
        thresholds.join(runs, "run_file")
        .filter("run_sec > limit_sec")
        .select(*runs.columns, "q1_sec", "median_sec", "q3_sec", "limit_sec")
    )


def run_time_regressions(
    logs: DataFrame,
    min_slowdown: float = 2.0,
    baseline_days: int = 7,
    min_daily_runs: int = 3,
    min_baseline_runs: int = 10,
) -> DataFrame:
    """Find days on which a program's median run time regressed against its baseline.

    The baseline is the median of all its runs in the preceding ``baseline_days`` days.
    """
    runs = logs.filter(f"{_HAS_VALID_DURATION} AND stored_time IS NOT NULL").select(
        "run_file", utc_day("stored_time").alias("day"), "run_sec"
    )
    # Find days with enough runs first to avoid building baselines for the many one-off programs.
    eligible_days = LookupTable.of(
        runs.groupBy("run_file", expr("day AS stored_date"))
        .count()
        .filter(f"count >= {min_daily_runs}")
    )
    # Each daily histogram contributes to its own day and to the baselines of the following days.
    histograms = (
        runs.groupBy("run_file", "day", "run_sec")
        .count()
        .selectExpr("*", f"explode(sequence(0, {baseline_days})) AS days_later")
        .selectExpr("*", "day + days_later AS stored_date", "days_later > 0 AS is_base")
    )
    histograms = eligible_days.join(histograms, ["run_file", "stored_date"], "semi")
    group_keys = ["run_file", "stored_date", "is_base"]
    return (
        cumulative_histogram(histograms, group_keys, "run_sec", weight="count")
        .groupBy(*group_keys, "group_size")
        .agg(percentile("run_sec", 50).alias("median"))
        .groupBy("run_file", "stored_date")
        .agg(
            expr("max(if(is_base, NULL, group_size)) AS day_count"),
            expr("max(if(is_base, NULL, median)) AS day_median"),
            expr("max(if(is_base, group_size, NULL)) AS base_count"),
            expr("max(if(is_base, median, NULL)) AS base_median"),
        )
        .selectExpr("*", "day_median / greatest(base_median, 1) AS slowdown")
        .filter(f"base_count >= {min_baseline_runs} AND slowdown >= {min_slowdown}")
    )


def peak_concurrency(logs: DataFrame) -> DataFrame:
    """Compute peak concurrent runs and total overlap time, overall and per program.

    Start and end events are counted per second, then accumulated in one-day blocks.
    """
    # Also count every run under a null run_file to get the overall totals.
    scopes_expr = "if(run_file IS NULL, array(NULL), array(NULL, run_file))"
    event_counts = (
        logs.filter(f"_datetime IS NOT NULL AND run_sec BETWEEN 1 AND {MAX_RUN_SEC}")
        .selectExpr(
            f"explode({scopes_expr}) AS run_file",
            "unix_seconds(_datetime) AS began",
            "run_sec",
        )
        .selectExpr(
            "run_file", "posexplode(array(began, began + run_sec)) AS (is_end, second)"
        )
        .groupBy("run_file", "second")
        .agg(expr("sum(1 - is_end) AS starts"), expr("sum(is_end) AS ends"))
    )
    preceding_aggs = {
        "active_before": ("sum", "starts - ends"),
        "last_change": ("max", "second"),
    }
    return (
        with_preceding_aggregates(
            event_counts, ["run_file"], expr(_DAY_OF_SECOND), ["second"], preceding_aggs
        )
        .selectExpr("*", "coalesce(active_before, 0) + starts - ends AS active")
        .groupBy("run_file")
        .agg(
            expr("sum(starts) AS run_count"),
            expr("max(active) AS peak_runs"),
            expr("timestamp_seconds(min(struct(-active, second)).second) AS peak_at"),
            expr("sum(if(active_before >= 2, second - last_change, 0)) AS overlap_sec"),
        )
        .selectExpr("if(run_file IS NULL, 'all', 'file') AS scope_name", "*")
    )


def missed_scheduled_runs(
    logs: DataFrame,
    min_gaps: int = 20,
    min_period_sec: int = 60,
    min_regular_percent: int = 70,
) -> DataFrame:
    """Find missed runs for each client and program that otherwise runs on a regular schedule.

    The period is the median gap between runs. A gap is regular if it is within 10% of the period.
    """
    series_keys = ["client_ip", "run_file"]
    runs = logs.dropna(subset=[*series_keys, "_datetime"]).selectExpr(
        *series_keys, "unix_seconds(_datetime) AS second"
    )
    # Most series are too short to infer a schedule; filter them out before the later shuffles.
    eligible_series = LookupTable.of(
        runs.groupBy(*series_keys).count().filter(f"count > {min_gaps}")
    )
    start_times = eligible_series.join(runs, series_keys, "semi").distinct()
    day = expr(_DAY_OF_SECOND)
    gaps = checkpoint(
        with_preceding_aggregates(
            start_times, series_keys, day, ["second"], {"previous": ("max", "second")}
        )
        .filter("previous IS NOT NULL")
        .selectExpr(*series_keys, "second", "second - previous AS gap")
    )
    regular_count_expr = "if(abs(gap - period_sec) * 10 <= period_sec, frequency, 0)"
    schedules = LookupTable.of(
        cumulative_histogram(gaps, series_keys, "gap")
        .withColumn(
            "period_sec", percentile("gap", 50).over(Window.partitionBy(*series_keys))
        )
        .filter(f"group_size >= {min_gaps} AND period_sec >= {min_period_sec}")
        .groupBy(*series_keys, "period_sec", "group_size")
        .agg(expr(f"sum({regular_count_expr}) AS regular"))
        .filter(f"regular * 100 >= group_size * {min_regular_percent}")
    )
    return (
        schedules.join(gaps, series_keys)
        .filter("gap * 2 > period_sec * 3")
        .selectExpr(
            *series_keys,
            "timestamp_seconds(second - gap) AS gap_start",
            "timestamp_seconds(second) AS gap_end",
            "period_sec",
            "(2 * gap + period_sec) DIV (2 * period_sec) - 1 AS missed_runs",
        )
    )
