"""Forecast hourly log volume per large category.

Each hour is forecast from the same hour on earlier days of the same type (workday or weekend),
adjusted for growth. The full history is used, with higher weights for recent days and the same day
of the week. Only the central quantiles are averaged, so past spikes and outages do not skew the
forecast.

This would also smooth out weekly jobs, so the method is backtested on the week before the cutoff.
Categories where the seasonal naive baseline (last week's counts) performed better use it instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runsift.functions.predicates import parse_time
from runsift.functions.times import HOUR, period_number
from runsift.operators.lookup import join_null_safe
from runsift.session import checkpoint_and_measure

# SQL aggregates for the total absolute error of the model and the seasonal naive baseline.
ERROR = {
    f"{name}_error": f"sum(abs({name}_count - actual_count))"
    for name in ("forecast", "baseline")
}

_HOURS_PER_WEEK = 7 * 24
_SAME_WEEKDAY_WEIGHT = 3
_HALF_LIFE_DAYS = 28
_CENTRAL_QUANTILES = (0.3, 0.4, 0.5, 0.6, 0.7)

# Empty weeks within this lookback count as zero volume; older ones are treated as missing data.
_RECENT_WEEKS = 5

# Maximum number of weeks over which week-over-week growth is compounded.
_GROWTH_WEEKS = 8

# Last week's counts are noisy, so the baseline must win the backtest by a clear margin.
_MAX_ERROR_RATIO = 0.8


def load_forecast(logs: DataFrame, cutoff: str, horizon_hours: int = 72) -> DataFrame:
    """Forecast ``horizon_hours`` (up to a week) from ``cutoff``, using only logs stored before it.

    The result includes ``forecast_count``, ``actual_count`` and ``baseline_count`` (the count
    one week earlier).
    """
    cutoff_hour, remainder_sec = divmod(int(parse_time(cutoff).timestamp()), HOUR)
    if remainder_sec or not 1 <= horizon_hours <= _HOURS_PER_WEEK:
        raise ValueError("needs a cut on the hour, and looks up to a week ahead")
    counts, metrics = checkpoint_and_measure(
        logs.filter(
            f"stored_time < timestamp_seconds({(cutoff_hour + horizon_hours) * HOUR})"
        )
        .groupBy("large_category", period_number("stored_time", HOUR).alias("hour"))
        .count(),
        first_hour="coalesce(min(hour), 0)",
    )
    history_df = counts.filter(f"hour < {cutoff_hour}")
    targets = (
        history_df.select("large_category")
        .distinct()
        .selectExpr(
            "*",
            f"explode(array({cutoff_hour - _HOURS_PER_WEEK}L, {cutoff_hour}L)) AS origin",
        )
        .selectExpr(
            "*", f"explode(sequence(origin, origin + {horizon_hours - 1})) AS target"
        )
    )
    # Safe to collect: one row per day with logs.
    daily_groups = history_df.groupBy(expr(f"({cutoff_hour - 1} - hour) DIV 24 AS age"))
    volumes = dict(daily_groups.agg(expr("sum(count)")).collect())
    samples = targets.selectExpr(
        "*", f"explode(array{_get_lag_days(volumes)}) AS days_back"
    )
    smoothed_df = _smooth_hourly_counts(
        samples, counts, metrics["first_hour"], _estimate_weekly_growth(volumes)
    )

    def backtest_error_sql(estimate_col: str) -> str:
        error_sql = f"if(origin < {cutoff_hour}, abs({estimate_col} - actual_count), 0)"
        return f"sum({error_sql}) OVER (PARTITION BY large_category)"

    use_baseline = f"{backtest_error_sql('baseline_count')} < {_MAX_ERROR_RATIO} * {backtest_error_sql('typical')}"
    return (
        smoothed_df.selectExpr(
            "*", f"if({use_baseline}, baseline_count, typical) AS forecast_count"
        )
        .filter(f"origin = {cutoff_hour}")
        .selectExpr(
            "large_category",
            f"timestamp_seconds(target * {HOUR}) AS hour_start",
            "forecast_count",
            "actual_count",
            "baseline_count",
        )
    )


def _get_lag_days(ages: Iterable[int]) -> tuple[int, ...]:
    """Return the lags, in days, that cover the given day ages for any backtest or forecast target."""
    weeks = {age // 7 + shift for age in ages for shift in (-1, 0, 1)} | set(
        range(_RECENT_WEEKS)
    )
    return tuple(7 * week + day for week in sorted(weeks - {-1}) for day in range(7))


def _smooth_hourly_counts(
    samples: DataFrame, counts: DataFrame, first_hour: int, growth: float
) -> DataFrame:
    """Estimate each target hour's ``typical`` count from the hours before its forecast origin."""
    samples = samples.selectExpr("*", "target - 24 * days_back AS hour")
    is_observed = f"hour >= {first_hour} AND hour < origin"
    is_same_day_type = f"{_is_weekend_sql('hour')} = {_is_weekend_sql('target')}"
    # Scale and round up because percentile() requires integer weights.
    weight_sql = f"""ceil(1000 * pow(0.5, days_back / {_HALF_LIFE_DAYS})) *
        CASE WHEN NOT ({is_observed} AND {is_same_day_type}) THEN 0
             WHEN days_back % 7 = 0 THEN {_SAME_WEEKDAY_WEIGHT} ELSE 1 END"""
    adjusted_count_sql = (
        f"count * pow({growth!r}, least(days_back / 7, {_GROWTH_WEEKS}))"
    )
    quantiles_sql = f"percentile(grown, array{_CENTRAL_QUANTILES}, weight)"
    quantile_mean_sql = f"aggregate({quantiles_sql}, 0D, (total, value) -> total + value) / {len(_CENTRAL_QUANTILES)}"
    fallback_mean_sql = f"avg(if({is_observed}, grown, NULL))"
    return (
        join_null_safe(samples, counts, ["large_category", "hour"], "left")
        .fillna(0, ["count"])
        .selectExpr("*", f"{adjusted_count_sql} AS grown", f"{weight_sql} AS weight")
        .groupBy("large_category", "origin", "target")
        .agg(
            expr(f"coalesce({quantile_mean_sql}, {fallback_mean_sql}, 0) AS typical"),
            expr("sum(if(days_back = 0, count, 0)) AS actual_count"),
            expr("sum(if(days_back = 7, count, 0)) AS baseline_count"),
        )
    )


def _is_weekend_sql(hour_col: str) -> str:
    """Build a weekend predicate. The epoch began on a Thursday, so days 2 and 3 (mod 7) match."""
    return f"(pmod(floor({hour_col} / 24), 7) IN (2, 3))"


def _estimate_weekly_growth(volumes: Mapping[int, int]) -> float:
    """Return the median week-over-week ratio of daily volumes, clamped to [0.5, 2.0]."""
    ratios = [
        volume / volumes[age + 7]
        for age, volume in volumes.items()
        if age + 7 in volumes
    ]
    return min(max(median(ratios), 0.5), 2.0) if len(ratios) >= 3 else 1.0
