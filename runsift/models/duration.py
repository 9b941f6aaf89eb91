"""Predict run duration.

Log-scale duration is modelled as a per-program estimate plus a start-hour effect, since busy hours
slow every program down. The estimate comes from a hierarchy of medians, from the global median down
to the exact file. At each level with a matching group, the group's median is weighted by its run
count and shrunk toward the parent estimate, so new and renamed programs fall back on similar
programs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from runsift.functions.times import hour_of_day
from runsift.operators.lookup import LookupTable
from runsift.operators.quantiles import cumulative_histogram, percentile
from runsift.schema import MAX_RUN_SEC

VALID_DURATION_FILTER = f"run_sec BETWEEN 0 AND {MAX_RUN_SEC}"

# SQL aggregates over predictions: the mean absolute error of ln(1 + seconds).
ERROR = {
    f"{name}_error": f"avg(if({VALID_DURATION_FILTER}, abs(log1p({name}_sec) - log1p(run_sec)), NULL))"
    for name in ("predicted", "baseline")
}

_HOUR_EFFECTS_SCHEMA = "start_hour int, hour_effect double"
_MEDIANS_SCHEMA = "peers string, runs bigint, log_median double"
_GLOBAL_GROUP_KEY = "all"

# Ordered from coarsest to finest. A stem is a title's first two words.
_GROUPING_LEVELS = {
    "extension": "substring_index(lower(trim(run_file)), '.', -1)",
    "stem": "substring_index(lower(trim(run_title)), ' ', 2)",
    "file": "run_file",
}
_PEER_GROUP_KEYS = {
    level: f"concat('{level} ', {expr})" for level, expr in _GROUPING_LEVELS.items()
}

# Prior weight of the parent level's estimate, as an equivalent number of runs.
_PRIOR_RUNS = 0.5

# Pseudocount of zero-effect runs that shrinks each hour effect toward zero.
_NEUTRAL_RUNS = 30


def train_duration_model(logs: DataFrame, path: str) -> None:
    """Fit on logs with a valid ``run_sec`` and save the model in a new folder."""
    runs = logs.filter(VALID_DURATION_FILTER)
    _compute_hour_effects(runs).write.parquet(f"{path}/hours")

    # Round to three decimals to bound the size of each histogram.
    adjusted_df = (
        _with_hour_effect(runs, path)
        .groupBy(
            "run_title",
            "run_file",
            F.expr("rint((log1p(run_sec) - hour_effect) * 1000) / 1000 AS log_sec"),
        )
        .count()
        .selectExpr(
            "*",
            f"explode(array('{_GLOBAL_GROUP_KEY}', {', '.join(_PEER_GROUP_KEYS.values())})) AS peers",
        )
        .filter("peers IS NOT NULL")
    )
    (
        cumulative_histogram(adjusted_df, ["peers"], "log_sec", weight="count")
        .groupBy("peers", "group_size")
        .agg(percentile("log_sec", 50).alias("log_median"))
        .withColumnRenamed("group_size", "runs")
        .write.parquet(f"{path}/medians")
    )


def predict_duration(logs: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_sec`` from a saved model."""
    medians = LookupTable.of(
        logs.sparkSession.read.schema(_MEDIANS_SCHEMA).parquet(f"{path}/medians"),
        overall=f"coalesce(max(if(peers = '{_GLOBAL_GROUP_KEY}', log_median, NULL)), 0)",
    )
    df = _with_hour_effect(logs, path)
    df = df.selectExpr(
        "*", *[f"{key_sql} AS _{level}" for level, key_sql in _PEER_GROUP_KEYS.items()]
    )
    estimate_sql = f"{medians.metrics['overall']!r}D"
    for level in _GROUPING_LEVELS:
        runs_col = f"{level}_runs"
        median_col = f"{level}_log"
        lookup = medians.select(
            f"peers AS _{level}", f"runs AS {runs_col}", f"log_median AS {median_col}"
        )
        df = lookup.join(df, f"_{level}", "left")
        weighted_sum_sql = (
            f"coalesce({runs_col} * {median_col}, 0) + {_PRIOR_RUNS}D * {estimate_sql}"
        )
        estimate_sql = (
            f"({weighted_sum_sql}) / (coalesce({runs_col}, 0) + {_PRIOR_RUNS}D)"
        )
    prediction_sql = f"expm1(greatest({estimate_sql} + hour_effect, 0))"
    return df.selectExpr(*logs.columns, f"{prediction_sql} AS predicted_sec")


def with_baseline(logs: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add ``baseline_sec``: the file's median training duration, or the global median if unseen."""
    # Also count every run under a null ``run_file`` to compute the global median.
    runs = training_df.filter(VALID_DURATION_FILTER).selectExpr(
        "explode(array_distinct(array(run_file, NULL))) AS run_file", "run_sec"
    )
    medians = LookupTable.of(
        cumulative_histogram(runs, ["run_file"], "run_sec")
        .groupBy("run_file")
        .agg(percentile("run_sec", 50).alias("baseline_sec")),
        overall="coalesce(max(if(run_file IS NULL, baseline_sec, NULL)), 0)",
    )
    return medians.join(logs, "run_file", "left").fillna(
        medians.metrics["overall"], "baseline_sec"
    )


def _compute_hour_effects(runs: DataFrame) -> DataFrame:
    """Estimate each start hour's effect from log-duration residuals against the per-file mean."""
    file_window = Window.partitionBy("run_file")
    return (
        runs.dropna(subset=["run_file", "_datetime"])
        .groupBy("run_file", hour_of_day("_datetime").alias("start_hour"))
        .agg(F.expr("count(*) AS runs"), F.expr("sum(log1p(run_sec)) AS total"))
        .withColumn(
            "file_mean",
            F.sum("total").over(file_window) / F.sum("runs").over(file_window),
        )
        .groupBy("start_hour")
        .agg(
            F.expr(
                f"sum(total - runs * file_mean) / (sum(runs) + {_NEUTRAL_RUNS}) hour_effect"
            )
        )
    )


def _with_hour_effect(logs: DataFrame, path: str) -> DataFrame:
    # Safe to broadcast: at most 24 rows.
    effects = broadcast(
        logs.sparkSession.read.schema(_HOUR_EFFECTS_SCHEMA).parquet(f"{path}/hours")
    )
    logs_with_hour = logs.withColumn("start_hour", hour_of_day("_datetime"))
    return logs_with_hour.join(effects, "start_hour", "left").fillna(0.0, "hour_effect")
