"""Models trained and evaluated on a time-based split of ``run_logs``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from runsift.functions.predicates import must_not_filter, time_literal
from runsift.models import category, clusters, duration, forecast
from runsift.rules.induction import evaluate_rules, induce_rules
from runsift.session import checkpoint_and_measure, create_scratch_folder
from runsift.sources.datasets import read_dataset

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = "2021-03-30 00:00:00"
FORECAST_CUTOFF = "2021-04-02 00:00:00"


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the large category of every log that is unlabelled or outside the training period."""
    train_df, test_df = _train_test_split(spark, data_dir, "large_category IS NOT NULL")
    output_cols = (
        "log_id",
        "large_category AS stored_category",
        "predicted_category",
        "confidence",
    )
    if train_df.isEmpty():
        empty_df = train_df.selectExpr(
            "*", "'' AS predicted_category", "0D AS confidence"
        )
        return empty_df.selectExpr(*output_cols)
    model_path = f"{create_scratch_folder(spark)}/category_model"
    category.train_category_model(train_df, model_path)
    predictions_df = category.predict_category(test_df, model_path).select(
        "log_id",
        "large_category",
        "predicted_category",
        "confidence",
        "baseline_category",
        "is_unseen",
    )
    return _checkpoint_and_log_metrics(
        "category model", predictions_df, category.ACCURACY_METRICS
    ).selectExpr(*output_cols)


def run_sec_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of every log outside the training period or without a valid duration."""
    train_df, test_df = _train_test_split(
        spark, data_dir, duration.VALID_DURATION_FILTER
    )
    if train_df.isEmpty():
        return train_df.selectExpr("log_id", "run_sec", "0D AS predicted_sec")
    model_path = f"{create_scratch_folder(spark)}/duration_model"
    duration.train_duration_model(train_df, model_path)
    predictions_df = duration.with_baseline(
        duration.predict_duration(test_df, model_path), train_df
    ).select("log_id", "run_sec", "predicted_sec", "baseline_sec")
    return _checkpoint_and_log_metrics(
        "duration model", predictions_df, duration.ERROR
    ).drop("baseline_sec")


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly log volume per large category three days ahead."""
    forecast_df = forecast.load_forecast(
        read_dataset(spark, data_dir, "run_logs"), FORECAST_CUTOFF
    )
    return _checkpoint_and_log_metrics("load forecast", forecast_df, forecast.ERROR)


def program_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group programs into four clusters by their hour-of-day load profile."""
    return clusters.program_load_clusters(read_dataset(spark, data_dir, "run_logs"))


def rule_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a rule set from labelled logs before the cutoff and evaluate it on the later ones."""
    train_df, test_df = _train_test_split(spark, data_dir, "true")
    return evaluate_rules(induce_rules(train_df), test_df)


def _train_test_split(
    spark: SparkSession, data_dir: str, train_filter: str
) -> tuple[DataFrame, DataFrame]:
    """Split logs into those stored before the cutoff that match ``train_filter``, and the rest."""
    logs_df = read_dataset(spark, data_dir, "run_logs")
    is_training = expr(train_filter) & (
        col("stored_time") < time_literal(TRAINING_CUTOFF)
    )
    return logs_df.filter(is_training), logs_df.filter(must_not_filter(is_training))


def _checkpoint_and_log_metrics(
    model_name: str, predictions_df: DataFrame, metric_exprs: dict[str, str]
) -> DataFrame:
    """Checkpoint the predictions to avoid recomputation, and log model and baseline metrics."""
    predictions_df, metrics = checkpoint_and_measure(predictions_df, **metric_exprs)
    logger.info("%s: %s", model_name, metrics)
    return predictions_df
