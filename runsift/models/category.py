"""Predict a log's large category from its program's title and file name.

Programs seen in training get their most frequent label. Unseen programs are classified with naive
Bayes on the words in their title and file name, which lets labels generalize to renamed programs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, get, lit

from runsift.operators.aggregations import most_frequent
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint

# SQL aggregates for model and baseline accuracy on labelled logs.
ACCURACY_METRICS = {
    f"{scope}{name}_accuracy": f"avg(if({condition}, int({name}_category = large_category), NULL))"
    for name in ("predicted", "baseline")
    for scope, condition in (("", "true"), ("unseen_", "is_unseen"))
}

_FILE_LABELS_SCHEMA = "run_file string, file_label string, file_confidence double"
_MAJORITY_LABEL_SCHEMA = "common_label string"

_NAME_SQL = "concat_ws(' ', run_title, run_file)"
_WORDS_SQL = r"regexp_extract_all(lower(name), r'\p{L}+', 0)"


def train_category_model(training_df: DataFrame, path: str) -> None:
    """Fit on logs with a ``large_category`` and save the model in a new folder."""
    counts = checkpoint(
        training_df.groupBy(
            "run_file", expr(f"{_NAME_SQL} AS name"), "large_category"
        ).count()
    )
    top_label = most_frequent("large_category", "count")

    def count_labels_by(*keys: str) -> DataFrame:
        return counts.groupBy(*keys, "large_category").agg(expr("sum(count) AS count"))

    count_labels_by().select(top_label.alias("common_label")).write.parquet(
        f"{path}/common"
    )
    confidence = expr("(max(count) + 1) / (sum(count) + 2) AS file_confidence")
    file_groups = (
        count_labels_by("run_file").filter("run_file IS NOT NULL").groupBy("run_file")
    )
    file_groups.agg(top_label.alias("file_label"), confidence).write.parquet(
        f"{path}/files"
    )

    # Square-root weights keep a high-volume program from dominating the words in its name.
    examples = counts.selectExpr(
        f"{_WORDS_SQL} AS words", "large_category", "sqrt(count) AS weight"
    )
    stages = [
        StringIndexer(
            inputCol="large_category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="words", outputCol="features", numFeatures=2**14),
        NaiveBayes(weightCol="weight", smoothing=0.05),
    ]
    Pipeline(stages=stages).fit(examples).save(f"{path}/words")


def predict_category(logs: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` from a saved model, and ``baseline_category``.

    The baseline matches on the exact file name and falls back to the majority label.
    """
    spark = logs.sparkSession
    named_df = logs.withColumn("name", expr(_NAME_SQL))
    name_lookup = LookupTable.of(
        _predict_name_labels(named_df.select("name").distinct(), path)
    )
    file_lookup = LookupTable.of(
        spark.read.schema(_FILE_LABELS_SCHEMA).parquet(f"{path}/files")
    )
    return (
        file_lookup.join(name_lookup.join(named_df, "name", "left"), "run_file", "left")
        .withColumn("common_label", lit(_read_majority_label(spark, path)))
        .selectExpr(
            *logs.columns,
            "coalesce(file_label, word_label) AS predicted_category",
            "coalesce(file_confidence, word_confidence) AS confidence",
            "coalesce(file_label, common_label) AS baseline_category",
            "file_label IS NULL AS is_unseen",
        )
    )


def _predict_name_labels(names: DataFrame, path: str) -> DataFrame:
    indexer, hasher, classifier = PipelineModel.load(f"{path}/words").stages
    scored_df = classifier.transform(
        hasher.transform(names.withColumn("words", expr(_WORDS_SQL)))
    )
    return scored_df.select(
        "name",
        get(lit(list(indexer.labels)), col("prediction").cast("int")).alias(
            "word_label"
        ),
        array_max(vector_to_array("probability")).alias("word_confidence"),
    )


def _read_majority_label(spark: SparkSession, path: str) -> str:
    return (
        spark.read.schema(_MAJORITY_LABEL_SCHEMA)
        .parquet(f"{path}/common")
        .first()
        .common_label
    )
