"""Score document quality with an ordinal regression model fitted to a labelled sample."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64

from runsift.llm.batches import (
    Columns,
    from_lists,
    limit_batch_bytes,
    map_batches,
    to_lists,
)
from runsift.llm.corpus import document_texts
from runsift.llm.ordinal import OrdinalModel, fit_ordinal
from runsift.llm.text_features import text_stat_feature_ids, hashed_features
from runsift.operators.lookup import LookupTable

JUNK, TOXIC, CLEAN = range(3)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` derived from the 0/1 flags ``quality`` and ``toxic``.

    A document is clean only if ``quality`` is 1 and ``toxic`` is 0. The grade is null if null flags
    leave it undetermined.
    """
    return labels.selectExpr(
        "doc_id",
        f"CASE WHEN quality = 0 THEN {JUNK} WHEN toxic = 1 THEN {TOXIC} "
        f"WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END AS grade",
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8000,
    feature_bits: int = 20,
) -> OrdinalModel:
    """Fit a model to ``ratings`` (``doc_id``, integer ``grade``) of ``docs`` (``doc_id``, ``text``).

    At most ``max_examples`` ratings are sampled by hash, and only their features are collected to
    the driver. Null ratings, duplicates and ratings with no matching document are dropped;
    conflicting ratings of the same document are all kept. With only one distinct grade the model
    always predicts that grade, and with no usable ratings it always predicts ``CLEAN``.
    """
    texts = document_texts(docs)
    sample = LookupTable.of(
        ratings.selectExpr("bigint(doc_id) AS doc_id", "int(grade) AS grade")
        .dropna()
        .distinct()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit("sample")), "grade")
        .limit(max_examples),
        examples="count(*)",
    )
    if not sample.metrics["examples"]:
        return OrdinalModel(
            np.array([CLEAN]), np.empty(0), np.zeros(2**feature_bits, np.float32)
        )
    examples = map_batches(
        sample.join(texts, "doc_id"),
        partial(_with_features, feature_bits=feature_bits),
        "doc_id bigint, grade int, features array<int>",
    ).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    counts, features = from_lists(examples["features"].combine_chunks())
    grades = examples["grade"].to_numpy()
    forced_features = text_stat_feature_ids(feature_bits).tolist()
    return fit_ordinal(
        counts, features.to_numpy(), grades, 2**feature_bits, forced_features
    )


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` to every row, without a shuffle.

    ``tail_probability`` is ``P(grade >= min_grade)``, where ``min_grade`` defaults to the highest
    grade. A row is kept if this is at least ``min_probability``. Null text is scored as an empty
    string. Existing columns with these three names are replaced; all others pass through.
    """
    limit_batch_bytes(docs.sparkSession)
    # Broadcast only the arrays, since executors cannot import the model class.
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))
    min_grade_index = int(
        np.searchsorted(
            model.grades, model.grades[-1] if min_grade is None else min_grade
        )
    )

    @arrow_udf("expected_grade double, tail_probability double")
    def predict_grade(texts: pa.Array) -> pa.Array:
        local_model = OrdinalModel(**broadcast_params.value)
        scores = local_model.scores(
            *hashed_features(texts, len(local_model.weights).bit_length() - 1)
        )
        return pa.StructArray.from_arrays(
            [
                local_model.expected_grades(scores),
                local_model.tail_probabilities(scores)[:, min_grade_index].copy(),
            ],
            ["expected_grade", "tail_probability"],
        )

    # Mark the UDF as nondeterministic so predicate pushdown does not evaluate it twice.
    scored_df = docs.select(
        struct("*").alias("document"),
        predict_grade.asNondeterministic()(col("text").cast("string")).alias("result"),
    )
    passthrough_cols = docs.drop("expected_grade", "tail_probability", "kept").columns
    return scored_df.select(
        *[col("document")[name].alias(name) for name in passthrough_cols],
        "result.*",
        (col("result.tail_probability") >= min_probability).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, model: OrdinalModel, **options: float
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` keeps, preserving all columns."""
    wrapped_df = docs.select(struct("*").alias("original"), "text")
    return (
        score_quality(wrapped_df, model, **options).filter("kept").select("original.*")
    )


def _with_features(batch: pa.RecordBatch, feature_bits: int) -> Columns:
    features = to_lists(*hashed_features(batch["text"], feature_bits))
    return {"doc_id": batch["doc_id"], "grade": batch["grade"], "features": features}
