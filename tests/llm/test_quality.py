import numpy as np
import pytest

from runsift.llm.corpus import read_table
from runsift.llm.ordinal import fit_ordinal
from runsift.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    drop_low_quality,
    fit_quality_model,
    ratings_from_labels,
    score_quality,
)
from tests.llm.support import documents, create_df
from tests.support import get_sample_data_dir

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_fit_ordinal_recovers_known_five_grade_model():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 1.0, 0.0, 0.0])
    thresholds = np.array([-2.0, -0.5, 1.0, 3.0])
    feature_matrix = rng.random((20_000, 5)) < 0.5
    grades = 10 * np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    counts = feature_matrix.sum(axis=1)
    features = np.nonzero(feature_matrix)[1]
    model = fit_ordinal(counts, features, grades, 5)
    assert model.weights == pytest.approx(weights, abs=0.3)
    assert model.thresholds == pytest.approx(thresholds, abs=0.3)
    predictions = model.expected_grades(model.scores(counts, features))
    assert predictions.mean() == pytest.approx(grades.mean(), abs=1.5)


def test_fit_ordinal_selects_only_informative_features():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((1500, 3000)) < np.where(
        np.arange(3000) < 10, 0.015, 0.1
    )
    grades = 1 - feature_matrix[:, :10].any(axis=1)
    train, test = (
        (split.sum(axis=1), np.nonzero(split)[1])
        for split in np.split(feature_matrix, [1000])
    )
    model = fit_ordinal(*train, grades[:1000], 3000)
    assert np.flatnonzero(model.weights).tolist() == list(range(10))
    assert (model.expected_grades(model.scores(*test)).round() == grades[1000:]).all()


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs = read_table(spark, data_dir, "documents")
    ratings = ratings_from_labels(read_table(spark, data_dir, "labels"))
    model = fit_quality_model(docs, ratings.filter("doc_id % 4 != 0"))
    held_out_df = score_quality(
        docs.join(ratings.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    keep_rates = dict(
        held_out_df.selectExpr("grade", "int(kept) AS n")
        .groupBy("grade")
        .avg("n")
        .collect()
    )
    assert (
        keep_rates[CLEAN] > 0.99
        and keep_rates[TOXIC] < 0.15
        and keep_rates[JUNK] < 0.02
    )


def test_null_flag_yields_null_grade_unless_other_flag_determines_it(spark):
    flags = [
        (0, 0, None),
        (1, None, 1),
        (2, 1, 0),
        (3, 1, None),
        (4, None, 0),
        (5, 0, 1),
    ]
    ratings = ratings_from_labels(
        create_df(spark, flags, "doc_id bigint, quality int, toxic int")
    )
    assert dict(ratings.collect()) == {
        0: JUNK,
        1: TOXIC,
        2: CLEAN,
        3: None,
        4: None,
        5: JUNK,
    }


def test_scores_edge_case_rows_and_preserves_columns(spark):
    rated_rows = [
        (n, "a fine plain sentence" if n % 2 else "BUY!! NOW!!") for n in range(60)
    ]
    edge_cases = [
        (None, "a fine plain sentence"),
        (70, None),
        (71, ""),
        (72, "BUY!! NOW!! " * 50_000),
    ]
    docs = documents(
        spark, [*rated_rows, rated_rows[1], *edge_cases]
    ).withColumnRenamed("id", "kept")
    grades = [(n, n % 2 * 4) for n in range(60)] + [
        (1, 4),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    model = fit_quality_model(
        docs, create_df(spark, grades, RATINGS_SCHEMA), max_examples=50
    )
    scored = {row.doc_id: row for row in score_quality(docs, model).collect()}
    assert scored[70].expected_grade == scored[71].expected_grade
    assert scored[0].expected_grade < 0.5 and scored[1].expected_grade > 3.5
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    retained_ids = sorted(
        row.doc_id or -1
        for row in filtered_df.collect()
        if row.text and row.kept == "extra"
    )
    assert retained_ids == [-1, 1, *range(1, 60, 2)]


@pytest.mark.parametrize("ratings", [[], [(1, 3)]])
def test_keeps_all_documents_with_fewer_than_two_grades(spark, ratings):
    docs = documents(spark, [(1, "text"), (2, None)])
    model = fit_quality_model(docs, create_df(spark, ratings, RATINGS_SCHEMA))
    assert drop_low_quality(docs, model).count() == 2
    assert score_quality(documents(spark, []), model).collect() == []
