import random
from collections import Counter

import pytest

from runsift.llm import mixing
from runsift.llm.mixing import Tempered, mix_to_targets, rake
from runsift.llm.queries import TRAINING_MIX, training_mix
from tests.llm.support import create_df, uses_python_udf, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


def shares(rows, column, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * (
            row[weight_column] if weight_column else 1
        )
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_meets_all_marginal_targets_with_correlated_columns(spark):
    rng, rows = random.Random(0), []
    for n in range(12_000):
        source = rng.choices(["web", "books", None], [7, 2, 1])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (n, source, lang, rng.randrange(2 + (lang == "en")), rng.randrange(1, 200))
        )
    targets = {
        "topic": Tempered(0),
        "lang": {"en": 7, "de": 3, "absent": 5},
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
    }
    mixed_df = mix_to_targets(
        with_conflicting_columns(create_df(spark, rows, SCHEMA)), targets, 0.3
    )
    actual = mixed_df.collect()
    assert len(actual) == len(rows) and not uses_python_udf(mixed_df)
    expected = targets | {
        "topic": dict.fromkeys(range(3), 1 / 3),
        "lang": {"en": 0.7, "de": 0.3},
    }
    for column, target in expected.items():
        assert shares(actual, column, "probability") == pytest.approx(target, abs=1e-3)
        assert shares(actual, column, "selected") == pytest.approx(target, abs=0.03)
    weighted_tokens = sum(row.n_tokens * row.probability for row in actual)
    assert weighted_tokens == pytest.approx(
        0.3 * sum(row.n_tokens for row in actual), rel=1e-3
    )


@pytest.mark.parametrize("cells_per_task", [0, 1000])
def test_sampling_rates_match_hand_computed_values(spark, monkeypatch, cells_per_task):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    token_counts = {
        "large": 880,
        "small": 100,
        "unlisted": 20,
        "empty": None,
        "negative": -5,
    }
    docs = create_df(
        spark,
        [(None, source, None, None, n) for source, n in token_counts.items()],
        SCHEMA,
    )
    rates = rake(docs, {"source": {"large": 1, "small": 1, "empty": 1}}, 0.44)
    assert {row.source: row.probability for row in rates.collect()} == pytest.approx(
        {"large": 0.25, "small": 1, "unlisted": 0, "empty": 0, "negative": 0}
    )


def test_rows_with_same_id_are_sampled_together(spark):
    rows = [(n, "web", None, None, 5) for n in [*range(30), None]] * 2
    actual = mix_to_targets(create_df(spark, rows, SCHEMA), TRAINING_MIX).collect()
    assert (
        len(actual) == 62 and len({(row.doc_id, row.selected) for row in actual}) == 31
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_to_targets(create_df(spark, [], SCHEMA), TRAINING_MIX).collect() == []


def test_training_mix_query_applies_temperature_sampling(spark, sample_dir):
    rows = training_mix(spark, sample_dir).collect()
    for column, target in TRAINING_MIX.items():
        weights = {
            key: share**target.exponent
            for key, share in shares(rows, column, None).items()
        }
        expected = {
            key: weight / sum(weights.values()) for key, weight in weights.items()
        }
        assert shares(rows, column, "probability") == pytest.approx(expected, abs=2e-3)
