import math

import numpy as np

from runsift.llm import embedding_dedup
from runsift.llm.embedding_dedup import count_collisions, embedding_components
from tests.llm.support import (
    compute_connected_components,
    track_tiled_row_counts,
    create_df,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def collect_components(spark, rows, **options):
    components_df = embedding_components(
        with_conflicting_columns(create_df(spark, rows, SCHEMA)), **options
    )
    assert components_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    return {
        row.vec_id: (row.n_links, row.component_id) for row in components_df.collect()
    }


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_counts_collisions_within_radius_of_each_query():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(9, 300))
    points = rng.normal(size=(9, 255))
    expected = (abs(queries[:, :, None] - points[:, None, :]) <= 0.4).sum(axis=0)
    assert (count_collisions(queries, points, 0.4) == expected).all()


def test_components_match_brute_force_across_cells_and_blocks(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))[
        np.r_[np.zeros(200, int), rng.integers(60, size=400)]
    ]
    embeddings = centroids + rng.normal(size=centroids.shape) * 0.27
    embeddings[500:540] = embeddings[0]
    labels = rng.integers(2, size=len(embeddings))
    adjacency = (l2_normalize(embeddings) @ l2_normalize(embeddings).T >= 0.93) & (
        labels[:, None] == labels
    )
    expected = compute_connected_components(
        range(len(embeddings)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    rows = list(zip(range(len(embeddings)), embeddings.tolist(), labels.tolist()))
    assert (
        collect_components(spark, rows, cell_size=50, target_recall=1 - 1e-7)
        == expected
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(1000, 64)))
    orthogonal = rng.normal(size=(1000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.930001, 0.929999], 500)[:, None]
    embeddings = np.vstack(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    rows = [(i, vector, 0) for i, vector in enumerate(embeddings.tolist())]
    actual = collect_components(spark, rows, cell_size=200)
    assert sum(actual[i][0] for i in range(500)) >= 497
    assert sum(actual[i][0] for i in range(500, 1000)) == 0


def test_skips_pairwise_comparisons_within_dense_cluster(spark, monkeypatch):
    rng = np.random.default_rng(3)
    noise_scale = np.repeat([0.02, 0.35], [1990, 10])[:, None]
    embeddings = np.ones(16) + rng.normal(size=(2000, 16)) * noise_scale
    expected_degrees = (
        l2_normalize(embeddings) @ l2_normalize(embeddings).T >= 0.93
    ).sum(axis=1) - 1
    tiled_row_counts = track_tiled_row_counts(monkeypatch, embedding_dedup)
    rows = [(i, vector, 0) for i, vector in enumerate(embeddings.tolist())]
    actual = collect_components(spark, rows, cell_size=20, target_recall=1 - 1e-7)
    assert [actual[i][0] for i in range(2000)] == expected_degrees.tolist()
    # Pairing all 100 blocks in each of the 32 partitioning rounds would emit over six million rows.
    assert tiled_row_counts[0] < 200_000


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = {row[0]: (0, row[0]) for row in rows}
    rows += [(30, [1e300, 2e300], 1), (31, [1e-300, 2e-300], 1)] * 2 + [
        (None, [1.0, 2.0], 1)
    ]
    assert collect_components(spark, rows) == singletons | {30: (1, 30), 31: (1, 30)}


def test_handles_empty_input(spark):
    assert collect_components(spark, []) == {}
