import random
from itertools import combinations

import pytest

from runsift.llm import jaccard_join
from runsift.llm.chosen_paths import BranchingParams
from runsift.llm.jaccard_join import jaccard_classes
from runsift.llm.queries import near_duplicate_classes
from tests.llm.support import (
    compute_connected_components,
    track_tiled_row_counts,
    documents,
    prose,
    read_parquet_rows,
)


def brute_force_jaccard_components(texts, threshold=0.8):
    shingles = {}
    for doc_id, text in texts.items():
        if words := (text or "").encode().lower().split():
            shingles[doc_id] = {
                hash(tuple(words[n : n + 5])) for n in range(max(1, len(words) - 4))
            }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if min(len(a), len(b)) >= 0.5 * max(len(a), len(b))
        and (overlap := len(a & b)) / (len(a) + len(b) - overlap) >= threshold
    ]
    return compute_connected_components(texts, edges)


def outcome(classes_df):
    rows = classes_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def test_link_counts_and_classes_match_brute_force(spark):
    rng = random.Random(3)
    base, passage, window_source, long_doc = (
        prose(rng, n) for n in (150, 40, 500, 30_000)
    )
    corpus = [
        [f"x{rng.random()}" if rng.random() < 0.012 else word for word in base]
        for _ in range(150)
    ]
    corpus += [passage + prose(rng, 25) for _ in range(100)]
    corpus += [window_source[n : n + 104] for n in range(0, 396, 9)]
    corpus += [base] * 40 + [
        long_doc,
        long_doc[1000:],
        ["Two", "words"],
        ["two", "WORDS"],
        ["two"],
    ]
    # This pair shares four of five shingles, so its Jaccard similarity is exactly 0.8.
    corpus += [list("abcdefghi"), list("abcdefgh")]
    rng.shuffle(corpus)
    texts = {n - 9: " ".join(words) for n, words in enumerate(corpus)}
    texts |= {1000: None, 1001: None, 1002: "", 1003: " "}
    docs = documents(spark, [*texts.items(), (0, texts[0]), (None, texts[1])])
    classes_df = jaccard_classes(
        docs, target_recall=0.999999, leaf_size=16, block_size=40
    )
    assert outcome(classes_df) == brute_force_jaccard_components(texts)


def test_dense_cluster_is_compared_only_with_non_members(spark, monkeypatch):
    base = " ".join(prose(random.Random(4), 300))
    texts = [(n, f"{base} stamp{n}") for n in range(1500)]
    texts.append((1500, " ".join([base, *prose(random.Random(5), 50)])))
    tiled_row_counts = track_tiled_row_counts(monkeypatch, jaccard_join)
    actual = outcome(jaccard_classes(documents(spark, texts), block_size=10))
    assert set(actual.values()) == {(1500, 0)}
    # Pairing all 150 blocks of a single bucket would produce 225,000 tiled rows.
    assert tiled_row_counts[0] < 30 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []


def test_recall_increases_with_runs_and_decreases_with_depth():
    branching = BranchingParams.at(0.8)
    assert branching.recall([1]) == pytest.approx(1 - (1 - 0.8**3) ** 3, abs=0.01)
    assert branching.recall([5]) < branching.recall([1]) < branching.recall([1, 1])
    assert BranchingParams.at(1.0).recall([9]) == 1


def test_near_duplicate_query_matches_brute_force_on_sample(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    assert outcome(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_jaccard_components(texts)
