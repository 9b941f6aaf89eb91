import hashlib
import random
import re
from collections import defaultdict

from runsift.llm.decontamination import drop_contaminated, find_contamination
from runsift.llm.queries import benchmark_contamination
from tests.llm.support import (
    documents,
    create_df,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(1, len(words) - 12)):
                item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    expected = {}
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids)),
            is_contaminated,
        )
    return expected


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


def test_contamination_matches_brute_force_ngram_search(spark):
    rng = random.Random(1)
    item_words = prose(rng, 13)
    items = [(i, " ".join(prose(rng, rng.randrange(7, 40), 2))) for i in range(25)]
    items += [
        (30, " ".join(item_words)),
        (30, "Lone"),
        (None, "no name"),
        (31, None),
        (32, "?!"),
    ]
    docs = [
        (i, ", ".join(prose(rng, rng.randrange(120), 2)).upper()) for i in range(60)
    ]
    docs += [
        (100, " ".join(prose(rng, 247) + item_words)),
        (101, " ".join(prose(rng, 248) + item_words)),
        (102, " ".join(item_words[:12])),
        (103, " ".join(prose(rng, 40_000) + item_words + ["LONE-wolf"])),
        (104, "No_name"),
        (105, None),
        (106, ""),
    ]
    docs_df = documents(spark, [*docs, docs[0], (None, "lone")])
    rows = find_contamination(docs_df, benchmark(spark, [*items, items[0]])).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row["items"], row.contaminated)
        for row in rows
    }
    assert len(rows) == len(docs)
    assert actual == compute_expected_contamination(docs, items)
    assert [actual[doc_id][3] for doc_id in (100, 101, 102)] == [True, False, False]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert sorted(drop_contaminated(docs_df, benchmark(spark, [])).collect()) == sorted(
        docs_df.collect()
    )
    assert not find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).collect()


def test_benchmark_contamination_hashes_matched_item_ids(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "benchmark")
    ]
    assert {
        row[0]: row[1:] for row in benchmark_contamination(spark, sample_dir).collect()
    } == {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, (
            n_words,
            n_hit,
            ids,
            is_contaminated,
        ) in compute_expected_contamination(docs, items).items()
    }
