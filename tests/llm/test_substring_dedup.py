import hashlib
import random

import pytest

from runsift.llm.queries import repeated_passages
from runsift.llm.substring_dedup import remove_repeats
from tests.llm.support import documents, create_df, prose, read_parquet_rows


def compute_expected_retained_words(texts, window):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        expected[doc_id] = (
            len(words),
            len(removed),
            [w for n, w in enumerate(words) if n not in removed],
        )
        seen.update(ngrams)
    return expected


def outcome(rows):
    return {
        r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in rows
    }


@pytest.mark.parametrize(("window", "vocabulary"), [(13, 2), (6, 4)])
def test_deduplication_is_exact_when_anchors_recur_in_many_contexts(
    spark, window, vocabulary
):
    rng = random.Random(window)
    texts = {
        n * 7 - 50: " ".join(prose(rng, rng.randrange(90), vocabulary))
        for n in range(80)
    }
    passage = prose(rng, 60)
    long_doc = prose(rng, 30_000)
    for n in range(30):
        excerpt = passage[rng.randrange(20) : 60 - rng.randrange(35)]
        texts[1000 + n] = " ".join(prose(rng, n) + excerpt + prose(rng, 30 - n))
    texts |= {
        2000: " ".join(long_doc),
        2001: "\t".join(long_doc[5:20_000] + ["other"] + long_doc[20_001:]),
    }
    texts |= {2002: None, 2003: "", 2004: " \n ", 2005: "go " * 40, 2006: "go " * 13}
    rows = remove_repeats(documents(spark, texts.items()), window).collect()
    assert outcome(rows) == compute_expected_retained_words(texts, window)


def test_preserves_whitespace_and_returns_one_row_per_non_null_id(spark):
    rows = [(1, "a b c d"), (2, "x\n\na b c  d\ty é"), (2, "a"), (3, "p q r p q r")]
    rows += [rows[0], (None, "p q r"), (4, None)]
    deduplicated_df = remove_repeats(documents(spark, rows), 3).orderBy("doc_id")
    assert [(row.doc_id, row.text, row.spans) for row in deduplicated_df.collect()] == [
        (1, "a b c d", []),
        (2, "x\n\ny é", [(1, 5)]),
        (3, "p q r p q r", []),
        (4, None, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_query_hashes_retained_words(spark, sample_dir, tmp_path):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    texts |= {-1: None, -2: "\x0b \x1c  x\r\n"}
    docs = create_df(spark, texts.items(), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row[0]: row[1:] for row in repeated_passages(spark, str(tmp_path)).collect()
    } == {
        doc_id: (
            n_words,
            n_removed,
            hashlib.sha256(b" ".join(retained_words)).hexdigest(),
        )
        for doc_id, (
            n_words,
            n_removed,
            retained_words,
        ) in compute_expected_retained_words(texts, 13).items()
    }
