import base64
import random

import numpy as np
import pytest

from runsift.llm.file_blocks import list_files
from runsift.llm.token_files import count_tokens, write_token_files
from tests.llm.support import documents, create_df

END = 300


def split_documents(tokens):
    spans, start = [], 0
    for index, token in enumerate(tokens):
        if token == END:
            spans.append((len(spans), start, index - start, True))
            start = index + 1
    return spans + [(len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize("token_bytes", [2, 4])
def test_merges_documents_across_block_boundaries(spark, tmp_path, token_bytes):
    rng = random.Random(0)
    tokens_by_file = {
        "mixed": [END if rng.random() < 0.15 else 7 for _ in range(130)],
        "long one%": [1] * 150 + [END],
        "edges": [END, END] + [1] * 47 + [END, END] + [1] * 49,
        # A misaligned read at an odd byte offset would mistake these tokens for the separator.
        "no separator": [(END % 256) << 8, END // 256] * 30,
        "empty": [],
    }
    for name, tokens in tokens_by_file.items():
        partial_token = b"\x01" * (name == "edges")
        (tmp_path / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes() + partial_token
        )
    files_df = list_files(spark, str(tmp_path))
    files_df = files_df.union(
        create_df(spark, [(None, 4), ("x", None)], "path string, size bigint")
    )
    rows = count_tokens(
        files_df.union(files_df), END, token_bytes, block_tokens=50
    ).collect()
    expected = [
        row for tokens in tokens_by_file.values() for row in split_documents(tokens)
    ]
    assert sorted(row[1:] for row in rows) == sorted(expected)


@pytest.fixture
def byte_ranks(tmp_path):
    """Write a tiktoken vocabulary with one token per byte and return its path."""
    path = tmp_path / "bytes.tiktoken"
    path.write_text(
        "".join(f"{base64.b64encode(bytes([n])).decode()} {n}\n" for n in range(256))
    )
    return str(path)


def test_token_counts_match_written_documents(spark, tmp_path, byte_ranks):
    texts = [
        (1, "héllo"),
        (1, "héllo"),
        (2, None),
        (3, ""),
        (None, "ab"),
        (4, "word " * 50_000),
    ]
    manifest_df = write_token_files(
        documents(spark, texts), f"{tmp_path}/tokens", byte_ranks, END
    )
    counts_df = count_tokens(manifest_df, END, block_tokens=100_000).join(
        manifest_df, ["path", "ordinal"]
    )
    assert sorted((row.n_tokens, row.doc_id) for row in counts_df.collect()) == sorted(
        (len((text or "").encode()), doc_id) for doc_id, text in texts
    )


def test_empty_input_returns_no_rows(spark, tmp_path, byte_ranks):
    manifest_df = write_token_files(
        documents(spark, []), f"{tmp_path}/tokens", byte_ranks, END
    )
    assert count_tokens(manifest_df, END).collect() == []


def test_rejects_separator_in_vocabulary(spark, tmp_path, byte_ranks):
    with pytest.raises(ValueError):
        write_token_files(documents(spark, []), str(tmp_path), byte_ranks, separator=10)
