"""Count tokens per document in flat, unindexed token files.

Each file is an array of little-endian token ids with an end-of-document id after every document.
Tasks scan their own blocks for that id. A prefix scan over one summary row per block then gives
each block the start offset of its first document and the number of preceding documents.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, expr, lit, posexplode

from runsift.llm.batches import Columns, map_partitions, to_lists
from runsift.llm.file_blocks import create_file, split_into_blocks, open_file
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint
from runsift.sources.filesystem import FileSystem

# The id after the last rank of the public 50k BPE vocabularies, and their pre-tokenization regex.
END_OF_DOCUMENT = 50256
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def count_tokens(
    files: DataFrame,
    separator: int = END_OF_DOCUMENT,
    token_bytes: int = 2,
    block_tokens: int = 8 * 2**20,
) -> DataFrame:
    """Count tokens per document in ``files`` (``path``, ``size``), e.g. from :func:`list_files`.

    Returns each document's ``path``, zero-based ``ordinal`` in that file, ``first_token`` index,
    ``n_tokens`` excluding the separator, and ``terminated``. Consecutive separators delimit an
    empty document. Tokens after a file's last separator form an unterminated document, and a
    trailing partial token is ignored. Empty files and duplicate or null entries add no rows.
    """
    scanned_blocks = checkpoint(
        map_partitions(
            split_into_blocks(files, block_tokens * token_bytes),
            partial(_find_document_ends, separator=separator, token_bytes=token_bytes),
            "path string, block_start bigint, file_tokens bigint, ends array<bigint>",
        ).filter("size(ends) > 0")
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned_blocks.selectExpr(
        "path",
        "block_start",
        "size(ends) AS documents",
        "element_at(ends, -1) AS last_end",
    )
    block_offsets = summaries.select(
        "path",
        "block_start",
        coalesce(F.sum("documents").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias("end_before"),
    )
    doc_starts_expr = (
        "transform(ends, (_, n) -> coalesce(get(ends, n - 1), end_before) + 1)"
    )
    return (
        LookupTable.of(block_offsets)
        .join(scanned_blocks, ["path", "block_start"])
        .withColumn("firsts", expr(doc_starts_expr))
        .select(
            "*", posexplode(arrays_zip("firsts", "ends")).alias("number", "document")
        )
        .selectExpr(
            "path",
            "documents_before + number AS ordinal",
            "document.firsts AS first_token",
            "document.ends - document.firsts AS n_tokens",
            "document.ends < file_tokens AS terminated",
        )
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    ranks_file: str,
    separator: int = END_OF_DOCUMENT,
    token_bytes: int = 2,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize ``text`` with the BPE ranks in ``ranks_file`` and write one file per partition.

    Returns a manifest of each row's ``doc_id``, ``path``, ``ordinal`` and file ``size``. Every task
    attempt writes to a unique name, so the listed files are complete even after executor loss, and
    any others in ``folder`` are orphans. Every row is written, including duplicates; null text
    becomes an empty document.
    """
    lines = (line.split() for line in Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if (
        separator in ranks.values()
        or max(separator, *ranks.values()) >= 256**token_bytes
    ):
        raise ValueError(
            "the separator must be no token, and every id must fit token_bytes"
        )
    encoding = tiktoken.Encoding(
        "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    spark = docs.sparkSession
    write = partial(
        _write_partition,
        folder=FileSystem(spark, folder).uri(folder),
        vocabulary=spark.sparkContext.broadcast(encoding),
        ending=np.array([separator], f"<u{token_bytes}"),
    )
    manifest = checkpoint(
        map_partitions(
            docs.selectExpr(
                "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
            ),
            write,
            "doc_id bigint, path string, ordinal bigint, written bigint",
        )
    )
    sizes = manifest.groupBy("path").agg(F.max("written").alias("size"))
    return (
        LookupTable.of(sizes)
        .join(manifest, "path")
        .select("doc_id", "path", "ordinal", "size")
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], separator: int, token_bytes: int
) -> Iterator[Columns]:
    """Yield the token indices at which documents end in each block."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = block["block_start"] // token_bytes
        end = block["block_end"] // token_bytes
        with open_file(block["path"]) as file:
            data = file.read_at((end - start) * token_bytes, block["block_start"])
        tokens = np.frombuffer(data, f"<u{token_bytes}", count=end - start)
        doc_ends = start + np.flatnonzero(tokens == separator)
        file_tokens = block["size"] // token_bytes
        if start < end == file_tokens and tokens[-1] != separator:
            doc_ends = np.append(doc_ends, file_tokens)
        yield {
            "path": [block["path"]],
            "block_start": [block["block_start"]],
            "file_tokens": [file_tokens],
            "ends": to_lists(np.array([len(doc_ends)]), doc_ends),
        }


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Broadcast,
    ending: np.ndarray,
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/{uuid.uuid4().hex}.bin"
    n_docs = 0
    encode = partial(vocabulary.value.encode_to_numpy, disallowed_special=())
    with create_file(path) as file:
        for batch in chain([first_batch], batches):
            chunks = [
                part
                for text in batch["text"].to_pylist()
                for part in (encode(text), ending)
            ]
            file.write(np.concatenate(chunks).astype(ending.dtype).tobytes())
            yield {
                "doc_id": batch["doc_id"],
                "path": [path] * batch.num_rows,
                "ordinal": np.arange(n_docs, n_docs + batch.num_rows),
                "written": np.full(batch.num_rows, file.tell()),
            }
            n_docs += batch.num_rows
