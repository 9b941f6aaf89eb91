"""Split files into byte ranges that tasks can read independently."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from runsift.session import checkpoint_and_measure, configure


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` (a URI) and ``size`` of the non-empty files in ``folder``."""
    reader = (
        configure(spark).read.format("binaryFile").option("recursiveFileLookup", "true")
    )
    return reader.load(folder).selectExpr(
        "_metadata.file_path AS path", "length AS size"
    )


def split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block: file ``path`` and ``size``, ``block_start`` and ``block_end``.

    Each partition covers about ``block_bytes``, so large files are read in parallel. Duplicate file
    entries are read once. Empty files and entries with a null path or size are skipped.
    """
    files, metrics = checkpoint_and_measure(
        files.select("path", "size").filter("path IS NOT NULL AND size > 0").distinct(),
        size="coalesce(sum(size), 1)",
    )
    return (
        files.withColumn(
            "block_start", expr(f"explode(sequence(0L, size - 1, {block_bytes}))")
        )
        .withColumn("block_end", expr(f"least(block_start + {block_bytes}, size)"))
        .repartition(math.ceil(metrics["size"] / block_bytes))
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success.

    Parent directories are created as needed. The temporary name starts with an underscore, which
    hides it from :func:`list_files`.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, path)
