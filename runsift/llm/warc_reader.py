"""Read WARC files in parallel blocks, using only record boundaries reachable from offset 0.

A payload may contain nested WARC records, so a task cannot identify record boundaries from its own
block alone.

1. Each task finds the candidate record offsets in its block and uses each record's length to find
   its successor. Pointer jumping within the block gives the exit offset of each candidate's chain.
2. Pointer jumping across blocks, in Spark, finds the exit offsets that are reachable from offset 0.
   The number of joins is logarithmic in the number of blocks per file.
3. Each task reads its block from the one reachable entry offset. Payloads are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runsift.llm.batches import Columns, map_partitions
from runsift.llm.file_blocks import split_into_blocks, open_file
from runsift.llm.warc_format import (
    RECORD_END,
    Reader,
    find_magic_offsets,
    read_record,
    next_record_offset,
)
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint, checkpoint_and_measure

DAMAGED = "damaged"

# Maps each output column to its WARC header field.
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}


def read_warc(files: DataFrame, block_bytes: int = 8 * 2**20) -> DataFrame:
    """Read one row per record of ``files`` (``path``, ``size``), plain or gzipped per record.

    Returns ``path``, ``offset``, ``length``, ``record_type``, ``record_id``, ``url``, ``date``,
    ``refers_to``, ``declared_digest``, ``http_header`` and ``payload``; a missing field is null.
    If a record cannot be parsed, the rest of that file is reported as one row of type ``damaged``.
    Empty files and duplicate or null entries in ``files`` are ignored.
    """
    blocks = checkpoint(split_into_blocks(files, block_bytes))
    exits = map_partitions(
        blocks, _find_exit_offsets, "path string, offset bigint, next bigint"
    )
    entry_offsets = _find_entry_offsets(checkpoint(exits), blocks).selectExpr(
        "path", f"offset - offset % {block_bytes} AS block_start", "offset AS entry"
    )
    return map_partitions(
        LookupTable.of(entry_offsets).join(blocks, ["path", "block_start"]),
        _read_records,
        f"path string, offset bigint, length bigint, {' string, '.join(_COLUMN_TO_HEADER)} string, "
        "http_header binary, payload binary",
    )


def _find_entry_offsets(exits: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the offsets at which the record chain from each file's start enters a block.

    Each iteration marks the successors of reached nodes as reached, then doubles the jump distance
    of every pointer.
    """
    file_starts = blocks.filter("block_start = 0").selectExpr(
        "path", "block_start AS offset"
    )
    candidate_entries = (
        exits.selectExpr("path", "next AS offset").union(file_starts).distinct()
    )
    nodes = candidate_entries.join(exits, ["path", "offset"], "left").withColumn(
        "reached", expr("offset = 0")
    )
    while True:
        nodes, stats = checkpoint_and_measure(
            nodes, open="count_if(reached AND next IS NOT NULL)"
        )
        if not stats["open"]:
            return nodes.filter("reached")
        successors = nodes.filter("reached").selectExpr(
            "path", "next AS offset", "true AS arrived"
        )
        next_hops = nodes.selectExpr("path", "offset AS next", "next AS after_next")
        nodes = (
            nodes.join(successors, ["path", "offset"], "left")
            .join(next_hops, ["path", "next"], "left")
            .selectExpr(
                "path",
                "offset",
                "after_next AS next",
                "reached OR arrived IS TRUE AS reached",
            )
        )


def _iter_block_readers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Reader]]:
    """Yield each block with a reader that buffers it and uses the file for reads past its end."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(block["path"]) as file:
            yield block, _make_block_reader(file, block)


def _make_block_reader(file: pa.NativeFile, block: dict) -> Reader:
    start = block["block_start"]
    end = block["block_end"]
    file_size = block["size"]
    data = file.read_at(end - start, start)

    def read(offset: int, size: int) -> bytes:
        size = max(0, min(size, file_size - offset))
        if not size or offset + size <= end:
            return data[offset - start : offset - start + size]
        return file.read_at(size, offset)

    return read


def _find_exit_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the exit offset of each candidate record whose chain continues into a later block."""
    for block, read in _iter_block_readers(batches):
        candidates = find_magic_offsets(read, block["block_start"], block["block_end"])
        links = [
            (offset, target)
            for offset in candidates
            if (target := next_record_offset(read, offset))
        ]
        offsets, targets = np.array(links, np.int64).reshape(-1, 2).T
        while (in_block := np.isin(targets, offsets)).any():
            targets[in_block] = targets[np.searchsorted(offsets, targets[in_block])]
        exits_block = (targets >= block["block_end"]) & (targets < block["size"])
        yield {
            "path": [block["path"]] * exits_block.sum(),
            "offset": offsets[exits_block],
            "next": targets[exits_block],
        }


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block, read in _iter_block_readers(batches):
        rows, offset = [], block["entry"]
        while offset < block["block_end"]:
            fields, content, end = read_record(read, offset) or (
                {},
                None,
                block["size"],
            )
            header, payload = None, content
            if fields.get("content-type", "").lower().startswith("application/http"):
                header, _, payload = content.partition(RECORD_END)
            rows.append(
                {column: fields.get(name) for column, name in _COLUMN_TO_HEADER.items()}
                | {"path": block["path"], "offset": offset, "length": end - offset}
                | {"http_header": header, "payload": payload}
                | ({} if fields else {"record_type": DAMAGED})
            )
            offset = end
        yield {name: [row[name] for row in rows] for name in rows[0]}
