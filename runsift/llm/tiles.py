"""Compare bucket members pairwise in size-bounded tiles and aggregate the resulting links.

A bucket too large for one task is split into blocks, and each pair of blocks forms a tile. A tile
emits one row per linked member rather than per pair, with its link count and the minimum id in its
component within the tile. Pairs within a core (:mod:`runsift.llm.cores`) need no comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from runsift.llm.batches import Columns, map_partitions, run_starts
from runsift.operators.components import connected_components
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint

TILE_KEY = ["bucket", "low_block", "high_block"]
LINK_SCHEMA = "id bigint, links bigint, root bigint"

_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class Tile:
    """Rows from one bucket, where the ``left`` slice is compared with the ``right`` slice."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Tile:
        """Build a tile from the rows of one or two blocks, sorted by block."""
        blocks = rows["block"].to_numpy()
        split_idx = int(np.searchsorted(blocks, blocks[-1]))
        return cls(
            rows, slice(0, split_idx or len(blocks)), slice(split_idx, len(blocks))
        )

    def pairs(self) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of unique pairs, excluding pairs within a core."""
        indices = np.arange(self.rows.num_rows)
        cores = self.rows["core"].to_numpy()
        cores_differ = cores[self.left, None] != cores[self.right]
        return cores_differ & (indices[self.left, None] < indices[self.right])

    def summarise(self, adjacency: np.ndarray) -> Columns:
        """Aggregate links into ``LINK_SCHEMA`` rows, weighting each neighbour by its ``copies``."""
        ids = self.rows["id"].to_numpy()
        copies = self.rows["copies"].to_numpy()
        src, dst = np.nonzero(adjacency)
        dst += self.right.start
        link_counts = np.bincount(src, copies[dst], len(ids))
        link_counts += np.bincount(dst, copies[src], len(ids))
        components = _local_components(src, dst, len(ids))
        min_ids = ids.copy()
        np.minimum.at(min_ids, components, ids)
        has_links = link_counts > 0
        return {
            "id": ids[has_links],
            "links": link_counts[has_links].astype(np.int64),
            "root": min_ids[components[has_links]],
        }


def deal_into_tiles(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Replicate each member row (``id``, ``bucket``, ``members``, ``blocks``) to its tiles.

    A bucket's largest core is assigned the last blocks, which are paired only with the blocks
    outside that core.
    """
    members = LookupTable.of(cores).join(members, "id", "left")
    largest_cores = (
        members.filter("blocks > 1 AND core IS NOT NULL")
        .groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(expr("max(struct(count, core)) AS largest"))
    )
    core_size = "coalesce(largest.count, 0)"
    in_core = "core = largest.core"
    n_outer = f"int(ceil(blocks * (members - {core_size}) / members))"
    n_core = f"int(ceil(blocks * {core_size} / members))"
    block_expr = f"if({in_core}, {n_outer} + pmod(hash(id), {n_core}), pmod(hash(id), {n_outer}))"
    return (
        LookupTable.of(largest_cores)
        .join(members, "bucket", "left")
        .withColumn("partners", expr(f"{n_outer} + if({in_core}, 0, {n_core})"))
        .filter("partners > 0")
        .selectExpr(
            "*", f"{block_expr} AS block", "explode(sequence(0, partners - 1)) AS other"
        )
        .selectExpr(
            *members.drop("members", "blocks", "core").columns,
            "coalesce(core, xxhash64(id, 'alone')) AS core",
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def map_tiles(
    tiled_df: DataFrame, func: Callable[[Tile], Columns], schema: str
) -> DataFrame:
    """Apply ``func``, which returns NumPy columns, to every tile with at least one pair.

    Most tiles have two or three rows, too few to justify the overhead of a grouped-map call each.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tiles = (
            Tile.of(rows)
            for rows in _group_batches_by_tile(batches)
            if _has_pairs(rows)
        )
        for results in batched(map(func, tiles), _TILES_PER_BATCH):
            yield {
                name: np.concatenate([part[name] for part in results])
                for name in results[0]
            }

    sorted_df = tiled_df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")
    return map_partitions(sorted_df, process_partition, schema)


def assign_components(
    df: DataFrame, distinct_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``id``, ``n_links``, ``component_id`` (the minimum connected id) and ``kept`` per row.

    ``df`` has ``id`` and ``fingerprint``, which is null for rows that cannot be linked.
    ``distinct_df`` has one row per fingerprint with its minimum ``id`` and number of ``copies``,
    all of which are linked to each other. ``links`` is the tile output for those ids.
    """
    links = checkpoint(links)
    roots = connected_components(links.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    linked_fingerprints = (
        distinct_df.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(roots, "id", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
        )
        .filter("n_links > 0")
    )
    return (
        LookupTable.of(linked_fingerprints)
        .join(df, "fingerprint", "left")
        .selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        .withColumn("kept", expr("id = component_id"))
    )


def _group_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per tile."""
    chunks, current_key = [], None
    for batch in batches:
        keys = [batch[name].to_numpy() for name in TILE_KEY]
        starts = np.flatnonzero(
            np.any([run_starts(key) for key in keys], axis=0)
        ).tolist()
        for start, stop in pairwise([*starts, batch.num_rows]):
            key = [column[start] for column in keys]
            if chunks and key != current_key:
                yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch[start:stop])
            current_key = key
    if chunks:
        yield pa.concat_batches(chunks)


def _has_pairs(rows: pa.RecordBatch) -> bool:
    blocks = rows["block"]
    has_both_blocks = (
        blocks[0] == rows["low_block"][0] and blocks[-1] == rows["high_block"][0]
    )
    return has_both_blocks and rows.num_rows > 1


def _local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the minimum node in their connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        labels_differ = src != dst
        src, dst = src[labels_differ], dst[labels_differ]
    return labels
