"""Find near-duplicate embeddings by counting collisions in sorted random projections.

A vector collides with a query in a projection if it lies in a window centred on the query's value.
Similar vectors collide in most projections and dissimilar ones in few, so cosine similarity is only
computed for pairs with enough collisions (Huang et al., "Query-Aware Locality-Sensitive Hashing",
VLDB 2015).

A window always covers a fixed fraction of the vectors that are sorted together. To keep the cost
near linear, large groups are first partitioned into cells with random-hyperplane LSH, using enough
independent hash tables to meet the target recall. Each cell is then sorted separately.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, posexplode, sqrt, xxhash64

from runsift.llm.batches import (
    Columns,
    concat_ranges,
    from_lists,
    map_batches,
    lengths_to_offsets,
    to_lists,
)
from runsift.llm.cores import core_links, find_cores
from runsift.llm.corpus import deduplicate_by_id
from runsift.llm.tiles import (
    LINK_SCHEMA,
    Tile,
    deal_into_tiles,
    assign_components,
    map_tiles,
)
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint

# Sized so that the collision counts for one batch of queries fit in the CPU cache.
_QUERY_BATCH_SIZE = 128

_IS_VALID_VECTOR = (
    "label IS NOT NULL AND exists(vector, x -> x != 0) "
    "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)


@dataclass(frozen=True)
class CollisionTest:
    """Candidate filter: a pair must be within ``half_width`` in ``min_collisions`` projections."""

    projections: int
    half_width: float
    min_collisions: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, projections: int
    ) -> CollisionTest:
        """Build the strictest test that achieves ``recall`` at cosine similarity ``threshold``.

        The difference between two unit vectors in a Gaussian projection is normally distributed,
        with a standard deviation equal to their Euclidean distance.
        """
        p_collision = 0.9
        half_width = math.sqrt(2 - 2 * threshold) * NormalDist().inv_cdf(
            (1 + p_collision) / 2
        )
        p_pass, count = 0.0, projections + 1
        while p_pass < recall and count > 0:
            count -= 1
            combinations = math.comb(projections, count)
            p_pass += (
                combinations
                * p_collision**count
                * (1 - p_collision) ** (projections - count)
            )
        return cls(projections, half_width, count)


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.999,
    projections: int = 32,
    cell_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding`` values is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, the number of linked vectors; ``component_id``,
    the minimum id in its component; and ``kept``, true for the row with that id. Every link is
    verified in double precision. A pair exactly at the threshold is found with probability
    ``target_recall``, and recall is higher for more similar pairs. Each task sorts about
    ``cell_size`` vectors at a time.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different dimensions are never linked to each other. Rows
    with a null id are dropped, and duplicate ids keep the maximum vector. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < target_recall < 1):
        raise ValueError("threshold and target_recall must lie between 0 and 1")
    # Split the false-negative budget evenly between LSH partitioning and the collision test.
    step_recall = (1 + target_recall) / 2
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS id", "label", "cast(embedding AS array<double>) AS vector"
    )
    hash_exprs = (
        "xxhash64(label, vector) AS one, xxhash64('other', label, vector) AS other"
    )
    fingerprinted = deduplicate_by_id(typed_vectors, "id", "vector").withColumns(
        {
            "family": expr("xxhash64(label, size(vector))"),
            "fingerprint": expr(f"if({_IS_VALID_VECTOR}, struct({hash_exprs}), NULL)"),
        }
    )
    distinct_vectors = checkpoint(
        fingerprinted.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "family")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.min("vector").alias("vector"),
        )
    )
    collision_test = CollisionTest.calibrated(threshold, step_recall, projections)
    members = _assign_lsh_cells(distinct_vectors, threshold, step_recall, cell_size)
    cores = _find_vector_cores(members, distinct_vectors, threshold)
    links = map_tiles(
        deal_into_tiles(members, cores),
        partial(_link_tile, test=collision_test, threshold=threshold),
        LINK_SCHEMA,
    ).union(core_links(cores, distinct_vectors))
    components = assign_components(
        fingerprinted.select("id", "fingerprint"), distinct_vectors, links
    )
    return components.withColumnRenamed("id", "vec_id")


def _assign_lsh_cells(
    vectors: DataFrame, threshold: float, recall: float, cell_size: int
) -> DataFrame:
    """Assign each vector to one cell in each LSH table.

    Each ``family`` (vectors with the same label and dimension) uses ``deals`` hash tables with
    ``signs`` bits per hash. A family that fits in one cell needs only one table.
    """
    p_same_sign = 1 - math.acos(threshold) / math.pi
    num_tables_expr = f"ceil(ln({1 - recall}) / ln(1 - pow({p_same_sign}, signs)))"
    lsh_params = (
        vectors.groupBy("family")
        .agg(expr(f"int(ceil(log2(greatest(count(*) / {cell_size}, 1)))) AS signs"))
        .withColumn("deals", expr(f"if(signs = 0, 1, int({num_tables_expr}))"))
    )
    hashed_vectors = checkpoint(
        map_batches(
            LookupTable.of(lsh_params).join(vectors.drop("fingerprint"), "family"),
            _with_cells,
            "id bigint, family bigint, copies bigint, vector array<double>, signs int, "
            "cells array<bigint>",
        )
    )
    members = (
        hashed_vectors.select("*", posexplode("cells").alias("deal", "cell"))
        .withColumn("bucket", xxhash64("family", "deal", "cell"))
        .drop("family", "cells", "cell")
    )
    sizes = LookupTable.of(members.groupBy("bucket").agg(F.count("*").alias("members")))
    return sizes.join(members, "bucket").withColumn(
        "blocks", ceil(col("members") / cell_size)
    )


def _find_vector_cores(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find the vectors within half the threshold angle of an oversized cell's mean direction."""

    def with_unit_vectors(ids: LookupTable) -> DataFrame:
        joined = ids.join(vectors.select("id", "vector"), "id")
        return map_batches(
            joined, _with_unit_vector, "id bigint, core bigint, point array<double>"
        )

    def compute_centres(sample: DataFrame) -> DataFrame:
        add_expr = (
            "(total, point) -> zip_with(total, point, (a, b) -> coalesce(a, 0) + b)"
        )
        centre_expr = f"aggregate(collect_list(point), array(0D), {add_expr}) AS centre"
        return sample.groupBy("core").agg(expr(centre_expr))

    def dot(left: str, right: str) -> Column:
        return expr(
            f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (a, b) -> a + b)"
        )

    # The margin is much larger than any floating-point rounding error.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    is_near_centre = dot("point", "centre") > min_cosine * sqrt(dot("centre", "centre"))
    return find_cores(members, with_unit_vectors, compute_centres, is_near_centre)


def _with_unit_vector(batch: pa.RecordBatch) -> Columns:
    lengths, values = from_lists(batch["vector"])
    values = values.to_numpy()
    offsets = lengths_to_offsets(lengths)[:-1]
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), offsets), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets)), lengths)
    return {
        "id": batch["id"],
        "core": batch["core"],
        "point": to_lists(lengths, values),
    }


def _with_cells(batch: pa.RecordBatch) -> Columns:
    group_ids, num_tables, num_bits = (
        batch[name].to_numpy() for name in ("family", "deals", "signs")
    )
    cells = np.empty(num_tables.sum(), np.int64)
    offsets = lengths_to_offsets(num_tables)
    for group_id in np.unique(group_ids):
        rows = np.flatnonzero(group_ids == group_id)
        codes = _compute_lsh_codes(
            _to_scaled_matrix(batch["vector"].take(rows)),
            num_tables[rows[0]],
            num_bits[rows[0]],
        )
        cells[
            np.repeat(offsets[rows], num_tables[rows]) + concat_ranges(num_tables[rows])
        ] = codes.ravel()
    return dict(zip(batch.column_names, batch.columns)) | {
        "cells": to_lists(num_tables, cells)
    }


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _random_projections(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate one Gaussian projection per row. The leading rows do not depend on ``count``."""
    return np.random.RandomState(seed).standard_normal((count, dimensions))


def _compute_lsh_codes(
    matrix: np.ndarray, num_tables: int, num_bits: int
) -> np.ndarray:
    """Compute each vector's cell in each table by packing its projection signs into an integer."""
    sign_bits = (
        matrix @ _random_projections(1, num_tables * num_bits, matrix.shape[1]).T > 0
    )
    return sign_bits.reshape(len(matrix), num_tables, num_bits) @ (
        1 << np.arange(num_bits)
    )


def _link_tile(tile: Tile, test: CollisionTest, threshold: float) -> Columns:
    matrix = _to_scaled_matrix(tile.rows["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    projected = (
        _random_projections(0, test.projections, matrix.shape[1]) @ matrix.T / norms
    )
    counts = count_collisions(
        projected[:, tile.left], projected[:, tile.right], test.half_width
    )
    linked = tile.pairs() & (counts >= test.min_collisions)

    # Only verify members that appear in at least one candidate pair.
    rows = np.flatnonzero(linked.any(axis=1))
    columns = np.flatnonzero(linked.any(axis=0))
    right_rows = columns + tile.right.start
    verified = (
        matrix[rows] @ matrix[right_rows].T / np.outer(norms[rows], norms[right_rows])
        >= threshold
    )
    # Count each pair only in the first LSH table where both vectors share a cell.
    for cells in _compute_lsh_codes(
        matrix, tile.rows["deal"][0].as_py(), tile.rows["signs"][0].as_py()
    ).T:
        verified &= cells[rows, None] != cells[right_rows]
    linked[np.ix_(rows, columns)] &= verified
    return tile.summarise(linked)


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_width: float
) -> np.ndarray:
    """Count the projections (rows) in which each point falls within each query's window."""
    order = np.argsort(points, axis=1)
    sorted_points = np.take_along_axis(points, order, axis=1)
    rank_dtype = np.min_scalar_type(points.shape[1])
    ranks = np.argsort(order, axis=1).astype(rank_dtype)
    lower_bounds, upper_bounds = (
        np.array(
            [row.searchsorted(edge, side) for row, edge in zip(sorted_points, edges)],
            rank_dtype,
        )
        for edges, side in (
            (queries - half_width, "left"),
            (queries + half_width, "right"),
        )
    )
    counts = np.zeros(
        (queries.shape[1], points.shape[1]), np.min_scalar_type(len(points))
    )
    for start in range(0, len(counts), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for rank, lower, upper in zip(
            ranks, lower_bounds[:, batch, None], upper_bounds[:, batch, None]
        ):
            # Ranks below the window wrap around to large unsigned numbers.
            counts[batch] += (rank - lower < upper - lower).view(np.uint8)
    return counts
