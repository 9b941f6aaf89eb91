"""Group similar sets into small buckets by recursively partitioning on sampled MinHash tokens.

Implements the Chosen Path recursion from Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (ICDE 2018). Each set is represented by a fixed-length MinHash sketch. Each bucket
samples several combinations of token positions, and members that match on a combination form a
child bucket. All buckets at the same depth, across all runs, are split in the same Spark jobs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, explode, expr, lit, sequence, xxhash64

from runsift.llm.words import splitmix64
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint, checkpoint_and_measure

SKETCH_TOKENS = 128
_BYTES_PER_TOKEN = 2

# Maximum fraction of a bucket's pairs that may remain after a split. Above this, most pairs are
# similar and an all-pairs comparison is cheaper than splitting further.
_MAX_CHILD_PAIR_RATIO = 0.75

# Tree depth assumed when estimating the initial number of runs. Deeper trees trigger extra runs.
_EXPECTED_DEPTH = 3


@dataclass(frozen=True)
class BranchingParams:
    """Split parameters: each split samples ``choices`` combinations of ``tokens`` positions."""

    threshold: float
    tokens: int
    choices: int

    @classmethod
    def at(cls, threshold: float) -> BranchingParams:
        """Derive the parameters for a similarity threshold.

        A pair at the threshold collides in about half of the choices, and in at least 1.5 of them
        on average.
        """
        num_tokens = max(n for n in range(1, 9) if n == 1 or threshold**n >= 0.5)
        return cls(threshold, num_tokens, math.ceil(1.5 / threshold**num_tokens))

    def recall(self, depths: Sequence[int]) -> float:
        """Return the probability that a pair at the threshold shares a leaf in at least one run.

        ``depths`` holds the tree depth of each run.
        """
        match_counts = np.arange(SKETCH_TOKENS + 1)
        likelihood = (
            np.array([float(math.comb(SKETCH_TOKENS, n)) for n in match_counts])
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_TOKENS - match_counts)
        )
        p_collision = (match_counts / SKETCH_TOKENS) ** self.tokens
        p_miss = np.ones(len(match_counts))
        for depth in depths:
            p_survival = 1.0
            for _ in range(depth):
                p_survival = 1 - (1 - p_collision * p_survival) ** self.choices
            p_miss *= 1 - p_survival
        return float(1 - likelihood @ p_miss)


def min_hash_sketches(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compute a MinHash sketch for each set. Sets must be non-empty.

    ``hashes`` holds the concatenated 64-bit hashes of all sets, and ``offsets`` the start of each.
    """
    elements = (hashes >> np.uint64(32)).astype(np.uint32)
    multipliers = (
        splitmix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    sketches = np.empty((len(offsets), SKETCH_TOKENS), f"<u{_BYTES_PER_TOKEN}")
    permuted = np.empty_like(elements)
    for position, multiplier in enumerate(multipliers):
        np.multiply(elements, multiplier, out=permuted)
        sketches[:, position] = np.minimum.reduceat(permuted, offsets)
    return [sketch.tobytes() for sketch in sketches]


def leaf_buckets(
    sketches: DataFrame, threshold: float, target_recall: float, leaf_size: int
) -> DataFrame:
    """Return the leaf buckets from enough runs to reach ``target_recall``.

    ``sketches`` has ``id``, ``sketch`` and ``n_shingles``. Returns one row per bucket member with
    ``id``, ``bucket`` and the bucket's ``members`` and ``shingles`` counts. Buckets with identical
    members get the same bucket id. Singleton buckets are dropped.
    """
    branching = BranchingParams.at(threshold)
    leaves, depths = [], []
    while not depths or branching.recall(depths) < target_recall:
        expected_depth = max(depths, default=_EXPECTED_DEPTH)
        num_runs = 1
        while branching.recall(depths + [expected_depth] * num_runs) < target_recall:
            num_runs += 1
        run_ids = sequence(lit(len(depths)), lit(len(depths) + num_runs - 1))
        roots = sketches.withColumn("path", explode(run_ids.cast("array<bigint>")))
        new_leaves, depth = _split_to_leaves(roots, branching, leaf_size)
        leaves += new_leaves
        depths += [depth] * num_runs
    columns = ["id", "bucket", "members", "shingles"]
    return reduce(DataFrame.union, [df.select(columns) for df in leaves])


def _split_to_leaves(
    roots: DataFrame, branching: BranchingParams, leaf_size: int
) -> tuple[list[DataFrame], int]:
    """Split until every bucket is small or dense. Return the leaves and their maximum depth."""
    leaves = []
    depth = 0
    is_large = f"members > {leaf_size}"
    level = _split_buckets(roots, branching, leaf_size)
    while True:
        level, counts = checkpoint_and_measure(
            level, all="count(*)", large=f"count_if({is_large})"
        )
        depth += bool(counts["all"])
        leaves.append(level.filter(f"NOT {is_large}"))
        if not counts["large"]:
            return leaves, max(depth, 1)
        large_buckets = level.filter(is_large)
        children = checkpoint(_split_buckets(large_buckets, branching, leaf_size))
        dense_paths = _dense_buckets(large_buckets, children)
        leaves.append(dense_paths.join(large_buckets, "path", "left_semi"))
        level = dense_paths.select("path AS parent").join(
            children, "parent", "left_anti"
        )


def _split_buckets(
    buckets: DataFrame, branching: BranchingParams, leaf_size: int
) -> DataFrame:
    """Split buckets by hashing each member's ``path`` with tokens sampled using it as the seed."""
    positions = [
        f"pmod(xxhash64(path, choice, {n}), {SKETCH_TOKENS})"
        for n in range(branching.tokens)
    ]
    tokens = [
        f"substr(sketch, {_BYTES_PER_TOKEN} * {pos} + 1, {_BYTES_PER_TOKEN})"
        for pos in positions
    ]
    children = buckets.withColumn(
        "choice", expr(f"explode(sequence(1, {branching.choices}))")
    ).selectExpr(
        "id",
        "n_shingles",
        "sketch",
        "path AS parent",
        f"xxhash64(path, choice, {', '.join(tokens)}) AS path",
    )
    bucket_stats = (
        children.groupBy("path")
        .agg(
            count("*").alias("members"),
            F.sum("n_shingles").alias("shingles"),
            bit_xor(xxhash64("id", lit("bucket"))).alias("bucket"),
        )
        .filter("members > 1")
    )
    members = LookupTable.of(bucket_stats).join(children, "path")
    return members.withColumn(
        "sketch", expr(f"if(members > {leaf_size}, sketch, NULL)")
    )


def _dense_buckets(parents: DataFrame, children: DataFrame) -> LookupTable:
    """Return the paths of buckets whose child-to-parent pair ratio exceeds the limit."""
    pair_budget = parents.selectExpr(
        "path", f"-{_MAX_CHILD_PAIR_RATIO}D * (members - 1) AS partners"
    )
    child_pairs = children.selectExpr("parent AS path", "members - 1 AS partners")
    excess = (
        pair_budget.union(child_pairs)
        .groupBy("path")
        .agg(F.sum("partners").alias("excess"))
    )
    return LookupTable.of(excess.filter("excess > 0").select("path"))
