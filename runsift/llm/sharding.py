"""Partition documents into size-bounded shards by extendible hashing (Fagin et al., TODS 1979).

A shard holds the documents whose id hashes start with its bit prefix. Only buckets over the size
limit split, on the next bit, so all other shards stay stable as the corpus grows. Only built-in
DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftrightunsigned, struct

from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint, checkpoint_and_measure, configure

DEFAULT_SHARD_BYTES = 16 * 2**20

# Split levels resolved per pass over the document sizes. Must divide the 64-bit hash width.
_BITS_PER_PASS = 8

_HASH = "xxhash64(doc_id)"


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` name, such as ``s0110``, and shard statistics to each row.

    The statistics are ``shard_depth`` (prefix length), ``shard_bytes`` (total UTF-8 text size) and
    ``shard_oversized``. A shard is oversized only if it cannot be split because all its rows have
    the same ``doc_id``. Rows with a duplicate or null id are preserved and share a shard. Null text
    counts as zero bytes. Existing columns with these four names are replaced; others pass through.
    """
    buckets, metrics = checkpoint_and_measure(
        shard_buckets(docs, max_bytes), shards="count(*)"
    )
    # Use about one slot per shard so that a few very deep buckets cannot blow up the directory.
    slot_bits = metrics["shards"].bit_length()
    directory = LookupTable.of(_build_bucket_index(buckets, slot_bits))
    keyed_docs = docs.select(
        struct("*").alias("document"),
        expr(f"{_HASH} AS hash"),
        expr(f"{_hash_prefix(_HASH, slot_bits)} AS slot"),
    )
    shard_cols = {
        "shard": "shard",
        "shard_depth": "depth",
        "shard_bytes": "bytes",
        "shard_oversized": "oversized",
    }
    doc_cols = [
        col("document")[name].alias(name) for name in docs.drop(*shard_cols).columns
    ]
    return (
        directory.join(keyed_docs, "slot")
        .filter(f"prefix = {_hash_prefix('hash', 'depth')}")
        .select(
            *doc_cols, *[col(source).alias(name) for name, source in shard_cols.items()]
        )
    )


def shard_buckets(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty shard.

    The columns are ``shard``, ``depth``, ``prefix``, ``documents``, ``bytes`` and ``oversized``.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    configure(docs.sparkSession)
    pending = checkpoint(
        docs.selectExpr(
            f"{_HASH} AS hash", "bigint(coalesce(octet_length(text), 0)) AS bytes"
        )
    )
    leaf_buckets = []
    for min_depth in range(0, 64, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS
        needs_split = f"depth = {max_depth} AND splits"
        levels, metrics = checkpoint_and_measure(
            _split_levels(pending, min_depth, max_depth, max_bytes),
            unsettled=f"count_if({needs_split})",
        )
        leaf_buckets.append(levels.filter("NOT splits"))
        if not metrics["unsettled"]:
            break
        pending = LookupTable.of(levels.filter(needs_split).select("prefix")).join(
            pending.withColumn("prefix", expr(_hash_prefix("hash", max_depth))),
            "prefix",
            "left_semi",
        )
    return reduce(DataFrame.unionByName, leaf_buckets).selectExpr(
        "concat('s', lpad(bin(prefix), depth, '0')) AS shard",
        "depth",
        "prefix",
        "documents",
        "bytes",
        f"bytes > {max_bytes} AS oversized",
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, one Parquet file per shard."""
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _hash_prefix(hash_expr: str, bits: int | str) -> str:
    # Special-case zero bits: shift counts are taken modulo 64, so a shift by 64 is a no-op.
    return f"if({bits} = 0, 0L, shiftrightunsigned({hash_expr}, 64 - {bits}))"


def _split_levels(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from ``min_depth`` to ``max_depth``, flagging those that split.

    A bucket exists if its parent splits. Higher ancestors are at least as large, so they split too.
    """
    agg_funcs = {"documents": F.sum, "bytes": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]
    sibling_window = Window.partitionBy("depth", shiftrightunsigned("prefix", 1))
    parent = {name: func(name).over(sibling_window) for name, func in agg_funcs.items()}
    return (
        df.selectExpr("1L AS documents", "bytes", "hash AS low", "hash AS high")
        .groupBy(expr(f"{_hash_prefix('low', max_depth)} AS deepest"))
        .agg(*agg_exprs)
        .withColumn("depth", expr(f"explode(sequence({min_depth}, {max_depth}))"))
        .groupBy("depth", expr(f"{_hash_prefix('low', 'depth')} AS prefix"))
        .agg(*agg_exprs)
        .withColumn(
            "reached", (parent["bytes"] > max_bytes) & (parent["low"] < parent["high"])
        )
        .filter(f"reached OR depth = {min_depth}")
        .withColumn("splits", expr(f"bytes > {max_bytes} AND low < high"))
    )


def _build_bucket_index(buckets: DataFrame, bits: int) -> DataFrame:
    """Index buckets by ``bits`` leading bits. Shallow buckets span slots; deep ones share one."""
    free_bits = f"greatest({bits} - depth, 0)"
    first_slot = f"shiftleft(shiftrightunsigned(prefix, greatest(depth - {bits}, 0)), {free_bits})"
    last_slot = f"{first_slot} + shiftleft(1L, {free_bits}) - 1"
    return buckets.withColumn(
        "slot", expr(f"explode(sequence({first_slot}, {last_slot}))")
    )
