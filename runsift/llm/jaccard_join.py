"""Cluster near-duplicate documents with a Chosen Path similarity join on word n-grams.

Identical shingle sets are deduplicated first, so exact copies add no comparison cost. Chosen Path
assigns the distinct sets to buckets, where candidate pairs are verified exactly unless a core
already links them. A pair that shares several buckets is assigned to the first, so each link is
counted once without materialising an edge list.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    inline,
    posexplode,
    struct,
)

from runsift.llm.batches import (
    Columns,
    from_lists,
    map_batches,
    lengths_to_offsets,
    run_starts,
    to_lists,
)
from runsift.llm.chosen_paths import leaf_buckets, min_hash_sketches
from runsift.llm.cores import core_links, find_cores
from runsift.llm.corpus import document_texts, deduplicate_by_id, exclude_documents
from runsift.llm.id_sets import join_texts
from runsift.llm.tiles import (
    LINK_SCHEMA,
    TILE_KEY,
    Tile,
    deal_into_tiles,
    assign_components,
    map_tiles,
)
from runsift.llm.words import LOWER_CASE, Words
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint

# Approximate maximum number of shingles per bucket block, regardless of document length.
_BLOCK_SHINGLES = 600_000

# Number of distinct elements per incidence matrix chunk when counting intersections.
_MATRIX_COLUMNS = 2048


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    target_recall: float = 0.999,
    leaf_size: int = 128,
    block_size: int = 1024,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``n_links``, its number of directly linked documents;
    ``class_id``, the minimum ``doc_id`` in its connected component; and ``kept``, true for the
    document with that id. There are no false positives. A pair exactly at the threshold is found
    with probability ``target_recall``, and more similar pairs with higher probability. Buckets of
    up to ``leaf_size`` sets are compared by brute force, and dense buckets in blocks of
    ``block_size``.

    Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a null text or one with no words is never linked.
    Documents with a null id are dropped, and duplicate ids resolve to the maximum text value.
    Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < target_recall < 1):
        raise ValueError("threshold must lie in (0, 1] and target_recall in (0, 1)")
    texts = document_texts(docs).withColumnRenamed("doc_id", "id")
    sketches = checkpoint(
        map_batches(
            texts,
            partial(_sketch_batch, shingle_words=shingle_words),
            "id bigint, fingerprint binary, n_shingles bigint, sketch binary",
        )
    )
    distinct_sets = checkpoint(
        sketches.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "n_shingles", "sketch")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    def join_shingles(lookup: LookupTable) -> DataFrame:
        return map_batches(
            join_texts(lookup, texts, "id"),
            partial(_with_shingles, shingle_words=shingle_words),
            f"{lookup.table.schema.toNullable().toDDL()}, point array<bigint>",
        )

    members = _bucket_members(
        leaf_buckets(distinct_sets, threshold, target_recall, leaf_size), block_size
    )
    centre_similarity = expr(
        "size(array_intersect(point, centre)) / size(array_union(point, centre))"
    )
    cores = find_cores(
        members,
        join_shingles,
        _majority_shingles,
        centre_similarity > (1 + threshold) / 2,
    )
    assignments = LookupTable.of(
        _tile_assignments(deal_into_tiles(members, cores), distinct_sets)
    )
    links = map_tiles(
        join_shingles(assignments).select("id", "copies", "point", inline("seats")),
        partial(_verify_candidate_pairs, threshold=threshold),
        LINK_SCHEMA,
    ).union(core_links(cores, distinct_sets))
    components = assign_components(
        sketches.select("id", "fingerprint"), distinct_sets, links
    )
    return components.withColumnsRenamed({"id": "doc_id", "component_id": "class_id"})


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per cluster found by :func:`jaccard_classes`."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return exclude_documents(docs, jaccard_classes(docs, **options).filter("NOT kept"))


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count, and a flat array of the hashes sorted per text."""
    words = Words.of(texts, LOWER_CASE)
    ngrams = words.grams(shingle_words)
    is_valid = words.fits(shingle_words)
    word_counts = words.counts()
    for n in np.unique(
        word_counts[(word_counts > 0) & (word_counts < shingle_words)]
    ).tolist():
        has_n_words = word_counts == n
        start_offsets = words.offsets[:-1][has_n_words]
        ngrams[start_offsets] = Words.of(texts.filter(has_n_words), LOWER_CASE).grams(
            n
        )[::n]
        is_valid[start_offsets] = True
    shingles = ngrams[is_valid]
    text_indices = words.text_of[is_valid]
    for start, stop in pairwise(lengths_to_offsets(np.bincount(text_indices)).tolist()):
        shingles[start:stop].sort()
    is_first = run_starts(shingles) | run_starts(text_indices)
    return np.bincount(text_indices[is_first], minlength=len(texts)), shingles[is_first]


def _sketch_batch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    sizes, shingles = _compute_shingle_sets(batch["text"], shingle_words)
    offsets = lengths_to_offsets(sizes)
    sketches = iter(min_hash_sketches(shingles, offsets[:-1][sizes > 0]))
    return {
        "id": batch["id"],
        "fingerprint": [
            hashlib.sha256(shingles[start:stop]).digest()[:16] if stop > start else None
            for start, stop in pairwise(offsets.tolist())
        ],
        "n_shingles": sizes,
        "sketch": [next(sketches) if size else None for size in sizes.tolist()],
    }


def _with_shingles(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    sizes, shingles = _compute_shingle_sets(batch["text"], shingle_words)
    columns = dict(zip(batch.column_names, batch.columns))
    return columns | {"point": to_lists(sizes, shingles.view(np.int64))}


def _bucket_members(leaves: DataFrame, block_size: int) -> DataFrame:
    """Return one row per set and distinct bucket, with the set's preceding buckets in ``earlier``.

    Buckets are ordered by descending size, so a subset of a larger bucket needs no comparisons.
    """
    n_blocks_sql = (
        f"ceil(greatest(members / {block_size}, shingles / {_BLOCK_SHINGLES}))"
    )
    bucket_struct_sql = (
        f"struct(members, bucket, least({n_blocks_sql}, members) AS blocks)"
    )
    sorted_buckets = expr(f"sort_array(collect_set({bucket_struct_sql}), false) AS own")
    return (
        checkpoint(leaves.groupBy("id").agg(sorted_buckets))
        .select("id", "own", posexplode("own").alias("number", "leaf"))
        .selectExpr("id", "leaf.*", "slice(own.bucket, 1, number) AS earlier")
    )


def _majority_shingles(voters: DataFrame) -> DataFrame:
    """Compute each core's centre: the shingles that occur in more than half of its sets."""
    return (
        voters.selectExpr("*", "count(*) OVER (PARTITION BY core) AS voters")
        .select("core", "voters", explode("point").alias("shingle"))
        .groupBy("core", "voters", "shingle")
        .count()
        .filter("2 * count > voters")
        .groupBy("core")
        .agg(collect_list("shingle").alias("centre"))
    )


def _tile_assignments(tile_members: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """For each set, list the tiles that need its shingles to verify a new candidate pair."""
    tile_members = checkpoint(tile_members)
    candidates = map_tiles(
        tile_members,
        _members_with_new_pairs,
        "id bigint, bucket bigint, low_block int, high_block int",
    )
    return (
        tile_members.join(candidates, ["id", *TILE_KEY], "left_semi")
        .groupBy("id")
        .agg(collect_list(struct(*TILE_KEY, "block", "core", "earlier")).alias("seats"))
        .join(distinct_sets.select("id", "copies"), "id")
    )


def _new_pair_mask(tile: Tile) -> np.ndarray:
    """Return a mask of the tile's pairs that share no earlier bucket."""
    return tile.pairs() & (_intersection_sizes(tile, "earlier") == 0)


def _members_with_new_pairs(tile: Tile) -> Columns:
    pair_mask = _new_pair_mask(tile)
    has_new_pair = np.zeros(tile.rows.num_rows, bool)
    has_new_pair[tile.left] |= pair_mask.any(axis=1)
    has_new_pair[tile.right] |= pair_mask.any(axis=0)
    return {
        name: tile.rows[name].to_numpy()[has_new_pair] for name in ["id", *TILE_KEY]
    }


def _verify_candidate_pairs(tile: Tile, threshold: float) -> Columns:
    sizes, _ = from_lists(tile.rows["point"])
    overlaps = _intersection_sizes(tile, "point")
    is_similar = (
        overlaps / (sizes[tile.left, None] + sizes[tile.right] - overlaps) >= threshold
    )
    return tile.summarise(is_similar & _new_pair_mask(tile))


def _intersection_sizes(tile: Tile, column: str) -> np.ndarray:
    """Return the intersection size of the sets in ``column`` for each left-right member pair.

    Computed as a product of incidence matrices, restricted to elements that occur more than once.
    """
    sizes, elements = from_lists(tile.rows[column])
    order = np.argsort(elements := elements.to_numpy())
    is_first = run_starts(elements[order])
    is_repeated = ~(is_first & np.roll(is_first, -1))
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_repeated]]
    element_ids = np.cumsum(is_first[is_repeated]) - 1
    overlaps = np.zeros((len(sizes[tile.left]), len(sizes[tile.right])), np.int32)
    chunk_starts = np.flatnonzero(run_starts(element_ids // _MATRIX_COLUMNS)).tolist()
    for start, stop in pairwise([*chunk_starts, len(element_ids)]):
        col_indices = element_ids[start:stop] - element_ids[start]
        incidence = np.zeros((len(sizes), col_indices[-1] + 1), np.float32)
        incidence[row_indices[start:stop], col_indices] = 1
        overlaps += (incidence[tile.left] @ incidence[tile.right].T).astype(np.int32)
    return overlaps
