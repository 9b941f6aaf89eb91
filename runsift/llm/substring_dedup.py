"""Deduplicate substrings across documents using seed-and-extend matching.

1. *Seed.* Winnow each document so that every minimum-length passage contains an anchor. An
   anchor's occurrences are joined only to its first occurrence, never to each other.
2. *Chain.* Merge seeds that overlap at the same offset between two documents into one match.
3. *Extend.* Extend each match in both directions while the words are equal, and keep it if it
   reaches the minimum length.
4. *Check boundary windows.* A window that crosses its match boundary differs from the first
   occurrence of its anchor but may equal another. All its occurrences cross a boundary in the same
   way, so they are matched against each other. This makes the result exact.

A window repeated within a document is processed once, and its later occurrences reuse the result
of the first. A text that repeats one word therefore costs no more than a sentence.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from runsift.llm.batches import (
    Columns,
    concat_ranges,
    from_lists,
    map_batches,
    lengths_to_offsets,
    run_starts,
    to_lists,
)
from runsift.llm.corpus import document_texts
from runsift.llm.id_sets import join_texts
from runsift.llm.spans import common_prefix_length, merge_spans, spans_by_document
from runsift.llm.words import PRESERVE_CASE, Words, window_minima, winnow
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint


def remove_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Duplicates are detected against the
    original input, and passages repeated only within one document are retained. Returns one row per
    document with ``n_words``, ``n_removed``, the maximal removed word ``spans``, and the remaining
    ``text`` with its original whitespace.

    Null text stays null and has no words. Documents with a null id are dropped, and duplicate ids
    resolve to the lexicographically greatest text. Other columns are ignored.
    """
    texts = document_texts(docs)
    # This n-gram length leaves no gap between consecutive anchors, so seeds can be chained.
    gram_words = min_words // 2 + 1
    matches = checkpoint(
        merge_spans(
            _find_seed_matches(texts, gram_words, min_words),
            ["doc_id", "source", "shift"],
        )
    )
    extended = checkpoint(_extend_matches(matches, texts, gram_words, min_words))
    window_starts = (
        extended.filter(f"source < doc_id AND end - start >= {min_words}")
        .selectExpr("doc_id", "start", f"end - {min_words} + 1 AS end")
        .unionByName(_repeated_boundary_windows(extended, min_words))
    )
    spans = LookupTable.of(spans_by_document(merge_spans(window_starts, ["doc_id"])))
    return map_batches(
        join_texts(spans, texts, "doc_id", keep_all=True),
        partial(_remove_windows, min_words=min_words),
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start int, end int>>, text string",
    )


def _find_seed_matches(texts: DataFrame, gram_words: int, min_words: int) -> DataFrame:
    """Find the spans of anchors shared across documents, with the earliest document as ``source``.

    Only one occurrence of an anchor per batch, the leader, is used to find its source. The
    followers, nearly all occurrences of a hot key, get the source through a join whose skewed
    partitions Spark can split.
    """
    # Sort so that batches are deterministic across task retries.
    anchors = map_batches(
        texts.sortWithinPartitions("doc_id"),
        partial(_find_anchors, gram_words=gram_words, min_words=min_words),
        "anchor bigint, doc_id bigint, start int, leads boolean, shared_in_batch boolean",
    )
    anchor_window = (
        Window.partitionBy("anchor", "follower")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    candidates = checkpoint(
        anchors.withColumn("follower", expr("if(leads, NULL, doc_id)"))
        .withColumns(
            {
                "source": F.first("doc_id").over(anchor_window),
                "source_start": F.first("start").over(anchor_window),
                "holders": F.sum(expr("if(shared_in_batch, 2, 1)")).over(anchor_window),
            }
        )
        .filter("holders > 1 OR follower IS NOT NULL")
        .drop("leads", "shared_in_batch", "holders")
    )
    leaders = candidates.filter("follower IS NULL").drop("follower")
    sources = leaders.filter("doc_id = source").select(
        "anchor", "source", "source_start"
    )
    followers = candidates.filter("follower IS NOT NULL").select(
        "anchor", "doc_id", "start"
    )
    return (
        leaders.filter("doc_id != source")
        .unionByName(followers.join(sources.hint("merge"), "anchor"))
        .selectExpr(
            "doc_id",
            "source",
            "source_start - start AS shift",
            "start",
            f"start + {gram_words} AS end",
        )
    )


def _find_anchors(batch: pa.RecordBatch, gram_words: int, min_words: int) -> Columns:
    words = Words.of(batch["text"], PRESERVE_CASE)
    is_first_occurrence = _first_occurrences(words, min_words) == np.arange(
        len(words.hashes)
    )
    indices, anchors = winnow(words, gram_words, min_words, is_first_occurrence)
    doc_ids = batch["doc_id"].to_numpy()[words.text_of[indices]]
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(run_starts(anchors[order]))
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    is_leader, is_shared = np.zeros((2, len(anchors)), bool)
    is_leader[first], is_shared[first] = True, doc_ids[first] != doc_ids[last]
    return {
        "anchor": anchors,
        "doc_id": doc_ids,
        "start": words.positions(indices),
        "leads": is_leader,
        "shared_in_batch": is_shared,
    }


def _first_occurrences(words: Words, min_words: int) -> np.ndarray:
    """Map the window starting at each word to the index of its first occurrence in that text."""
    first_indices = np.arange(len(words.hashes))
    starts = first_indices[words.fits(min_words)]
    keys = (words.grams(min_words).view(np.int64) + words.text_of)[starts]
    order = np.argsort(keys)
    is_group_start = run_starts(keys[order])
    min_starts = np.minimum.reduceat(starts[order], np.flatnonzero(is_group_start))
    first_indices[starts[order]] = min_starts[np.cumsum(is_group_start) - 1]
    return first_indices


def _extend_matches(
    matches: DataFrame, texts: DataFrame, gram_words: int, min_words: int
) -> DataFrame:
    """Extend each match in both directions while the two documents have the same words.

    A match that continued for a full window would have reached another seed, so only a short
    context is fetched, once per distinct span.
    """
    matches = matches.withColumns(
        {"source_start": expr("start + shift"), "source_end": expr("end + shift")}
    )
    doc_keys = ["doc_id", "start", "end"]
    source_keys = ["source", "source_start", "source_end"]
    spans_to_fetch = spans_by_document(
        matches.select(doc_keys).union(matches.select(source_keys))
    )
    context = checkpoint(
        map_batches(
            join_texts(LookupTable.of(spans_to_fetch), texts, "doc_id"),
            partial(_extract_span_context, gram_words=gram_words, min_words=min_words),
            "doc_id bigint, start int, end int, before array<bigint>, after array<bigint>, "
            "overhangs array<struct<start int, passage bigint>>",
        )
    ).hint("merge")
    source_context = context.drop("overhangs").toDF(
        *source_keys, "source_before", "source_after"
    )
    return (
        matches.join(source_context, source_keys)
        .join(context, doc_keys)
        .select(
            "doc_id",
            "source",
            (col("start") - common_prefix_length("before", "source_before")).alias(
                "start"
            ),
            (col("end") + common_prefix_length("after", "source_after")).alias("end"),
            "overhangs",
        )
    )


def _extract_span_context(
    batch: pa.RecordBatch, gram_words: int, min_words: int
) -> Columns:
    """Return each span's context words and the windows anchored in it that cross its boundary."""
    words = Words.of(batch["text"], PRESERVE_CASE)
    text_idx, start, end = _locate_spans(words, batch["spans"])
    context_size = min_words - gram_words
    steps = np.arange(context_size)
    low = start[:, None]
    high = end[:, None] - gram_words
    windows = np.hstack([low - 1 - steps, high - steps])
    is_valid = np.hstack(
        [low - 1 - steps >= words.offsets[text_idx, None], high - steps >= low]
    )
    windows[~is_valid] = 0
    anchor = window_minima(words.grams(gram_words), context_size + 1)[windows]
    is_valid &= words.fits(min_words)[windows] & (low <= anchor) & (anchor <= high)
    boundary_windows = {
        "start": words.positions(windows[is_valid]),
        "passage": words.grams(min_words)[windows[is_valid]].view(np.int64),
    }
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "start": start - words.offsets[text_idx],
        "end": end - words.offsets[text_idx],
        **words.flanks(start, end, context_size),
        "overhangs": to_lists(is_valid.sum(axis=1), boundary_windows),
    }


def _repeated_boundary_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Return the starts of windows that cross a match boundary and occur in an earlier document."""
    boundary_expr = (
        f"filter(overhangs, it -> it.start < start OR it.start + {min_words} > end)"
    )
    windows = extended.select("doc_id", inline(expr(boundary_expr)))
    sources = (
        windows.groupBy("passage")
        .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest"))
        .filter("source < latest")
    )
    return (
        LookupTable.of(sources)
        .join(windows, "passage")
        .filter("source < doc_id")
        .selectExpr("doc_id", "start", "start + 1 AS end")
    )


def _locate_spans(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and exclusive end word indices in the batch."""
    counts, flat = from_lists(spans)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    base = words.offsets[text_idx]
    return (
        text_idx,
        base + flat.field("start").to_numpy(),
        base + flat.field("end").to_numpy(),
    )


def _covered_spans(
    words: Words, window_starts: pa.ListArray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal word index ranges covered by the given windows and their repeats."""
    _, start, end = _locate_spans(words, window_starts)
    is_duplicate = np.zeros(len(words.hashes), bool)
    is_duplicate[np.repeat(start, end - start) + concat_ranges(end - start)] = True
    indices = np.flatnonzero(is_duplicate[_first_occurrences(words, min_words)])
    is_span_start = run_starts(words.text_of[indices]) | (
        np.diff(indices, prepend=0) > min_words
    )
    return indices[is_span_start], indices[np.roll(is_span_start, -1)] + min_words


def _remove_windows(batch: pa.RecordBatch, min_words: int) -> Columns:
    words = Words.of(batch["text"], PRESERVE_CASE)
    starts, ends = _covered_spans(words, batch["spans"], min_words)
    text_idx = words.text_of[starts]
    spans = {"start": words.positions(starts), "end": ends - words.offsets[text_idx]}
    base = words.text_starts[text_idx]
    # Remove each span together with its trailing whitespace.
    byte_starts = (words.starts[starts] - base).tolist()
    byte_ends = (np.append(words.starts, len(words.data))[ends] - base).tolist()
    span_offsets = lengths_to_offsets(words.per_text(starts))
    texts = batch["text"].cast(pa.binary()).to_pylist()
    for row in np.unique(text_idx).tolist():
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        retained_ranges = zip(
            [0, *byte_ends[row_spans]], [*byte_starts[row_spans], None]
        )
        texts[row] = b"".join(texts[row][start:stop] for start, stop in retained_ranges)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts(),
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "spans": to_lists(np.diff(span_offsets), spans),
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }
