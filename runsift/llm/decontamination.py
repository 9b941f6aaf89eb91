"""Detect benchmark contamination in training documents using winnowing fingerprints.

Documents and benchmark items are fingerprinted with the minimum n-gram hash of each window.
Identical windows have the same fingerprint, so joining on fingerprints and extending each hit word
by word finds every shared window. Each hit includes the context words needed to extend it, so the
corpus is scanned once and its text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, inline, sort_array

from runsift.llm.batches import Columns, map_batches, to_lists
from runsift.llm.corpus import document_texts, exclude_documents
from runsift.llm.spans import common_prefix_length, merge_spans, spans_by_document
from runsift.llm.words import ALPHANUMERIC, Words, winnow
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint

# The bitmap size is independent of the benchmark size. A fuller bitmap only lets more false
# positives through to the join.
_FILTER_BITS = 2**26

_FINGERPRINTS_TYPE = (
    "array<struct<fingerprint bigint, start int, gram_words int, "
    "before array<bigint>, after array<bigint>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Words are runs
    of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter.

    Returns one row per document with ``n_words``; ``spans``, the ranges covered by matching
    windows; ``n_hit``, the number of words in them; ``items``, the sorted string ids of the matched
    items; and ``contaminated``, true if ``n_hit`` is positive and at least ``min_hit_percent``
    percent of ``n_words``.

    Null and empty texts have no words and never match. Documents with a null id are dropped, and
    duplicate ids keep the maximum text. Items with the same id count as one item. Items with a null
    id contribute hits but are not listed in ``items``. Other columns are ignored.
    """
    gram_words = (window_words + 1) // 2
    item_index = _item_fingerprints(benchmark, gram_words, window_words)
    shapes = [
        (gram_size, window_size)
        for gram_size, window_size in item_index.metrics["shapes"]
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_index.table)
    )
    doc_hits = checkpoint(
        map_batches(
            document_texts(docs),
            partial(
                _find_candidate_hits,
                shapes=shapes or [(gram_words, window_words)],
                known=bitmap,
            ),
            f"doc_id bigint, n_words bigint, hits {_FINGERPRINTS_TYPE}",
        )
    )
    matches = checkpoint(
        _extend_hits(doc_hits.select("doc_id", inline("hits")), item_index)
    )
    item_ids = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    spans = spans_by_document(merge_spans(matches.drop("item_id"), ["doc_id"]))
    return (
        doc_hits.join(spans.join(item_ids, "doc_id"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(aggregate(spans, 0L, (n, span) -> n + span.end - span.start), 0) AS n_hit",
            "coalesce(items, array()) AS items",
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    report = find_contamination(docs, benchmark, **options)
    return exclude_documents(docs, report.filter("contaminated"))


def _item_fingerprints(
    benchmark: DataFrame, gram_words: int, window_words: int
) -> LookupTable:
    """Build a lookup table with one row per benchmark item fingerprint.

    The ``shapes`` metric holds the distinct (n-gram length, window length) pairs.
    """
    fingerprints = map_batches(
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text"),
        partial(
            _fingerprint_item_batch, gram_words=gram_words, window_words=window_words
        ),
        f"item_id string, window_words int, prints {_FINGERPRINTS_TYPE}",
    )
    return LookupTable.of(
        fingerprints.select("item_id", "window_words", inline("prints"))
        .drop("start")
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .distinct(),
        shapes="collect_set(array(gram_words, window_words))",
    )


def _build_bitmap_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap with bit ``fingerprint % _FILTER_BITS`` set for each item fingerprint."""
    cells = (
        fingerprints.selectExpr(f"int(pmod(fingerprint, {_FILTER_BITS})) AS bit")
        .groupBy(expr("shiftright(bit, 6) AS cell"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _fingerprint_item_batch(
    batch: pa.RecordBatch, gram_words: int, window_words: int
) -> Columns:
    words = Words.of(batch["text"], ALPHANUMERIC)
    word_counts = words.counts()
    fingerprint_groups = [
        (*winnow(words, gram_words, window_words), gram_words, window_words)
    ]
    # Treat an item shorter than the window as a single n-gram.
    for n in np.unique(
        word_counts[(word_counts > 0) & (word_counts < window_words)]
    ).tolist():
        starts = words.offsets[:-1][word_counts == n]
        fingerprint_groups.append((starts, words.grams(n)[starts].view(np.int64), n, n))
    return {
        "item_id": batch["item_id"],
        "window_words": np.minimum(word_counts, window_words),
        "prints": _fingerprints_with_context(words, fingerprint_groups),
    }


def _find_candidate_hits(
    batch: pa.RecordBatch, shapes: Sequence[tuple[int, int]], known: Broadcast
) -> Columns:
    words = Words.of(batch["text"], ALPHANUMERIC)
    fingerprint_groups = []
    for gram_words, window_words in shapes:
        indices, fingerprints = winnow(words, gram_words, window_words)
        bit_index = fingerprints & (_FILTER_BITS - 1)
        is_hit = (known.value[bit_index >> 6] >> (bit_index & 63)) & 1 == 1
        fingerprint_groups.append(
            (indices[is_hit], fingerprints[is_hit], gram_words, window_words)
        )
    hits = _fingerprints_with_context(words, fingerprint_groups)
    return {"doc_id": batch["doc_id"], "n_words": words.counts(), "hits": hits}


def _fingerprints_with_context(
    words: Words, fingerprint_groups: Sequence[tuple[np.ndarray, np.ndarray, int, int]]
) -> pa.ListArray:
    """Return each text's fingerprints with their surrounding words.

    Each of ``fingerprint_groups`` is a tuple of (indices, hashes, n-gram length, window length).
    """
    indices, fingerprints, gram_words, window_words = zip(*fingerprint_groups)
    sizes = [len(group) for group in indices]
    order = np.argsort(np.concatenate(indices))
    starts = np.concatenate(indices)[order]
    lengths = np.repeat(gram_words, sizes)[order]
    columns = {
        "fingerprint": np.concatenate(fingerprints)[order],
        "start": words.positions(starts),
        "gram_words": lengths,
        **words.flanks(
            starts, starts + lengths, np.repeat(window_words, sizes)[order] - lengths
        ),
    }
    return to_lists(words.per_text(starts), columns)


def _extend_hits(hits: DataFrame, item_index: LookupTable) -> DataFrame:
    """Extend each hit in both directions and keep those at least as long as the item's window."""
    left = common_prefix_length("before", "item_before")
    right = common_prefix_length("after", "item_after")
    return (
        item_index.join(hits, ["fingerprint", "gram_words"])
        .withColumns(
            {"start": col("start") - left, "end": expr("start + gram_words") + right}
        )
        .filter("end - start >= window_words")
        .select("doc_id", "item_id", "start", "end")
    )
