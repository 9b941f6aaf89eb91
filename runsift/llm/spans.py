"""Utilities for word spans, represented as zero-based, half-open ``[start, end)`` intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, sort_array, struct


def common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the longest common prefix of two array columns."""
    equal_mask = (
        f"zip_with({left_col}, {right_col}, (word, other_word) -> word <=> other_word)"
    )
    return expr(f"int(array_position(array_append({equal_mask}, false), false)) - 1")


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent spans for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(window))
        .groupBy(*keys, "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("gaps")
    )


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect the distinct spans of each ``doc_id`` into a sorted ``spans`` array."""
    return spans.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
