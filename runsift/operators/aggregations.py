"""Bucket aggregations: the most frequent values of a field, with a sum and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, isnotnull

from runsift.operators.topk import DEFAULT_SIZE, validate_size, top_rows


def doc_count() -> Column:
    """Count the rows in a bucket."""
    return expr("count(*) AS doc_count")


def rank_sum(metric: str = "run_sec") -> Column:
    """Sum ``metric`` exactly, then cast to double. A bucket with no values yields 0.0."""
    return expr(f"double(coalesce(sum({metric}), 0)) AS rank_sum")


def bucket_order(key_col: str, count_col: str = "doc_count") -> list[Column]:
    """Return the bucket sort order: count descending, then key. Sums do not affect the order."""
    return [desc(count_col), asc_nulls_last(key_col)]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the mode of pre-counted values, ignoring nulls. Ties go to the smallest value."""
    return expr(
        f"min(if({value_col} IS NULL, NULL, struct(-{count_col}, {value_col} AS value))).value"
    )


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot ``fields`` into ``field_name`` and ``bucket_key`` to aggregate them in one scan."""
    return df.unpivot(list(id_cols), list(fields), "field_name", "bucket_key")


def terms_agg(df: DataFrame, field: str, size: int | str = DEFAULT_SIZE) -> DataFrame:
    """Return the most frequent non-null values of a field with their counts."""
    return _top_buckets(df, field, size, doc_count())


def terms_sum(
    df: DataFrame, field: str, metric: str, size: int | str = DEFAULT_SIZE
) -> DataFrame:
    """Like :func:`terms_agg`, with the sum of ``metric`` in each bucket."""
    return _top_buckets(df, field, size, doc_count(), rank_sum(metric))


def terms_with_totals(
    df: DataFrame, field: str, metric: str, size: int | str = DEFAULT_SIZE
) -> DataFrame:
    """Compute :func:`terms_sum` with the :func:`agg_totals` columns on every row, in one scan."""
    return (
        _top_buckets_with_total(df, field, size, rank_sum(metric))
        .filter("bucket_rank > 0")
        .select(
            "bucket_rank", field, "doc_count", "rank_sum", "total_hits", "other_count"
        )
    )


def agg_totals(df: DataFrame, field: str, size: int | str = DEFAULT_SIZE) -> DataFrame:
    """Return one row with ``total_hits`` (all rows) and ``other_count`` (rows in omitted buckets)."""
    return _top_buckets_with_total(df, field, size).selectExpr(
        "coalesce(max(total_hits), 0) AS total_hits",
        "coalesce(max(other_count), 0) AS other_count",
    )


def _top_buckets(
    df: DataFrame, field: str, size: int | str, *metrics: Column
) -> DataFrame:
    buckets = df.filter(isnotnull(field)).groupBy(field).agg(*metrics)
    ranked_df = top_rows(buckets, bucket_order(field), size, "bucket_rank")
    return ranked_df.select("bucket_rank", *buckets.columns)


def _top_buckets_with_total(
    df: DataFrame, field: str, size: int | str, *metrics: Column
) -> DataFrame:
    """Return the top buckets plus the grand total at rank 0. Windows run over only these rows."""
    buckets = (
        df.withColumn("_key", col(field))
        .rollup("_key")
        .agg(
            expr("grouping(_key) = 1 AS _is_total"),
            expr(f"count({field}) AS _keyed"),
            doc_count(),
            *metrics,
        )
        .filter("_is_total OR _key IS NOT NULL")
    )
    order = [desc("_is_total"), *bucket_order("_key")]
    return top_rows(buckets, order, validate_size(size) + 1, "_place").selectExpr(
        "*",
        f"_key AS {field}",
        "_place - 1 AS bucket_rank",
        "max(doc_count) OVER () AS total_hits",
        "sum(if(_is_total, _keyed, -_keyed)) OVER () AS other_count",
    )
