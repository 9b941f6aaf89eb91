"""Rankings of programs and categories."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from runsift.functions.times import utc_day
from runsift.operators.aggregations import (
    bucket_order,
    doc_count,
    unpivot_fields,
    rank_sum,
    terms_with_totals,
)
from runsift.operators.lookup import LookupTable
from runsift.operators.ordering import with_global_row_number, rank_in_groups
from runsift.operators.topk import DEFAULT_SIZE, top_per_group
from runsift.schema import CATEGORY_COLUMNS, LOG_SCHEMA, MAX_RUN_SEC
from runsift.session import checkpoint, checkpoint_and_measure
from runsift.sources.log_table import filter_by_stored_time


def run_file_rank(
    logs: DataFrame, from_: str | None, to: str | None, size: int | str = DEFAULT_SIZE
) -> DataFrame:
    """Return the most-run programs in a ``stored_time`` range, with run time and overall totals."""
    return terms_with_totals(
        filter_by_stored_time(logs, from_, to), "run_file", "run_sec", size
    )


def keyword_facets(
    logs: DataFrame,
    fields: Sequence[str] = tuple(LOG_SCHEMA.keywords),
    size: int = DEFAULT_SIZE,
) -> DataFrame:
    """Compute each field's top values, ``missing_count`` and ``other_count`` in a single scan."""
    counts = checkpoint(
        unpivot_fields(logs, fields, "run_sec")
        .groupBy("field_name", "bucket_key")
        .agg(doc_count(), rank_sum())
    )
    totals = counts.groupBy("field_name").agg(
        expr("count(bucket_key) AS bucket_count"),
        expr("sum(if(bucket_key IS NULL, doc_count, 0)) AS missing_count"),
        expr("sum(if(bucket_key IS NULL, 0, doc_count)) AS keyed_count"),
    )
    buckets = counts.filter("bucket_key IS NOT NULL")
    return (
        top_per_group(
            buckets, ["field_name"], bucket_order("bucket_key"), size, "bucket_rank"
        )
        .join(totals, "field_name")
        .selectExpr(
            "field_name",
            "bucket_rank",
            "bucket_key",
            "doc_count",
            "rank_sum",
            "bucket_count",
            "missing_count",
            "keyed_count - sum(doc_count) OVER (PARTITION BY field_name) AS other_count",
        )
    )


def category_drilldown(
    logs: DataFrame,
    levels: Sequence[str] = (*CATEGORY_COLUMNS, "run_file"),
    size: int = DEFAULT_SIZE,
) -> DataFrame:
    """Return nested rankings: the top buckets at each level within each top parent bucket."""
    counts, totals = checkpoint_and_measure(
        logs.groupBy(*levels).agg(
            expr("count(*) AS logs"), expr("sum(run_sec) AS run_sec")
        ),
        logs="coalesce(sum(logs), 0)",
    )
    level_rankings: list[DataFrame] = []
    for depth, level in enumerate(levels):
        parent_levels = list(levels[:depth])
        buckets = (
            counts.dropna(subset=[*parent_levels, level])
            .groupBy(*parent_levels, level)
            .agg(expr("sum(logs) AS doc_count"), rank_sum())
        )
        top_buckets = top_per_group(
            buckets, parent_levels, bucket_order(level), size, "bucket_rank"
        )
        if parent_levels:
            top_buckets = top_buckets.join(
                level_rankings[-1].selectExpr(
                    *parent_levels, "doc_count AS parent_count"
                ),
                parent_levels,
            )
        else:
            top_buckets = top_buckets.withColumn("parent_count", lit(totals["logs"]))
        level_rankings.append(top_buckets.withColumn("tree_level", lit(depth + 1)))
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), level_rankings
    ).selectExpr(
        "tree_level",
        *levels,
        "bucket_rank",
        "doc_count",
        "rank_sum",
        "doc_count / parent_count AS parent_share",
    )


def rank_movers_daily(logs: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Report day-over-day changes in the top ``size`` programs, with exact ranks."""
    counts = (
        logs.dropna(subset=["stored_time", "run_file"])
        .groupBy(utc_day("stored_time").alias("day"), "run_file")
        .agg(doc_count())
    )
    daily_ranks = checkpoint(
        rank_in_groups(counts, ["day"], bucket_order("run_file"), "place")
    )
    # Each day's rank is also the next day's previous rank.
    expanded_ranks = daily_ranks.selectExpr(
        "*", "explode(array(day, day + 1)) AS stored_date"
    )
    days = daily_ranks.filter("place = 1").selectExpr("day AS stored_date")
    top_programs = (
        expanded_ranks.filter(f"place <= {size}")
        .select("stored_date", "run_file")
        .distinct()
    )
    movement_expr = f"""
        CASE WHEN previous_rank IS NULL OR previous_rank > {size} THEN 'entered'
             WHEN day_rank IS NULL OR day_rank > {size} THEN 'left'
             WHEN day_rank < previous_rank THEN 'up'
             WHEN day_rank > previous_rank THEN 'down'
             ELSE 'same' END"""
    return (
        LookupTable.of(top_programs.join(days, "stored_date"))
        .join(expanded_ranks, ["stored_date", "run_file"])
        .groupBy("stored_date", "run_file")
        .agg(
            expr("max(if(day = stored_date, place, NULL)) AS day_rank"),
            expr("max(if(day < stored_date, place, NULL)) AS previous_rank"),
            expr("max(if(day = stored_date, doc_count, 0)) AS doc_count"),
            expr("max(if(day < stored_date, doc_count, 0)) AS previous_count"),
        )
        .withColumn("movement", expr(movement_expr))
    )


def rank_programs_by_run_time(logs: DataFrame) -> DataFrame:
    """Rank all programs by total run time, with cumulative shares. Excludes invalid durations."""
    programs, totals = checkpoint_and_measure(
        logs.filter(f"run_file IS NOT NULL AND run_sec BETWEEN 0 AND {MAX_RUN_SEC}")
        .groupBy("run_file")
        .agg(doc_count(), expr("sum(run_sec) AS run_sec_sum")),
        seconds="coalesce(sum(run_sec_sum), 0)",
    )
    ranked_by_count = with_global_row_number(
        programs, bucket_order("run_file"), "count_rank"
    )
    order = bucket_order("run_file", "run_sec_sum")
    ranked_by_time = rank_in_groups(
        ranked_by_count, [], order, "time_rank", {"so_far": "run_sec_sum"}
    )
    return ranked_by_time.selectExpr(
        "run_file",
        "doc_count",
        "run_sec_sum",
        "time_rank",
        "count_rank",
        f"try_divide(run_sec_sum, {totals['seconds']}L) AS time_share",
        f"try_divide(so_far, {totals['seconds']}L) AS cumulative_share",
    )
