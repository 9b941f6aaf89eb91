"""Approximate aggregations using bounded-size sketches, which tasks build locally and Spark merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from runsift.operators.aggregations import bucket_order
from runsift.operators.lookup import LookupTable
from runsift.operators.topk import DEFAULT_SIZE, top_per_group
from runsift.session import checkpoint_and_measure
from runsift.sources.log_table import with_stored_date
from runsift.sources.table import BatchId, Table

CLIENT_SKETCH_SCHEMA = (
    "large_category string, log_count bigint, clients binary, stored_date date"
)

# 2**14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 kB.
_REGISTER_BITS = 14

# Frequent-items sketches are large, so each day is pre-aggregated in this many salted groups.
_MERGE_GROUPS = 256


def approx_run_file_rank(
    logs: DataFrame, size: int = DEFAULT_SIZE, max_items_tracked: int = 10_000
) -> DataFrame:
    """Estimate each day's most frequently run programs using a frequent-items sketch.

    The error of each count is at most 3.5 / ``max_items_tracked`` of the day's total.
    """
    runs = with_stored_date(logs.dropna(subset=["stored_time", "run_file"]))
    salted = runs.withColumn("salt", spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = salted.groupBy("stored_date", "salt").agg(
        expr(f"approx_top_k_accumulate(run_file, {max_items_tracked}) AS sketch"),
        expr("count(*) AS runs"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {size})"
    daily_top_k, metrics = checkpoint_and_measure(
        partial_sketches.groupBy("stored_date").agg(
            expr(f"{top_k_sql} AS leaders"), expr("sum(runs) AS day_total")
        ),
        short_days=f"count_if(size(leaders) < {size})",
    )
    candidates = daily_top_k.selectExpr(
        "stored_date", "day_total", "inline(leaders) AS (run_file, approx_count)"
    )
    if metrics["short_days"]:
        # The sketch omits programs whose counts are within its error bound. Any of them can fill
        # the remaining ranks, with a lower-bound count of 1.
        fallback_candidates = (
            LookupTable.of(daily_top_k.filter(f"size(leaders) < {size}"))
            .join(runs, "stored_date")
            .filter("NOT array_contains(leaders.item, run_file)")
            .selectExpr("stored_date", "day_total", "run_file", "1L AS approx_count")
        )
        candidates = candidates.union(fallback_candidates.distinct())
    order = bucket_order("run_file", "approx_count")
    return top_per_group(
        candidates, ["stored_date"], order, size, "bucket_rank"
    ).select("stored_date", "bucket_rank", "run_file", "approx_count", "day_total")


def approx_run_sec_percentiles(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p99 run times per program, with rank error at most 1 / ``accuracy``."""
    percentiles_sql = f"percentile_approx(run_sec, array(0.5, 0.95, 0.99), {accuracy})"
    return (
        logs.filter("run_file IS NOT NULL AND run_sec >= 0")
        .groupBy("run_file")
        .agg(
            expr("count(*) AS run_count"),
            expr("min(run_sec) AS min_sec"),
            expr(f"{percentiles_sql}[0] AS p50_sec"),
            expr(f"{percentiles_sql}[1] AS p95_sec"),
            expr(f"{percentiles_sql}[2] AS p99_sec"),
            expr("max(run_sec) AS max_sec"),
        )
    )


def store_client_sketches(logs: DataFrame, path: str, batch_name: str) -> Table:
    """Merge a named batch of logs into the stored client IP sketches, one per day and category."""
    table = Table.ensure(logs.sparkSession, path, CLIENT_SKETCH_SCHEMA, "stored_date")
    # Hash the IPs first, because the HLL sketch ignores empty strings.
    sketches = (
        with_stored_date(logs.dropna(subset=["stored_time", "client_ip"]))
        .groupBy("stored_date", "large_category")
        .agg(
            expr("count(*) AS log_count"),
            expr(f"hll_sketch_agg(xxhash64(client_ip), {_REGISTER_BITS}) AS clients"),
        )
    )
    table.merge(
        sketches,
        lambda df: df.groupBy("stored_date", "large_category").agg(
            expr("sum(log_count) AS log_count"),
            expr("hll_union_agg(clients) AS clients"),
        ),
        BatchId(batch_name),
    )
    return table


def approx_distinct_clients(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window distinct clients per category from HLL sketches."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {trailing_days - 1})) AS age")
        .groupBy(expr("stored_date + age AS stored_date"), "large_category")
        .agg(
            expr("max(if(age = 0, log_count, NULL)) AS log_count"),
            expr("max(if(age = 0, hll_sketch_estimate(clients), NULL)) AS day_clients"),
            expr("hll_sketch_estimate(hll_union_agg(clients)) AS week_clients"),
        )
        .filter("log_count IS NOT NULL")
    )
