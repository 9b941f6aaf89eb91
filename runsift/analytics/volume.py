"""Log volume and ingest lag over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from runsift.functions.times import DAY, HOUR, SLOT, period_number, slot_start
from runsift.operators.aggregations import doc_count, most_frequent, rank_sum
from runsift.operators.lookup import LookupTable
from runsift.operators.quantiles import cumulative_histogram, percentile
from runsift.session import checkpoint_and_measure

_BLOCK_HOURS = 256


def ingest_lag_by_hour(logs: DataFrame) -> DataFrame:
    """Compute exact percentiles of shipping-to-storage lag in seconds, per stored hour."""
    lags = logs.dropna(subset=["stored_time", "at_timestamp"]).select(
        slot_start("stored_time", HOUR).alias("hour_start"),
        expr("unix_seconds(stored_time) - unix_seconds(at_timestamp) AS lag"),
    )
    return (
        cumulative_histogram(lags, ["hour_start"], "lag")
        .groupBy("hour_start")
        .agg(
            expr("sum(frequency) AS log_count"),
            expr("sum(if(lag < 0, frequency, 0)) AS negative_count"),
            *[
                percentile("lag", percent).alias(f"lag_p{percent}")
                for percent in (50, 95, 99)
            ],
            expr("max(lag) AS lag_max"),
        )
    )


def category_timeline(logs: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Build a gap-filled hourly series of run counts and run time for each large category.

    Each series is partitioned into blocks that include their own lookback hours, so window
    partitions stay bounded regardless of the time range.
    """
    counts, bounds = checkpoint_and_measure(
        logs.filter("stored_time IS NOT NULL")
        .groupBy("large_category", period_number("stored_time", HOUR).alias("hour"))
        .agg(expr("count(*) AS logs"), expr("sum(run_sec) AS run_sec")),
        first="coalesce(min(hour), 0)",
        last="coalesce(max(hour), 0)",
    )
    block_size = max(_BLOCK_HOURS, trailing_hours)
    lookback = trailing_hours - 1
    first, last = bounds["first"], bounds["last"]
    hour_range_sql = f"block * {block_size} - {lookback}, least((block + 1) * {block_size} - 1, {last})"
    hour_spine = (
        counts.select("large_category")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({first // block_size}L, {last // block_size}L)) AS block",
        )
        .repartition(logs.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "large_category",
            f"explode(sequence({hour_range_sql}))",
            "0L",
            "0L",
            "block",
        )
    )
    blocks_sql = f"explode(sequence(floor(hour / {block_size}), floor((hour + {lookback}) / {block_size})))"
    window = Window.partitionBy("large_category", "block").orderBy("hour")
    return (
        counts.selectExpr("*", f"{blocks_sql} AS block")
        .union(hour_spine)
        .repartition("large_category", "block")
        .groupBy("large_category", "block", "hour")
        .agg(expr("sum(logs) AS doc_count"), rank_sum())
        .withColumn(
            "trailing_count", F.sum("doc_count").over(window.rowsBetween(-lookback, 0))
        )
        .filter(f"hour >= greatest(block * {block_size}, {first})")
        .select(
            expr(f"timestamp_seconds(hour * {HOUR}) AS hour_start"),
            "large_category",
            "doc_count",
            "rank_sum",
            "trailing_count",
        )
    )


def volume_anomalies(logs: DataFrame, factor: int = 3, margin: int = 5) -> DataFrame:
    """Find ten-minute slots with volume far above or below that slot's prior seven-day median."""
    slots_per_day, baseline_days = DAY // SLOT, 7
    slotted_logs = logs.filter("stored_time IS NOT NULL").select(
        period_number("stored_time", SLOT).alias("slot"), "run_file"
    )
    counts, bounds = checkpoint_and_measure(
        slotted_logs.groupBy("slot").count(),
        first="coalesce(min(slot), 0)",
        last="coalesce(max(slot), 0)",
    )
    # Empty slots have no row. Sort descending so the missing zeros do not shift the median's index.
    baseline_counts_sql = (
        "sort_array(collect_list(if(days_later > 0, count, NULL)), false)"
    )
    anomaly_sql = f"""CASE WHEN doc_count > {factor} * usual_count + {margin} THEN 'spike'
                       WHEN usual_count > {factor} * doc_count + {margin} THEN 'drop' END"""
    anomalies = LookupTable.of(
        counts.selectExpr("*", f"explode(sequence(0, {baseline_days})) AS days_later")
        .groupBy(expr(f"slot + days_later * {slots_per_day} AS slot"))
        .agg(
            expr("sum(if(days_later = 0, count, 0)) AS doc_count"),
            expr(
                f"coalesce(get({baseline_counts_sql}, {baseline_days // 2}), 0) AS usual_count"
            ),
        )
        .filter(
            f"slot BETWEEN {bounds['first'] + baseline_days * slots_per_day} AND {bounds['last']}"
        )
        .selectExpr("*", f"{anomaly_sql} AS anomaly")
        .filter("anomaly IS NOT NULL")
    )
    top_files = (
        anomalies.join(slotted_logs, "slot", "semi")
        .groupBy("slot", "run_file")
        .agg(doc_count())
        .groupBy("slot")
        .agg(most_frequent("run_file", "doc_count").alias("top_file"))
    )
    return anomalies.table.join(top_files, "slot", "left").selectExpr(
        f"timestamp_seconds(slot * {SLOT}) AS slot_start",
        "anomaly",
        "doc_count",
        "usual_count",
        "top_file",
    )
