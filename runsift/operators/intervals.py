"""Range joins and sessionization of time intervals, shuffling only on equality keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros, when

from runsift.functions.times import MICROS
from runsift.operators.lookup import LookupTable

# Bin sizes of consecutive grid levels differ by a factor of 2**_GRID_STEP.
_GRID_STEP = 6


def join_points_to_ranges(
    points: DataFrame, ranges: DataFrame, join_key: str
) -> DataFrame:
    """Join each ``point`` to the ranges with the same join key where ``low <= point <= high``.

    Each range is exploded into the bins it overlaps, at a grid level chosen from its length.
    Each point probes one bin per level in use, so it is compared only with nearby ranges.
    """
    length_bits_sql = "log2(double(high) - double(low) + 1)"
    binned_ranges = LookupTable.of(
        ranges.filter("low <= high")
        .selectExpr(
            "*", f"int({length_bits_sql} / {_GRID_STEP}) * {_GRID_STEP} AS _grid"
        )
        .selectExpr(
            "*",
            "explode(sequence(shiftright(low, _grid), shiftright(high, _grid))) AS _cell",
        ),
        grids="collect_set(_grid)",
    )
    grid_levels = lit(sorted(binned_ranges.metrics["grids"])).cast("array<int>")
    probes = points.withColumn("_grid", explode(grid_levels)).selectExpr(
        "*", "shiftright(point, _grid) AS _cell"
    )
    return (
        binned_ranges.join(probes, [join_key, "_grid", "_cell"])
        .filter("point BETWEEN low AND high")
        .drop("_grid", "_cell")
    )


def sessionize_spans(spans: DataFrame, key: str, max_gap_sec: int) -> DataFrame:
    """Add the session start, ``chain_start``, to spans given as ``first_time`` and ``last_time``.

    Spans with the same key that overlap or are at most ``max_gap_sec`` apart form a session. Callers
    pre-aggregate events to one span per key and time bucket of that width, which bounds the spans
    per key by elapsed time rather than by event count.
    """
    window = Window.partitionBy(key).orderBy("first_time", "last_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_time") - unix_micros(prev_max_end)
    session_start = when(gap_micros <= max_gap_sec * MICROS, None).otherwise(
        col("first_time")
    )
    return spans.withColumn("chain_start", session_start).withColumn(
        "chain_start",
        F.max("chain_start").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
