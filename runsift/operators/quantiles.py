"""Exact percentiles of integer values, computed from histograms.

Rows are counted per distinct value before the shuffle, so the cost of a group scales with its
number of distinct values rather than its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and value with ``frequency``, ``at_or_below`` and ``group_size``."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    frequency_sum = F.sum("frequency")
    return (
        df.groupBy(*keys, value_col)
        .agg(expr(f"sum({weight}) AS frequency"))
        .withColumns(
            {
                "at_or_below": frequency_sum.over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "group_size": frequency_sum.over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over a cumulative histogram.

    The result is the value at position ceil(percent * n / 100).
    """
    return expr(
        f"min(if(at_or_below * 100 >= group_size * {percent}, {value_col}, NULL))"
    )
