"""Top-k row selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc_nulls_last, row_number

from runsift.operators.ordering import rank_in_groups

# Default number of hits returned by searches and buckets returned by rankings.
DEFAULT_SIZE = 10


def descending(column: str, tiebreakers: Sequence[str] = ("log_id",)) -> list[Column]:
    """Build a sort order: ``column`` descending with nulls last, then ``tiebreakers`` ascending."""
    return [desc_nulls_last(column), *map(asc, tiebreakers)]


def sort_desc(logs_df: DataFrame, column: str) -> DataFrame:
    """Sort logs by ``column`` in descending order."""
    return logs_df.orderBy(*descending(column))


def validate_size(size: int | str) -> int:
    """Parse a result size, which requests may pass as a string, and reject negative values."""
    if int(size) < 0:
        raise ValueError(f"size must not be negative: {size}")
    return int(size)


def limit_size(df: DataFrame, size: int | str = DEFAULT_SIZE) -> DataFrame:
    """Return the first ``size`` rows. After a sort, each task keeps only that many."""
    return df.limit(validate_size(size))


def top_rows(
    df: DataFrame, order_by: Sequence[Column], size: int | str, rank_col: str
) -> DataFrame:
    """Return the top ``size`` rows, ranked from 1. The limit is applied before the window."""
    top_df = limit_size(df.orderBy(*order_by), size)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``size`` rows of each group, ranked from 1.

    Up to ``windowGroupLimitThreshold``, Spark limits every group to ``size`` rows before the
    shuffle. Above it, a window would send each whole group to one task, so the groups are ranked
    across tasks instead.
    """
    if not keys:
        return top_rows(df, order_by, size, rank_col)
    if size <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(rank_col, row_number().over(window)).filter(
            f"{rank_col} <= {size}"
        )
    ranked_df = rank_in_groups(df, keys, order_by, rank_col).filter(
        f"{rank_col} <= {size}"
    )
    return ranked_df.withColumn(rank_col, col(rank_col).cast("int"))
