"""Row numbers and running aggregates over sorted data that is too large for one task.

A plain window sends a whole group to one task. These operators split the sort order into blocks,
process the blocks in parallel, and carry each block's aggregates forward to the later blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from runsift.session import checkpoint

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    order_by: Sequence[Column | str],
    agg_specs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add aggregates over all preceding rows of the same key; they are null on a key's first row.

    ``agg_specs`` maps each new column to a function (``sum``, ``min`` or ``max``) and its SQL
    argument. ``block_id`` must be non-decreasing in ``order_by`` order. One task handles one block
    of a key, so the block size bounds the work per task even for heavily skewed keys.
    """
    blocked_df = df.withColumns(
        {
            "_block": block_id,
            **{name: F.expr(expr) for name, (_, expr) in agg_specs.items()},
        }
    )
    aggregates = {
        name: F.expr(f"{function}({name})") for name, (function, _) in agg_specs.items()
    }

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate.over(preceding_window)
            for name, aggregate in aggregates.items()
        }

    # Every block except a key's first gets one leading row that aggregates all preceding blocks.
    carry_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumns({**aggregate_preceding(keys, ["_block"]), "_carried": lit(True)})
        .dropna(how="all", subset=list(agg_specs))
    )
    return (
        blocked_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                [*keys, "_block"], [desc_nulls_last("_carried"), *order_by]
            )
        )
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group and optional running sums that include the current row."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sum_exprs = {rank_col: "1", **(running_sums or {})}
    agg_specs = {name: ("sum", expr) for name, expr in sum_exprs.items()}
    inclusive_sums = {
        name: F.expr(f"coalesce({name}, 0) + {expr}")
        for name, expr in sum_exprs.items()
    }
    ranked_df = with_preceding_aggregates(
        partitioned_df, keys, col("_slice"), order_by, agg_specs
    )
    return ranked_df.withColumns(inclusive_sums).drop("_slice")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number using a single shuffle.

    Each output partition holds a sorted, contiguous range of row numbers. The checkpoint pins
    the sampled range boundaries, so a retried task cannot number its rows differently.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id_expr = f"int(shiftright(_place, {_ROW_BITS}))"
    # Collects only one row per partition to the driver.
    row_counts = dict(sorted_df.groupBy(F.expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return sorted_df.withColumn(
        rank_col, F.expr(f"{offset_expr} + _place % {2**_ROW_BITS}")
    ).drop("_place")
