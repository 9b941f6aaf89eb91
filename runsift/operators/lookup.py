"""Lookup joins that choose a join strategy from the measured size of the lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from runsift.session import checkpoint_and_measure, configure

BROADCAST_LIMIT_SETTING = "spark.runsift.broadcastMaxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Estimate a row's in-memory size as its JSON length plus a fixed hash table overhead.
_SIZE_IN_BYTES_SQL = "coalesce(sum(octet_length(to_json(struct(*))) + 48), 0)"


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed table that is broadcast only if its measured size is within the limit.

    Above the limit, both sides are shuffled for a sort-merge join. Checkpointing leaves no operator
    between the shuffle and the join, which is the plan shape that adaptive query execution (AQE)
    needs to split skewed partitions across tasks.
    """

    table: DataFrame
    fits_broadcast: bool
    metrics: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **metrics: str) -> LookupTable:
        """Checkpoint ``df``, measuring its size and evaluating any SQL aggregates in ``metrics``."""
        spark = configure(df.sparkSession)
        limit = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )
        checkpointed_df, stats = checkpoint_and_measure(
            df, size_in_bytes=_SIZE_IN_BYTES_SQL, **metrics
        )
        return cls(checkpointed_df, stats["size_in_bytes"] <= limit, stats)

    def narrowed(self, condition: str) -> LookupTable:
        """Filter and remeasure a lookup that is too large to broadcast, since a subset may fit.

        A lookup that already fits is returned unfiltered, so use this only for joins that cannot
        match rows outside ``condition``.
        """
        return (
            self
            if self.fits_broadcast
            else LookupTable.of(self.table.filter(condition))
        )

    def select(self, *columns: str) -> LookupTable:
        """Select and optionally alias columns. Identical projections reuse one broadcast."""
        return replace(self, table=self.table.selectExpr(*columns))

    def join(
        self, df: DataFrame, join_keys: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup table, with ``df`` on the left."""
        lookup_df = (
            broadcast(self.table) if self.fits_broadcast else self.table.hint("merge")
        )
        return df.join(
            lookup_df, join_keys if isinstance(join_keys, str) else list(join_keys), how
        )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality (``<=>``)."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined_df.drop(*right_aliases.values())
