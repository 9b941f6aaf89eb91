"""Deduplicate redelivered rows using bitmaps that store one bit per row."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runsift.functions.times import utc_day
from runsift.operators.lookup import LookupTable
from runsift.session import cached
from runsift.sources.table import BatchId, Table

# Each row holds a bitmap for a block of 64 consecutive positions.
_LEDGER_SCHEMA = "_origin string, _block bigint, _bits bigint, day date"
_BLOCK_KEY = ["day", "_origin", "_block"]


class DeliveryLedger:
    """Tracks processed positions per origin, in bitmaps stored alongside a job's output.

    A redelivered row keeps its original timestamp, so only the batch's date partitions are read.
    """

    def __init__(
        self,
        output_table: Table,
        origin_expr: str,
        position_expr: str,
        time_column: str,
    ):
        self._table = output_table.companion("deliveries", _LEDGER_SCHEMA, "day")
        self._place = {
            "day": utc_day(time_column),
            "_origin": expr(origin_expr),
            "_block": expr(f"shiftright({position_expr}, 6)"),
            "_bits": expr(f"shiftleft(1L, int({position_expr} & 63))"),
        }

    @classmethod
    def of_messages(cls, output_table: Table) -> DeliveryLedger:
        return cls(
            output_table, "concat(msg_partition, ' ', topic)", "msg_offset", "msg_time"
        )

    @classmethod
    def of_entries(cls, output_table: Table) -> DeliveryLedger:
        return cls(output_table, "log_file", "line_no", "logged_at")

    @contextmanager
    def first_deliveries(self, df: DataFrame, batch: BatchId) -> Iterator[DataFrame]:
        """Yield the distinct rows not seen in earlier batches, then record the batch.

        Duplicates are detected by position alone, and only rows duplicated within the batch are
        shuffled. The ledger is updated last, so a batch that fails midway yields the same rows on
        replay. ``df`` is cached for the duration of the context.
        """
        with cached(df.withColumns(self._place)) as indexed:
            flagged = self._repeats(indexed).join(indexed, _BLOCK_KEY, "left")
            unseen = flagged.filter("_bits & coalesce(_seen, 0) = 0")
            is_duplicate = expr("_bits & coalesce(_doubled, 0) != 0")
            unique_rows, duplicate_rows = (
                unseen.filter(condition).selectExpr(*df.columns)
                for condition in (~is_duplicate, is_duplicate)
            )
            yield unique_rows.union(duplicate_rows.distinct())
            self.record(indexed, batch)

    def record(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Mark the rows in ``df`` as delivered, appending only their bits to the ledger."""
        self._table.append(_merge_bitmaps(df.withColumns(self._place)), batch)
        self._table.fold(_merge_bitmaps)

    def _repeats(self, indexed: DataFrame) -> LookupTable:
        """Build a lookup table of the blocks that contain duplicates.

        ``_seen`` marks positions from earlier batches; ``_doubled`` marks duplicates in this batch.
        """
        batch_bitmaps = (
            indexed.groupBy(*_BLOCK_KEY, "_bits")
            .count()
            .selectExpr(
                *_BLOCK_KEY,
                "_bits",
                "if(count > 1, _bits, 0L) AS _doubled",
                "0L AS _seen",
            )
        )
        stored_bitmaps = self._table.scan(self._table.stored_days_in(indexed))
        return LookupTable.of(
            batch_bitmaps.union(
                stored_bitmaps.selectExpr(*_BLOCK_KEY, "0L", "0L", "_bits")
            )
            .groupBy(_BLOCK_KEY)
            .agg(
                expr("bit_or(_seen) & bit_or(_bits) AS _seen"),
                expr("bit_or(_doubled) AS _doubled"),
            )
            .filter("_seen != 0 OR _doubled != 0")
        )


def _merge_bitmaps(marks: DataFrame) -> DataFrame:
    return marks.groupBy(_BLOCK_KEY).agg(expr("bit_or(_bits) AS _bits"))
