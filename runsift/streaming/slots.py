"""Incremental aggregation per time slot, with cost that scales with the micro-batch size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from runsift.functions.times import utc_day
from runsift.operators.lookup import LookupTable
from runsift.session import cached
from runsift.sources.table import BatchId, Table, Transform


class SlotTotals:
    """Partial aggregates by ``slot_start``, appended per batch to a companion of ``output_table``.

    ``by`` is a DDL string of additional grouping columns. Each remaining keyword argument maps an
    aggregate function (``sum``, ``min`` or ``max``) to a DDL string of the columns it applies to.
    """

    def __init__(self, output_table: Table, by: str, **measures: str):
        schema = ", ".join(
            ["slot_start timestamp", by, *measures.values(), "slot_date date"]
        )
        self.output = output_table
        self.table = output_table.companion("totals", schema, "slot_date")
        self.totals = [
            expr(f"{agg_func}({col_name}) AS {col_name}")
            for agg_func, ddl in measures.items()
            for col_name in StructType.fromDDL(ddl).names
        ]
        self._keys = ["slot_start", *StructType.fromDDL(by).names]

    def add_up(self, df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(self._keys).agg(*self.totals)
        return totals_df.withColumn("slot_date", utc_day("slot_start"))

    def append(self, totals_df: DataFrame, batch_id: BatchId) -> None:
        """Store the result of :meth:`add_up` for one batch."""
        self.table.append(totals_df, batch_id)
        self.table.fold(self.add_up)


@dataclass(frozen=True)
class SlotMetrics:
    """Maintains a keyed output table by applying ``derive`` to each slot's totals."""

    totals: SlotTotals
    derive: Transform

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Add a micro-batch to the totals and recompute metrics for the affected slots only."""
        if self.totals.output.version().has(batch_id):
            return
        with cached(self.totals.add_up(batch_df)) as batch_totals_df:
            is_first_batch = not self.totals.table.version().folders
            self.totals.append(batch_totals_df, batch_id)
            totals_df = (
                batch_totals_df
                if is_first_batch
                else self._totals_of_slots(batch_totals_df)
            )
            self.totals.output.append(self.derive(totals_df), batch_id)
        self.totals.output.fold()

    def _totals_of_slots(self, batch_totals_df: DataFrame) -> DataFrame:
        affected_slots = LookupTable.of(
            batch_totals_df.select("slot_date", "slot_start").distinct(),
            days="collect_set(unix_date(slot_date))",
            first="coalesce(unix_seconds(min(slot_start)), 0)",
        )
        # The lower bound lets the scan use file statistics to skip files from earlier batches.
        recent_df = self.totals.table.scan(set(affected_slots.metrics["days"])).filter(
            f"slot_start >= timestamp_seconds({affected_slots.metrics['first']})"
        )
        return self.totals.add_up(affected_slots.join(recent_df, "slot_start", "semi"))
