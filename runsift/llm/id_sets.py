"""Filter rows by integer id without shuffling their text.

An id set is stored as bitmaps of 64 consecutive ids. It never has more rows than a plain id list,
and up to 64 times fewer for sequential ids, so it can still be broadcast when the list is too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, struct

from runsift.operators.lookup import LookupTable


@dataclass(frozen=True)
class IdSet:
    """A bitmap-encoded set of the values in an id column. Null is never a member."""

    bitmaps: LookupTable
    column: str

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdSet:
        bitmaps = (
            df.select(_place(column)).groupBy("cell").agg(bit_or("bit").alias("bits"))
        )
        return cls(LookupTable.of(bitmaps), column)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is in the set, with all columns (semi join)."""
        return self._marked(df, "inner").filter("bits & bit != 0").select("row.*")

    def dropped_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is not in the set (anti join)."""
        return (
            self._marked(df, "left")
            .filter("coalesce(bits & bit, 0) = 0")
            .select("row.*")
        )

    def _marked(self, df: DataFrame, how: str) -> DataFrame:
        keyed_df = df.select(struct("*").alias("row"), *_place(self.column))
        return self.bitmaps.join(keyed_df, "cell", how)


def join_texts(
    lookup: LookupTable, texts: DataFrame, column: str, keep_all: bool = False
) -> DataFrame:
    """Join ``texts`` to ``lookup`` on an id ``column``, using a left join if ``keep_all`` is set.

    If the lookup table is too large to broadcast but its id set is not, only the matching texts
    are shuffled.
    """
    id_set = None if lookup.fits_broadcast else IdSet.of(lookup.table, column)
    if id_set is None or not id_set.bitmaps.fits_broadcast:
        return lookup.join(texts, column, "left" if keep_all else "inner")
    matched_df = lookup.join(id_set.among(texts), column)
    if not keep_all:
        return matched_df
    return matched_df.unionByName(id_set.dropped_from(texts), allowMissingColumns=True)


def _place(column: str) -> list[Column]:
    return [
        expr(f"shiftright(bigint({column}), 6) AS cell"),
        expr(f"shiftleft(1L, int(bigint({column}) & 63)) AS bit"),
    ]
