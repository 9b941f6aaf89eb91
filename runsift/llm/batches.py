"""Run numpy code on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runsift.session import configure

# Word-level processing uses about twenty times as much memory as the input text.
BATCH_BYTES = 4 * 2**20

type Columns = Mapping[str, Any]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, since text lengths vary widely."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` to produce the output columns."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields mappings of column names to values."""
    limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_lists(lengths: np.ndarray, values: np.ndarray | Columns) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths. A column mapping gives lists of structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the length of each list (0 for null) and the flattened values."""
    return lists.value_lengths().fill_null(0).to_numpy(), lists.flatten()
