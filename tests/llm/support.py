"""Helpers for small test corpora and pure-Python reference results. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from types import ModuleType

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runsift.llm.tiles import deal_into_tiles

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "id start end count hash slot bucket cell spans fingerprint document original".split()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def read_parquet_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def prose(rng: random.Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def compute_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the minimum ID in its connected component."""
    adjacency = {node: set() for node in node_ids}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {
        node: (len(neighbours), component_ids[node])
        for node, neighbours in adjacency.items()
    }


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


def track_tiled_row_counts(monkeypatch, module: ModuleType) -> list[int]:
    """Patch ``module.deal_into_tiles`` and return a list recording each call's output row count."""
    row_counts = []

    def tile_and_count(*args: DataFrame) -> DataFrame:
        tiled_df = deal_into_tiles(*args)
        row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(module, "deal_into_tiles", tile_and_count)
    return row_counts
