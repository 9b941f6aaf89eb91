"""Shared test helpers for building small inputs and comparing results with DuckDB."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runsift.sources.datasets import SCHEMAS, dataset_path


def get_sample_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is a dataset name or DDL; missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    records = collect_dicts(df.select(*columns) if columns else df)
    values = [tuple(row.values()) for row in records]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def message(
    offset: int, document: object, time: str = "2021-03-30 00:20:00", **columns
) -> dict:
    """Build a run_messages row. Dict documents are serialized as JSON; others are used as is."""
    value = json.dumps(document) if isinstance(document, dict) else document
    return {
        "msg_offset": offset,
        "topic": "runs",
        "msg_partition": 0,
        "msg_key": "host.example",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_time": parse_utc(time),
        "time_type": 0,
        **columns,
    }


def rule(
    rule_id: int,
    query: object,
    priority: int | None = 1,
    large="large",
    medium="medium",
):
    """Build a match_rules row. Dict queries are serialized as JSON; others are used as is."""
    text = json.dumps(query) if isinstance(query, dict) else query
    return rule_id, priority, large, medium, text


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each dataset in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(dataset_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the DuckDB query's schema and rows, ignoring row order."""
    with create_duckdb_connection(data_dir) as connection:
        connection.register("actual", result.toArrow())
        connection.sql(f"CREATE TABLE expected AS {sql}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        schema = list(zip(expected.columns, map(str, expected.types)))
        assert list(zip(actual.columns, map(str, actual.types))) == schema

        # Compare doubles to 12 significant digits.
        columns = ", ".join(
            f"printf('%.11e', {name})" if dtype == "DOUBLE" else name
            for name, dtype in schema
        )
        diff_sql = f"SELECT {columns} FROM {{}} EXCEPT ALL SELECT {columns} FROM {{}}"
        extra = connection.sql(diff_sql.format("actual", "expected")).fetchall()
        missing = connection.sql(diff_sql.format("expected", "actual")).fetchall()
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus rows: {extra[:3]}; {len(missing)} missing rows: {missing[:3]}"
