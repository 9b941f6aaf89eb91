"""The rule table: stored queries with a priority and the categories that they assign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runsift.schema import RULE_SCHEMA
from runsift.sources.table import Table

RULE_TABLE_SCHEMA = (
    f"rule_id bigint, upload_id bigint, {RULE_SCHEMA.ddl}, rule_query string"
)


def create_rule_table(
    spark: SparkSession, path: str, rules: DataFrame | None = None
) -> Table:
    """Create a rule table, optionally loading ``rules`` without validation.

    Raise FileExistsError if the table already exists.
    """
    table = Table.create(spark, path, RULE_TABLE_SCHEMA)
    if rules is not None:
        table.append(rules, rebalance=False)
    return table
