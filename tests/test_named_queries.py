"""Tests that each named query exactly matches its DuckDB reference SQL, where one exists."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from runsift import plans
from runsift.plans.catalog import named_queries
from runsift.plans.sql import load_duckdb_sql
from runsift.sources.datasets import read_dataset
from runsift.sources.messages import MESSAGE_ID_COLUMNS
from tests.support import (
    assert_matches_sql,
    create_duckdb_connection,
    collect_sorted_tuples,
)

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {path.stem for path in Path(plans.__path__[0]).glob("*/*.sql")}
)

# Columns with unspecified wording or formatting; excluded here and covered by other tests.
FREE_FORM_COLUMNS = {"rule_validate": "reason", "bulk_export": "doc_line"}
QUERIES_WITH_JSON_RULES = ("rule_table_reload", "rule_table_upsert")


def compare(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    sql = load_duckdb_sql(name)
    if name in FREE_FORM_COLUMNS:
        result = result.drop(FREE_FORM_COLUMNS[name])
    if name == "stream_resend_dedupe":
        # Deduplication may keep any copy, but its ID must refer to a message with the same document.
        source_messages = read_dataset(spark, data_dir, "run_messages")
        retained = result.selectExpr(
            *MESSAGE_ID_COLUMNS, "msg_key", "binary(log_doc) AS msg_value"
        )
        assert retained.subtract(source_messages.select(retained.columns)).isEmpty()
        result = result.drop(*MESSAGE_ID_COLUMNS)
    if name in QUERIES_WITH_JSON_RULES:
        expected = create_duckdb_connection(data_dir).sql(
            f"SELECT rule_id, upload_id, rule_query FROM ({sql})"
        )
        actual = collect_sorted_tuples(result, "rule_id", "upload_id", "rule_query")
        assert parse_uploaded_queries(actual) == parse_uploaded_queries(
            expected.fetchall()
        )
        result = result.drop("rule_query")
        sql = f"SELECT * EXCLUDE (rule_query) FROM ({sql})"
    assert_matches_sql(result, sql, data_dir)


def parse_uploaded_queries(rules):
    return {
        rule_id: query if upload_id is None else json.loads(query)
        for rule_id, upload_id, query in rules
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, spark, name, awkward_dir)
        for name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
