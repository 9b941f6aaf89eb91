import random

import pytest

from runsift.llm.id_sets import IdSet, join_texts
from runsift.llm.jaccard_join import jaccard_classes
from runsift.llm.substring_dedup import remove_repeats
from runsift.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from tests.llm.support import documents, create_df, prose
from tests.support import settings


@pytest.mark.parametrize(
    "listed", [[], [-(2**63), -65, -1, 0, 63, 63, 2**63 - 1, None]]
)
def test_filters_rows_by_id_set_membership(spark, listed):
    ids = [-(2**63), -65, -64, -1, 0, 0, 1, 63, 64, 127, 2**63 - 1, None]
    docs = documents(spark, [(n, str(n)) for n in ids])
    id_set = IdSet.of(
        create_df(spark, [(n,) for n in listed], "doc_id bigint"), "doc_id"
    )
    for df, is_member in (
        (id_set.among(docs), True),
        (id_set.dropped_from(docs), False),
    ):
        expected = [str(n) for n in ids if (n is not None and n in listed) == is_member]
        assert df.columns == docs.columns
        assert sorted(row.text for row in df.collect()) == sorted(expected)


@pytest.mark.parametrize(("limit", "is_narrowed"), [("0", False), ("1000", True)])
def test_large_lookup_join_matches_with_and_without_id_broadcast(
    spark, limit, is_narrowed
):
    texts = spark.range(300).selectExpr("id", "string(id) AS text")
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        lookup = LookupTable.of(spark.range(0, 400, 3).selectExpr("id", "-id AS value"))
        inner, left = (
            join_texts(lookup, texts, "id", keep_all) for keep_all in (False, True)
        )
    expected = [(n, str(n), None if n % 3 else -n) for n in range(300)]
    assert (
        "Broadcast" in inner._jdf.queryExecution().executedPlan().toString()
    ) == is_narrowed
    assert sorted(inner.collect()) == expected[::3]
    assert sorted(left.collect()) == expected


@pytest.mark.parametrize("operator", [remove_repeats, jaccard_classes])
def test_operator_output_is_unchanged_when_only_ids_fit_broadcast_limit(
    spark, operator
):
    rng = random.Random(0)
    bodies = [prose(rng, 90) for _ in range(40)]
    docs = documents(
        spark, [(n, " ".join(bodies[n % 40] + prose(rng, 2))) for n in range(60)]
    )
    expected = sorted(operator(docs).collect())
    with settings(spark, {BROADCAST_LIMIT_SETTING: "200"}):
        assert sorted(operator(docs).collect()) == expected
