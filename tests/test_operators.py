"""Tests for the distributed operators against simple in-memory reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc, desc, expr, spark_partition_id

from runsift.operators.aggregations import agg_totals, terms_with_totals
from runsift.operators.components import connected_components
from runsift.operators.intervals import join_points_to_ranges
from runsift.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from runsift.operators.ordering import (
    with_global_row_number,
    rank_in_groups,
    with_preceding_aggregates,
)
from runsift.operators.topk import limit_size, top_per_group
from tests.support import get_executed_plan, create_df, settings, collect_sorted_tuples


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so small inputs span multiple partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def values():
    rng = random.Random(5)
    keys = ["hot"] * 5 + ["a", "b", None]
    return [
        (rng.choice(keys), n, rng.randint(-9, 9))
        for n in rng.sample(range(-500, 500), 300)
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return create_df(spark, "key string, place int, amount int", values)


def test_preceding_aggregates_span_block_boundaries(rows, values):
    aggregates = {
        "total": ("sum", "amount"),
        "last_gain": ("max", "if(amount > 7, place, NULL)"),
    }
    result = with_preceding_aggregates(
        rows, ["key"], expr("shiftright(place, 4)"), ["place"], aggregates
    )
    expected = []
    for key, position, _ in values:
        preceding = [
            (p, amount) for k, p, amount in values if k == key and p < position
        ]
        total = sum(amount for _, amount in preceding) if preceding else None
        expected.append(
            (position, total, max((p for p, a in preceding if a > 7), default=None))
        )
    assert collect_sorted_tuples(result, "place", "total", "last_gain") == sorted(
        expected
    )


def test_global_row_numbers_span_partitions(many_tasks, rows, values):
    numbered = with_global_row_number(rows, [desc("place")], "number")
    positions = sorted((position for _, position, _ in values), reverse=True)
    assert numbered.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_tuples(numbered, "number", "place") == list(
        enumerate(positions, start=1)
    )


def test_ranks_and_running_sums_span_partitions(many_tasks, rows, values):
    ranked = rank_in_groups(rows, ["key"], [asc("place")], "rank", {"so_far": "amount"})
    expected = []
    for key in (None, "a", "b", "hot"):
        amounts = [
            amount
            for k, _, amount in sorted(values, key=lambda row: row[1])
            if k == key
        ]
        expected += [
            (key, rank, total)
            for rank, total in enumerate(accumulate(amounts), start=1)
        ]
    assert collect_sorted_tuples(ranked, "key", "rank", "so_far") == expected


def test_top_per_group_is_independent_of_window_group_limit_threshold(
    spark, many_tasks, rows
):
    windowed = collect_sorted_tuples(
        top_per_group(rows, ["key"], [desc("place")], 50, "rank")
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert (
            collect_sorted_tuples(
                top_per_group(rows, ["key"], [desc("place")], 50, "rank")
            )
            == windowed
        )


def test_size_accepts_strings_and_zero_but_rejects_negatives(rows):
    assert limit_size(rows, "0").count() == 0
    assert terms_with_totals(rows, "key", "amount", "0").count() == 0
    assert collect_sorted_tuples(agg_totals(rows, "key", 0)) == [
        (300, rows.dropna().count())
    ]
    with pytest.raises(ValueError):
        limit_size(rows, -1)


def test_term_buckets_are_ranked_by_count_not_sum(spark):
    runs = [("b", None), ("b", None), ("a", 9), ("c", 99), (None, 1)]
    logs = create_df(spark, "file string, sec int", runs)
    assert collect_sorted_tuples(terms_with_totals(logs, "file", "sec", 2)) == [
        (1, "b", 2, 0.0, 5, 1),
        (2, "a", 1, 9.0, 5, 1),
    ]


def test_range_join_matches_points_to_containing_ranges(spark):
    rng = random.Random(6)

    def generate_bound():
        return rng.choice([-1, 1]) * rng.randrange(2 ** rng.randrange(1, 62))

    ranges = [
        (rng.choice("xy"), generate_bound(), generate_bound()) for _ in range(150)
    ]
    endpoints = [(key, bound) for key, *bounds in ranges[:40] for bound in bounds]
    points = [
        (key, bound + offset) for key, bound in endpoints for offset in (-1, 0, 1)
    ]
    joined = join_points_to_ranges(
        create_df(spark, "key string, point bigint", points),
        create_df(spark, "key string, low bigint, high bigint", ranges),
        "key",
    )
    assert collect_sorted_tuples(joined, "key", "point", "low", "high") == sorted(
        (point_key, point, low, high)
        for point_key, point in points
        for range_key, low, high in ranges
        if point_key == range_key and low <= point <= high
    )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(8)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 200)), (900, 900)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]

    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    expected = sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, "a int, b int", edges))
        )
        == expected
    )


def test_lookup_uses_broadcast_join_below_limit_and_skew_join_above(spark):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS value").distinct()
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 7, id % 1000) AS key", "xxhash64(id) AS payload"
    )

    def join_and_aggregate():
        return (
            LookupTable.of(lookup_df)
            .join(skewed_df, "key")
            .selectExpr("sum(value)", "max(payload)")
        )

    broadcast_result = join_and_aggregate()
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_result)
    skew_join_conf = {
        BROADCAST_LIMIT_SETTING: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        shuffle_result = join_and_aggregate()
        assert "SortMergeJoin(skew=true)" in get_executed_plan(shuffle_result)
    assert shuffle_result.collect() == broadcast_result.collect()
