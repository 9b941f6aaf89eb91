"""Tests for rule validation and matching against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from runsift.operators.lookup import BROADCAST_LIMIT_SETTING
from runsift.plans.rules import queries
from runsift.rules.audit import rule_review_sample
from runsift.rules.classify import classify_by_priority
from runsift.rules.cover import rule_core_cover
from runsift.rules.language import rule_validate
from runsift.rules.matching import percolate
from runsift.rules.uploads import validate_uploads
from runsift.schema import EXTENDED_LOG_SCHEMA, LOG_SCHEMA, FieldKind
from runsift.sources.datasets import read_dataset
from tests import brute_force
from tests.awkward_data import QUERIES
from tests.support import (
    create_df,
    collect_dicts,
    rule,
    settings,
    collect_sorted_tuples,
    parse_utc,
)

PATH_PREFIX = "/srv/jobs/nightly/"
TEXTS = [
    "",
    "a",
    "ab",
    "abc",
    "a\x00",
    "a\nb",
    "a*b",
    "a\\",
    "a.c",
    "A",
    "1.5",
    "true",
    "\uff5e",
    "\U0001f600",
    "a\U0001f600c",
    PATH_PREFIX,
    PATH_PREFIX + "a",
    PATH_PREFIX + "b",
    PATH_PREFIX + "\U0010ffffz",
    PATH_PREFIX * 4,
]
WILDCARD_PATTERNS = [
    "*",
    "?",
    "a*",
    "*b",
    "a?c",
    "*a*b*",
    "a\\*",
    "**",
    "*\U0001f600*",
    PATH_PREFIX + "?",
    "/s*/a",
]
INTEGERS = [-(2**31), -8, -1, 0, 1, 2, 3, 6, 7, 8, 1023, 1024, 2**31 - 1]
TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "2021-01-01 00:00:00",
    "2021-03-30 00:20:00",
    "2021-03-30 00:20:01",
    "2021-03-31 12:00:00",
    "2021-05-20 00:00:00",
    "9999-12-31 23:59:59",
]


def random_value(rng, kind):
    if rng.random() < 0.01:
        return rng.choice([None, [], "", 1.5, True])
    if kind is FieldKind.KEYWORD:
        return rng.choice(TEXTS)
    if kind is FieldKind.INTEGER:
        return rng.choice([int, str, float])(rng.choice(INTEGERS))
    return rng.choice(TIMESTAMPS) + (".000" if kind is FieldKind.MILLIS else "")


def random_clause(rng, depth, extended):
    if depth and rng.random() < 0.6:
        bool_keys = [
            "must",
            "must_not",
            *(["should", "should", "filter"] if extended else []),
        ]
        selected_keys = rng.sample(bool_keys, rng.randint(1, 2))
        clauses = {
            key: [
                random_clause(rng, depth - 1, extended)
                for _ in range(rng.randint(0, 3))
            ]
            for key in selected_keys
        }
        return {"bool": clauses}
    field = rng.choice(LOG_SCHEMA.fields)
    bounds = ["from", "to", *(["gt", "gte", "lt", "lte"] if extended else [])]
    bounds = {
        key: random_value(rng, field.kind)
        for key in rng.sample(bounds, rng.randint(0, 2))
    }
    terms = [random_value(rng, field.kind) for _ in range(rng.randint(0, 6))]
    leaf_clauses = [{"terms": {field.name: terms}}, {"range": {field.name: bounds}}] * 4
    leaf_clauses.append({"match_all": {}})
    if extended:
        text_field = rng.choice([*LOG_SCHEMA.keywords * 5, "run_sec"])
        leaf_clauses += [
            {"term": {field.name: random_value(rng, field.kind)}},
            {"exists": {"field": field.name}},
            {"prefix": {text_field: rng.choice([*TEXTS, 1.5])}},
            {"wildcard": {text_field: rng.choice(WILDCARD_PATTERNS * 2 + TEXTS)}},
        ]
    return rng.choice(leaf_clauses)


def build_nested_clause(depth):
    clause = {"term": {"run_file": "a"}}
    for level in range(depth):
        sibling = {"term": {"run_sec": INTEGERS[level % len(INTEGERS)]}}
        clause = {"bool": {"must_not" if level % 2 else "should": [sibling, clause]}}
    return clause


@pytest.fixture(scope="module")
def logs(spark):
    rng = random.Random(1)
    times = [
        parse_utc(time + fraction)
        for time in TIMESTAMPS
        for fraction in ("", "", ".000001")
    ]
    choices = {
        FieldKind.KEYWORD: TEXTS,
        FieldKind.INTEGER: INTEGERS,
        FieldKind.SECONDS: times,
        FieldKind.MILLIS: times,
    }
    rows = [
        {
            "log_id": n,
            **{
                f.column: rng.choice([None, None, *choices[f.kind]]) for f in LOG_SCHEMA
            },
        }
        for n in range(400)
    ]
    return create_df(spark, "run_logs", [*rows, {"log_id": -1}])


@pytest.fixture(scope="module")
def rules(spark):
    rng = random.Random(2)
    basic_queries = [random_clause(rng, 1, extended=False) for _ in range(300)]
    extended_queries = [random_clause(rng, 3, extended=True) for _ in range(600)]
    all_queries = [
        *QUERIES,
        None,
        build_nested_clause(8),
        *basic_queries,
        *extended_queries,
    ]
    priorities = [None, -(2**31), 1, 2, 2**31 - 1]
    rule_rows = [
        rule(n, query, rng.choice(priorities)) for n, query in enumerate(all_queries)
    ]
    return create_df(spark, "match_rules", rule_rows)


def compute_expected_matches(logs, rules, extended):
    matches_by_rule = brute_force.matches(
        collect_dicts(logs), collect_dicts(rules), extended
    )
    return sorted(
        (log_id, rule_id)
        for rule_id, log_ids in matches_by_rule.items()
        for log_id in log_ids
    )


@pytest.mark.parametrize("extended", [False, True])
def test_rule_validation_matches_reference(rules, extended):
    queries_by_id = dict(collect_sorted_tuples(rules, "rule_id", "rule_query"))
    results = collect_dicts(rule_validate(rules, extended=extended))
    assert len(results) == len(queries_by_id)
    for result in results:
        query = queries_by_id[result["rule_id"]]
        assert result["is_valid"] == bool(
            brute_force.compile_predicate(query, extended)
        ), query
        assert (
            result["is_valid"] == (result["reason"] is None) and result["reason"] != ""
        )


@pytest.mark.parametrize("extended", [False, True])
def test_percolate_matches_reference(logs, rules, extended):
    actual = collect_sorted_tuples(
        percolate(logs, rules, extended=extended), "log_id", "rule_id"
    )
    expected = compute_expected_matches(logs, rules, extended)
    mismatched_ids = {rule_id for _, rule_id in set(actual) ^ set(expected)}
    assert [
        query
        for n, query in collect_sorted_tuples(rules, "rule_id", "rule_query")
        if n in mismatched_ids
    ] == []
    assert len(actual) == len(expected)


def test_percolate_supports_nesting_beyond_parser_depth_limit(spark):
    query = '{"bool": {"must": [' * 340 + '{"term": {"run_sec": 5}}' + "]}}" * 340
    logs = create_df(
        spark, "run_logs", [{"log_id": 1, "run_sec": 5}, {"log_id": 2, "run_sec": 6}]
    )
    matches = percolate(
        logs, create_df(spark, "match_rules", [rule(1, query)]), extended=True
    )
    assert collect_sorted_tuples(matches, "log_id", "rule_id") == [(1, 1)]


def test_must_not_only_rule_produces_no_duplicate_matches(spark):
    exclusions = [
        {
            "range": {
                "_datetime": {
                    "from": "2021-03-30 00:20:00",
                    "to": "2021-03-30 00:20:01",
                }
            }
        },
        {"range": {"run_sec": {"from": 100}}},
    ]
    rules = create_df(
        spark, "match_rules", [rule(1, {"bool": {"must_not": exclusions}})]
    )
    out_of_range_log = {
        "log_id": 1,
        "_datetime": parse_utc("2021-03-30 00:20:02"),
        "run_sec": 1,
    }
    matches = percolate(create_df(spark, "run_logs", [out_of_range_log]), rules)
    assert collect_sorted_tuples(matches, "log_id", "rule_id") == [(1, 1)]


def test_percolate_supports_multiple_large_terms_lists(spark):
    included = list(range(0, 120_000, 2))
    excluded = [f"title {n}" for n in range(0, 120_000, 3)]
    query = {
        "must": [{"terms": {"run_sec": included}}],
        "must_not": [{"terms": {"run_title": excluded}}],
    }
    log_rows = [
        {"log_id": n, "run_sec": n, "run_title": f"title {n}"} for n in range(7)
    ]
    matches = percolate(
        create_df(spark, "run_logs", log_rows),
        create_df(spark, "match_rules", [rule(1, {"bool": query})]),
    )
    assert collect_sorted_tuples(matches, "log_id") == [(2,), (4,)]


@pytest.mark.parametrize(("limit", "some_grids_fit"), [("0", False), ("50000", True)])
def test_rules_over_broadcast_limit_produce_same_matches(
    spark, logs, rules, limit, some_grids_fit
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        matches = percolate(logs, rules).select("log_id", "rule_id")
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and ("Broadcast" in plan) == some_grids_fit
    assert collect_sorted_tuples(matches) == compute_expected_matches(
        logs, rules, extended=False
    )


def test_percolate_extended_query_matches_reference(spark, awkward_dir):
    logs, rules = (
        read_dataset(spark, awkward_dir, name) for name in ("run_logs", "match_rules")
    )
    basic_rules = brute_force.matches([], collect_dicts(rules))
    matches = compute_expected_matches(logs, rules, extended=True)
    expected = [
        (log_id, rule_id, rule_id not in basic_rules) for log_id, rule_id in matches
    ]
    assert (
        collect_sorted_tuples(queries.percolate_extended(spark, awkward_dir))
        == expected
    )


def test_classify_by_highest_priority_orders_nulls_last(spark):
    logs = create_df(spark, "run_logs", [{"log_id": 1}])
    priorities = {1: None, 2: -(2**31), 3: 7, 4: 7}
    rules = create_df(
        spark, "match_rules", [rule(n, {"bool": {}}, p) for n, p in priorities.items()]
    )
    classified = classify_by_priority(logs, rules, lowest_wins=False)
    assert collect_sorted_tuples(classified, "rule_id", "priority", "match_count") == [
        (3, 7, 4)
    ]


def test_classify_without_rules_preserves_categories(spark, logs):
    classified = classify_by_priority(logs, create_df(spark, "match_rules", []))
    expected = [
        (*log, None, 0)
        for log in collect_sorted_tuples(logs, "log_id", "large_category")
    ]
    assert (
        collect_sorted_tuples(
            classified, "log_id", "large_category", "rule_id", "match_count"
        )
        == expected
    )


def test_rules_match_client_ip_with_extended_schema(spark):
    logs = create_df(
        spark, "run_logs", [{"log_id": 1, "client_ip": "192.0.2.1"}, {"log_id": 2}]
    )
    rules = create_df(
        spark, "match_rules", [rule(9, {"terms": {"client_ip": ["192.0.2.1"]}})]
    )
    assert collect_sorted_tuples(
        percolate(logs, rules, EXTENDED_LOG_SCHEMA), "log_id", "rule_id"
    ) == [(1, 9)]


def test_core_cover_matches_greedy_set_cover(spark):
    rng = random.Random(4)
    log_rows = [{"log_id": n, "run_sec": rng.randrange(150)} for n in range(500)]
    logs = create_df(spark, "run_logs", log_rows)
    clauses = [
        {"terms": {"run_sec": rng.sample(range(140), rng.randint(1, 9))}}
        for _ in range(60)
    ]
    rules = create_df(
        spark,
        "match_rules",
        [rule(30 - n, q) for n, q in enumerate(clauses + clauses[:20])],
    )

    matches_by_rule, covered, expected = (
        brute_force.matches(collect_dicts(logs), collect_dicts(rules)),
        set(),
        [],
    )
    while any(log_ids - covered for log_ids in matches_by_rule.values()):
        best_rule_id = min(
            matches_by_rule,
            key=lambda rule_id: (-len(matches_by_rule[rule_id] - covered), rule_id),
        )
        gain = len(matches_by_rule[best_rule_id] - covered)
        covered |= matches_by_rule[best_rule_id]
        expected.append(
            (len(expected) + 1, best_rule_id, gain, len(covered), len(covered) / 500)
        )
    assert (
        collect_sorted_tuples(rule_core_cover(logs, rules, max_picks=1000)) == expected
    )
    assert (
        collect_sorted_tuples(rule_core_cover(logs, rules, max_picks=2)) == expected[:2]
    )


def test_review_sample_covers_rare_rules_and_ignores_row_order(spark):
    files = ["common"] * 200 + ["rare"] * 2 + [None] * 6
    rows = [{"log_id": n, "run_file": file} for n, file in enumerate(files)]
    rule_id_by_file = {"common": 1, "rare": 2, None: None}
    rule_rows = [
        rule(n, {"terms": {"run_file": [file]}})
        for file, n in rule_id_by_file.items()
        if file
    ]
    rules = create_df(spark, "match_rules", rule_rows)
    sample = collect_sorted_tuples(
        rule_review_sample(create_df(spark, "run_logs", rows), rules, seed=3)
    )

    assert sample == collect_sorted_tuples(
        rule_review_sample(create_df(spark, "run_logs", rows[::-1]), rules, seed=3)
    )
    assert len({log_id for _, _, log_id, *_ in sample}) == len(sample)
    assert [sample_no for _, sample_no, *_ in sample] == [
        1,
        2,
        3,
        4,
        5,
        1,
        2,
        3,
        4,
        5,
        1,
        2,
    ]
    for rule_id, _, log_id, file, stratum_size, weight in sample:
        assert (file, rule_id, stratum_size) == (
            files[log_id],
            rule_id_by_file[file],
            Counter(files)[file],
        )
        assert weight == stratum_size / min(stratum_size, 5)


def test_upload_exceeding_parser_limits_preserves_query(spark):
    nested_array = "[" * 1300 + "]" * 1300
    query = '{"terms": {"run_title": ["}", 1.50]}}'
    nested_query = '{"bool": {"must": [' * 340 + query + "]}}" * 340
    documents = [
        f'{{"x": {{"query": {{}}}}, "query" :{query}, "y": {nested_array}, "z": {{}}}}',
        f'{{"priority": 1, "query":{nested_query}}}',
        f'{{"query": 5, "x": {query}, "y": {nested_array}}}',
        f'{{"x": {query}, "y": {nested_array}}}',
    ]
    uploads = spark.createDataFrame(
        [(n, n, text) for n, text in enumerate(documents)],
        "upload_id bigint, rule_id bigint, rule_doc string",
    )
    results = validate_uploads(uploads).orderBy("upload_id").collect()
    assert [row.rule_query for row in results] == [query, nested_query, None, None]
    assert [row.reason is None for row in results] == [True, False, False, False]
