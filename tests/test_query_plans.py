"""Tests that physical plans have the properties needed to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from runsift.analytics import delivery, diagnostics, rankings, volume
from runsift.plans.workspace import SAVED_RANGE, build_log_table
from runsift.rules.classify import classify_by_priority
from runsift.rules.matching import RuleMatcher
from runsift.rules.near_misses import rule_near_misses
from runsift.session import get_shared_folder
from runsift.sources.datasets import read_dataset
from runsift.sources.messages import decode_accepted_messages
from tests.support import get_executed_plan, create_df, rule, settings


@pytest.fixture(autouse=True)
def full_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_ranking_scans_once_with_partition_and_column_pruning(spark, awkward_dir):
    logs = build_log_table(spark, awkward_dir).scan()
    plan = get_executed_plan(rankings.run_file_rank(logs, *SAVED_RANGE))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "TakeOrderedAndProject" in plan
    assert re.search(r"PartitionFilters: \[[^\]]*stored_date#\d+ >= 2021-03-30", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(stored_time", plan)
    assert (
        "ReadSchema: struct<run_file:string,stored_time:timestamp,run_sec:int>" in plan
    )


def test_classification_avoids_shuffle_and_prunes_unused_columns(spark, awkward_dir):
    queries = [
        {"terms": {"run_file": ["a"]}},
        {"range": {"run_sec": {"to": 5}}},
        {"match_all": {}},
    ]
    rules = create_df(
        spark, "match_rules", [rule(n, query) for n, query in enumerate(queries)]
    )
    plan = get_executed_plan(
        classify_by_priority(read_dataset(spark, awkward_dir, "run_logs"), rules)
    )
    for unexpected in (
        "ShuffleQueryStage",
        "NestedLoop",
        "Cartesian",
        "Python",
        "run_title",
    ):
        assert unexpected not in plan


def test_filters_on_decoded_fields_parse_json_once(spark, awkward_dir):
    messages = read_dataset(spark, awkward_dir, "run_messages")
    slow_runs = decode_accepted_messages(messages).filter(
        "run_sec > 5 AND run_file IS NOT NULL"
    )
    assert (
        get_executed_plan(slow_runs.select("run_file")).count(
            "parseJson(concat([, _source"
        )
        == 1
    )


def test_messages_are_decoded_after_a_single_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        delivery.message_decode(read_dataset(spark, awkward_dir, "run_messages"))
    )
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "parseJson" in post_shuffle and "parseJson" not in pre_shuffle


def test_entry_assembly_scans_once_and_reuses_exchange(spark, awkward_dir):
    lines = read_dataset(spark, awkward_dir, "diag_lines")
    plan = get_executed_plan(diagnostics.assemble_diag_entries(lines))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_near_misses_are_aggregated_per_row_before_shuffle(spark, awkward_dir):
    clauses = [{"terms": {"run_file": ["a"]}}, {"range": {"run_sec": {"to": 5}}}]
    rules = create_df(spark, "match_rules", [rule(1, {"bool": {"must": clauses}})])
    plan = get_executed_plan(
        rule_near_misses(read_dataset(spark, awkward_dir, "run_logs"), rules)
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    key_columns = {
        name
        for key in shuffle_keys
        for name in re.findall(r"(\w+)#", key)
        if not name.isdigit()
    }
    assert {"rule_id"} <= key_columns <= {"rule_id", "leaf", "musts", "must_sum"}


def test_ineligible_rules_are_filtered_before_clause_evaluation(spark):
    clauses = [{"terms": {"run_file": ["a"]}}, {"range": {"run_sec": {"to": 5}}}]
    rules = create_df(
        spark, "match_rules", [rule(n, {"bool": {"must": clauses}}) for n in range(5)]
    )
    logs = create_df(spark, "run_logs", [{"run_file": "a", "run_sec": 3}])
    matched = RuleMatcher.of(rules).match(logs, only="rule.rule_id = run_sec")
    assert re.search(
        r"filter\(.*exists\(array\(lambda candidate", get_executed_plan(matched)
    )
    assert matched.select("matches.rule_id").first()[0] == [3]


def test_timeline_window_is_partitioned_by_category_and_block(spark, awkward_dir):
    plan = get_executed_plan(
        volume.category_timeline(read_dataset(spark, awkward_dir, "run_logs"))
    )
    assert re.search(r"windowspecdefinition\(large_category#\d+, block#", plan)


def test_top_k_applies_partial_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        rankings.keyword_facets(read_dataset(spark, awkward_dir, "run_logs"))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_blockwise_aggregates_reuse_input_shuffle(spark, awkward_dir):
    messages = read_dataset(spark, awkward_dir, "run_messages")
    plan = get_executed_plan(delivery.audit_offset_gaps(messages))
    assert plan.count("FileScan") == 1 and "msg_value" not in plan


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
