"""Learn a compact, prioritised rule set from labelled logs.

Two kinds of rule are learned. Broad rules match all titles or files with a common prefix (stem), so
they generalise to programs that are renamed or added later. Exception rules take precedence and
list the high-volume programs that the broad rules miss or misclassify.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    concat,
    create_map,
    desc,
    expr,
    lit,
    struct,
    to_json,
)

from runsift.operators.aggregations import most_frequent
from runsift.operators.lookup import LookupTable
from runsift.operators.topk import top_rows
from runsift.rules.classify import classify, ranked_matcher
from runsift.schema import CATEGORY_COLUMNS
from runsift.session import checkpoint, checkpoint_and_measure

EXCEPTION_PRIORITY = 10
BROAD_PRIORITY = 50

_LABEL_SQL = f"struct({', '.join(CATEGORY_COLUMNS)})"

# A broad rule matches names that share a prefix ending in one of these separators.
_SEPARATORS = "/_ .-"


def induce_rules(
    logs: DataFrame,
    max_rules: int = 200,
    min_support_ratio: float = 0.0005,
    min_purity: float = 0.7,
) -> DataFrame:
    """Learn rules in the rule table schema, each with a ``support_count`` of logs it corrects.

    Each stem or listed file must correct at least ``min_support_ratio`` of the labelled logs, which
    bounds their number. A stem also needs ``min_purity`` of its programs to share the same label.
    """
    label_counts, metrics = checkpoint_and_measure(
        _select_labelled_logs(logs).groupBy("run_file", "run_title", "label").count(),
        logs="sum(count)",
        labels="approx_count_distinct(label, 0.01)",
    )
    min_gain = max(2, math.ceil(min_support_ratio * (metrics["logs"] or 0)))
    # Limit the stems first, reserving an exception rule per label to cover the dropped stems.
    max_stems = max_rules - min(metrics["labels"], max_rules // 2)
    candidate_stems = _select_broad_stems(label_counts, min_gain, min_purity)
    top_stems = candidate_stems.orderBy(desc("support_count"), "field", "stem").limit(
        max_stems
    )
    stems = LookupTable.of(top_stems, count="count(*)")
    sort_order = [desc("support_count"), asc("rule_query")]
    exception_rules = _build_exception_rules(label_counts, stems, min_gain).orderBy(
        *sort_order
    )
    candidate_rules = exception_rules.limit(
        max_rules - stems.metrics["count"]
    ).unionByName(_build_broad_rules(stems.table))
    return top_rows(candidate_rules, sort_order, max_rules, "place").selectExpr(
        "bigint(place) AS rule_id", "priority", "label.*", "rule_query", "support_count"
    )


def evaluate_rules(rules: DataFrame, logs: DataFrame) -> DataFrame:
    """Score rules on labelled logs, adding per-rule win and correct counts and overall accuracy."""
    rules = checkpoint(rules)
    rule_stats, metrics = checkpoint_and_measure(
        classify(_select_labelled_logs(logs), ranked_matcher(rules))
        .groupBy("rule_id")
        .agg(
            expr("count(*) AS test_count"),
            expr(
                f"count_if(rule_id IS NOT NULL AND label = {_LABEL_SQL}) AS test_correct"
            ),
        ),
        accuracy="try_divide(sum(test_correct), sum(test_count))",
    )
    return (
        rules.join(rule_stats, "rule_id", "left")
        .fillna(0, ["test_count", "test_correct"])
        .withColumn("test_accuracy", lit(metrics["accuracy"]).cast("double"))
    )


def _select_labelled_logs(logs: DataFrame) -> DataFrame:
    return logs.dropna(subset=list(CATEGORY_COLUMNS)).withColumn(
        "label", expr(_LABEL_SQL)
    )


def _explode_stems(df: DataFrame) -> DataFrame:
    """Explode to one row per ``field`` (title, file) and ``stem`` (prefix ending in a separator)."""
    unpivot_sql = (
        "stack(2, 'run_title', run_title, 'run_file', run_file) AS (field, name)"
    )
    stem_lengths_sql = f"filter(sequence(1, length(name)), n -> contains('{_SEPARATORS}', substr(name, n, 1)))"
    return (
        df.selectExpr("*", unpivot_sql)
        .filter("name != ''")
        .selectExpr("*", f"explode({stem_lengths_sql}) AS stem_length")
        .selectExpr(*df.columns, "field", "left(name, stem_length) AS stem")
    )


def _select_broad_stems(
    label_counts: DataFrame, min_gain: int, min_purity: float
) -> DataFrame:
    """Select the stems that meet the purity and support thresholds.

    Each program counts only towards its highest-coverage stem, which prunes redundant stems.
    Purity counts programs rather than logs, so one high-volume program cannot dominate a stem.
    """
    program_stems = _explode_stems(
        label_counts.groupBy("run_file", "run_title").agg(
            most_frequent("label", "count").alias("label"), expr("max(count) AS logs")
        )
    )
    eligible_stems = LookupTable.of(
        program_stems.groupBy("field", "stem", "label")
        .agg(expr("count(*) AS votes"), expr("sum(logs) AS reach"))
        .groupBy("field", "stem")
        .agg(
            expr("max(struct(votes, reach, label)) AS best"),
            expr("sum(votes) AS voters"),
        )
        .filter(f"best.votes >= {min_purity} * voters AND best.reach >= {min_gain}")
        .select("field", "stem", "best.label", "best.reach")
    )
    return (
        eligible_stems.join(program_stems, ["field", "stem", "label"])
        .groupBy("run_file", "run_title", "label", "logs")
        .agg(expr("max(struct(reach, -length(stem), field, stem)) AS widest"))
        .groupBy("widest.field", "widest.stem", "label")
        .agg(expr("sum(logs) AS support_count"))
        .filter(f"support_count >= {min_gain}")
    )


def _build_broad_rules(stems: DataFrame) -> DataFrame:
    """Convert each stem to a string range rule, since the basic language has no prefix query."""
    bounds = create_map(
        lit("from"), "stem", lit("to"), concat("stem", lit("\U0010ffff"))
    )
    query = to_json(struct(create_map("field", bounds).alias("range")))
    return stems.select(
        lit(BROAD_PRIORITY).alias("priority"),
        "label",
        query.alias("rule_query"),
        "support_count",
    )


def _build_exception_rules(
    label_counts: DataFrame, stems: LookupTable, min_gain: int
) -> DataFrame:
    """Build one rule per label, listing the files that gain from overriding the broad rules."""
    stem_predictions = stems.select(
        "field", "stem", "struct(support_count, label) AS guess"
    )
    correct_counts = (
        stem_predictions.join(_explode_stems(label_counts), ["field", "stem"])
        .groupBy(label_counts.columns)
        .agg(expr("max(guess).label AS guessed"))
        .selectExpr(
            "run_file", "label", "0L AS count", "if(guessed = label, count, 0) AS right"
        )
    )
    # ``min_gain`` bounds the total number of files collected across all lists.
    rule_query_sql = "to_json(struct(struct(sort_array(collect_list(run_file)) AS run_file) AS terms))"
    return (
        label_counts.selectExpr("run_file", "label", "count", "0L AS right")
        .union(correct_counts)
        .filter("run_file IS NOT NULL")
        .groupBy("run_file", "label")
        .agg(expr("sum(count) AS count"), expr("sum(right) AS right"))
        .groupBy("run_file")
        .agg(
            most_frequent("label", "count").alias("label"),
            expr("max(count) - sum(right) gain"),
        )
        .filter(f"gain >= {min_gain}")
        .groupBy("label")
        .agg(
            expr(f"{rule_query_sql} AS rule_query"), expr("sum(gain) AS support_count")
        )
        .withColumn("priority", lit(EXCEPTION_PRIORITY))
    )
