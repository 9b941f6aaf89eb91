"""Greedy maximum coverage: select the rules that together match the most logs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from runsift.rules.audit import build_id_matcher
from runsift.session import checkpoint_and_measure

# Caps the overlap counts collected to the driver at 2**16 rows, regardless of log volume.
_CANDIDATES_PER_PASS = 16

_PICKS_SCHEMA = pa.schema(
    {
        "pick_no": pa.int32(),
        "rule_id": pa.int64(),
        "new_count": pa.int64(),
        "covered_count": pa.int64(),
        "covered_share": pa.float64(),
    }
)


def rule_core_cover(
    logs: DataFrame, rules: DataFrame, max_picks: int = 25
) -> DataFrame:
    """Repeatedly pick the rule that matches the most uncovered logs, breaking ties by lowest ID.

    Logs are pre-aggregated by set of matching rules. Each pass over those counts can pick several
    rules: marginal gain never increases, so the top candidates can be compared on the driver for
    as long as the best of them still outranks the best rule outside the candidate set.
    """
    uncovered, metrics = checkpoint_and_measure(
        build_id_matcher(rules)
        .match(logs)
        .groupBy(expr("matches.rule_id AS rule_ids"))
        .count(),
        log_count="sum(count)",
    )
    picks: list[tuple[int, int]] = []
    while len(picks) < max_picks:
        new_picks = list(_select_next_rules(uncovered))
        if not new_picks:
            break
        picks += new_picks
        picked_ids_sql = ", ".join(f"{rule_id}L" for rule_id, _ in new_picks)
        uncovered = uncovered.filter(
            f"NOT arrays_overlap(rule_ids, array({picked_ids_sql}))"
        )

    rows, covered_count = [], 0
    for pick_no, (rule_id, gain) in enumerate(picks[:max_picks], start=1):
        covered_count += gain
        values = (
            pick_no,
            rule_id,
            gain,
            covered_count,
            covered_count / metrics["log_count"],
        )
        rows.append(dict(zip(_PICKS_SCHEMA.names, values)))
    return logs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _PICKS_SCHEMA))


def _select_next_rules(uncovered: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield the next greedy picks as (rule_id, gain); at least one if any rule adds coverage."""
    top_rules = (
        uncovered.selectExpr("explode(rule_ids) AS rule_id", "count")
        .groupBy("rule_id")
        .agg(expr("sum(count) AS gain"))
        .orderBy(desc("gain"), "rule_id")
        .take(_CANDIDATES_PER_PASS + 1)
    )
    if not top_rules:
        return
    candidate_ids = [row.rule_id for row in top_rules[:_CANDIDATES_PER_PASS]]
    cutoff_keys = [(-row.gain, row.rule_id) for row in top_rules[_CANDIDATES_PER_PASS:]]

    rule_bits = {rule_id: 1 << i for i, rule_id in enumerate(candidate_ids)}
    mask_sql = " + ".join(
        f"if(array_contains(rule_ids, {r}L), {bit}, 0)" for r, bit in rule_bits.items()
    )
    masks, counts = np.array(uncovered.groupBy(expr(mask_sql)).sum("count").collect()).T
    while True:
        best_key = min(
            (-int(counts[masks & bit > 0].sum()), rule_id)
            for rule_id, bit in rule_bits.items()
        )
        gain, rule_id = -best_key[0], best_key[1]
        if gain == 0 or any(cutoff_key < best_key for cutoff_key in cutoff_keys):
            return
        yield rule_id, gain
        counts[masks & rule_bits[rule_id] > 0] = 0
