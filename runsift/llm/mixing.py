"""Sample a corpus to target shares by iterative proportional fitting (Deming and Stephan, 1940).

Token counts are summed per cell, that is, per combination of the target columns, such as source,
language and topic. Cell sampling rates are scaled to each margin in turn until they converge, and
each document is then sampled at its cell's rate. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint_and_measure, configure

_LOG = logging.getLogger(__name__)

_ITERATIONS_PER_JOB = 5

# Up to this many cells are raked in one partition. Above it, each margin of each iteration uses a
# distributed aggregation.
_CELLS_PER_TASK = 200_000

# Extra weight has no effect on a fully sampled cell; this cap keeps its weight finite.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class Tempered:
    """Shares proportional to ``tokens ** exponent``: 1 preserves the mix, 0 makes it uniform."""

    exponent: float


type Target = Mapping[object, float] | Tempered


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a proxy for tokens. Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def vocabulary_topic(text: str = "text", topics: int = 8) -> Column:
    """Derive a topic for unlabelled corpora by bucketing the MinHash of a text's long words.

    Two texts share a MinHash with probability equal to the Jaccard similarity of their long words.
    Returns null if the text has no long words.
    """
    long_words = regexp_extract_all(text, lit(r"\p{L}{6,}"), 0)
    return pmod(
        array_min(transform(long_words, lambda word: F.hash(word))), lit(topics)
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    tokens: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add a sampling ``probability`` and a ``selected`` flag to every row.

    In expectation, the selected rows contain ``token_share`` of all ``tokens``, distributed over
    each column in ``targets`` according to its target; see :func:`rake`. The random value depends
    only on ``doc_id`` and ``seed``, so it is reproducible after executor loss, and rows with the
    same id (including null) get the same value. Existing ``probability`` and ``selected`` columns
    are replaced; all others pass through.
    """
    sampling_rates = rake(docs, targets, token_share, tokens)
    cell_key = struct(*targets).alias("cell")
    keyed_df = docs.select(struct("*").alias("document"), cell_key)
    random_value = (
        shiftrightunsigned(xxhash64("document.doc_id", lit(f"mix {seed}")), 11) / 2**53
    )
    passthrough_cols = docs.drop("probability", "selected").columns
    return (
        LookupTable.of(sampling_rates.select(cell_key, "probability"))
        .join(keyed_df, "cell")
        .select(
            *[col("document")[name].alias(name) for name in passthrough_cols],
            "probability",
            (random_value < col("probability")).alias("selected"),
        )
    )


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    tokens: str = "n_tokens",
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Return each cell's ``targets`` columns, ``cell_tokens`` and sampling ``probability``.

    A target is either :class:`Tempered` or a mapping from values to weights. Weights are normalised
    to sum to 1 over the values that have tokens, and unlisted values get a weight of 0. Null is
    treated as a regular value. Null and negative token counts are treated as 0.

    Probabilities are capped at 1. A value with too few tokens for its target is fully sampled, and
    if targets conflict, the last one takes precedence. Iteration stops when no probability changes
    by more than ``tolerance``, or with a warning after ``max_sweeps``.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "name at least one target, and a token_share above 0 and at most 1"
        )
    configure(docs.sparkSession)
    margins = [f"margin_{i}" for i in range(len(targets))]
    # Wrap each join key in a struct to make the join null-safe.
    join_keys = [
        struct(col(name).alias("value")).alias(key)
        for name, key in zip(targets, margins)
    ]
    cells, totals = checkpoint_and_measure(
        docs.select(*join_keys, greatest(col(tokens), lit(0)).alias("tokens"))
        .groupBy(*margins)
        .agg(F.sum("tokens").alias("tokens")),
        cells="count(*)",
        tokens="coalesce(sum(tokens), 0)",
    )
    weighted_df = cells.withColumn("weight", lit(float(token_share)))
    for margin, target in zip(margins, targets.values()):
        weighted_df = _with_target_tokens(
            weighted_df, cells, margin, target, token_share * totals["tokens"]
        )

    single_partition = totals["cells"] <= _CELLS_PER_TASK
    for _ in range(0, max_sweeps, _ITERATIONS_PER_JOB):
        if single_partition:
            weighted_df = weighted_df.repartition(1)
        for _ in range(_ITERATIONS_PER_JOB):
            weighted_df = _run_raking_iteration(weighted_df, margins, single_partition)
        weighted_df, metrics = checkpoint_and_measure(
            weighted_df, move="coalesce(max(abs(least(weight, 1) - previous)), 0)"
        )
        if metrics["move"] <= tolerance:
            break
    else:
        _LOG.warning(
            "raking has not settled in %d sweeps; the targets may conflict", max_sweeps
        )
    return weighted_df.select(
        *[col(f"{margin}.value").alias(name) for name, margin in zip(targets, margins)],
        col("tokens").alias("cell_tokens"),
        expr("least(weight, 1) AS probability"),
    )


def _with_target_tokens(
    weighted_df: DataFrame,
    cells: DataFrame,
    margin: str,
    target: Target,
    token_budget: float,
) -> DataFrame:
    """Add to each cell the target token total for all cells that share its ``margin`` value."""
    if isinstance(target, Tempered):
        share = F.pow("tokens", lit(target.exponent))
    elif min(target.values(), default=-1) < 0:
        raise ValueError("a target needs weights, and none may be negative")
    else:
        weight_exprs = [
            when(col(f"{margin}.value").eqNullSafe(value), float(weight))
            for value, weight in target.items()
        ]
        share = coalesce(*weight_exprs, lit(0.0))
    shares = LookupTable.of(
        cells.groupBy(margin)
        .agg(F.sum("tokens").alias("tokens"))
        .select(margin, when(col("tokens") > 0, share).otherwise(0.0).alias("share")),
        total="sum(share)",
    )
    target_tokens = col("share") * (token_budget / (shares.metrics["total"] or 1.0))
    return (
        shares.join(weighted_df, margin)
        .withColumn(f"{margin}_goal", target_tokens)
        .drop("share")
    )


def _run_raking_iteration(
    cells: DataFrame, margins: Sequence[str], single_partition: bool
) -> DataFrame:
    """Scale the weights to each margin in turn."""
    cells = cells.withColumn("previous", expr("least(weight, 1)"))
    expected_tokens = F.sum(expr("tokens * least(weight, 1)"))
    for margin in margins:
        if single_partition:
            cells = cells.withColumn(
                "drawn", expected_tokens.over(Window.partitionBy(margin))
            )
        else:
            cells = LookupTable.of(
                cells.groupBy(margin).agg(expected_tokens.alias("drawn"))
            ).join(cells, margin)
        scaled_weight_sql = f"least(weight * coalesce(try_divide({margin}_goal, drawn), 0), {_MAX_WEIGHT})"
        cells = cells.withColumn("weight", expr(scaled_weight_sql)).drop("drawn")
    return cells
