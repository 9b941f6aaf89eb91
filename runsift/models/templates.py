"""Mine log templates from free-text diagnostic messages.

Tokens containing a digit or a slash are treated as values and masked first. Other variable tokens
are inferred from the data: if several messages differ at only one position, that position is masked
too. A less frequent template that only adds a short suffix to another is merged into it. These
steps operate on distinct masked messages rather than individual entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from runsift.analytics.diagnostics import with_root_causes
from runsift.functions.diag_layout import level_at_least
from runsift.functions.times import utc_day
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint

PLACEHOLDER = "<*>"

_VARIABLE_TOKEN_PATTERN = r"(?<!\S)[^\s\d/]*+[\d/]\S*+"

# Keep at least this many unmasked tokens so that unrelated short messages do not merge.
_MIN_FIXED_WORDS = 2

# Templates that differ only by a suffix of up to this many tokens can be merged.
_MAX_SUFFIX_WORDS = 2


def mine_templates(lines: DataFrame, min_variants: int = 3) -> DataFrame:
    """Count entries per template, innermost exception (``root_cause``, usually null) and day.

    ``first_date`` is the earliest day by which both the template and the exception had appeared.
    ``is_new`` flags that day, unless it is the first day in the dataset. ``example`` is a sample
    message from the row's day.
    """
    tokens = regexp_extract_all(
        regexp_replace("message", _VARIABLE_TOKEN_PATTERN, PLACEHOLDER), lit(r"\S+"), 0
    )
    counts = checkpoint(
        _aggregate_counts(
            with_root_causes(lines, struct("logged_at", "log_level", "message"))
            .select("entry.*", "root_cause")
            .select(
                tokens.alias("words"),
                "root_cause",
                utc_day("logged_at").alias("log_date"),
                lit(1).alias("entry_count"),
                level_at_least("ERROR").cast("int").alias("error_count"),
                col("message").alias("example"),
            )
        )
    )
    # Each iteration masks one more position per message, so the loop converges quickly.
    while (masked_df := _mask_variable_positions(counts, min_variants)) is not None:
        counts = checkpoint(_aggregate_counts(masked_df))

    counts = checkpoint(_aggregate_counts(_merge_suffix_variants(counts)))
    template_first_seen = "min(log_date) OVER (PARTITION BY template)"
    cause_first_seen = (
        "min(log_date) OVER (PARTITION BY root_cause, nvl2(root_cause, NULL, template))"
    )
    first_date = (
        f"greatest({template_first_seen}, nvl2(root_cause, {cause_first_seen}, NULL))"
    )
    return (
        counts.selectExpr("*", "array_join(words, ' ') AS template")
        .withColumn("first_of_all", counts.selectExpr("min(log_date)").scalar())
        .selectExpr("*", f"{first_date} AS first_date")
        .selectExpr(
            "xxhash64(template) AS template_id",
            "template",
            "root_cause",
            "log_date",
            "entry_count",
            "error_count",
            "first_date",
            "log_date = first_date AND first_date > first_of_all AS is_new",
            "example",
        )
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("words", "root_cause", "log_date").agg(
        expr("sum(entry_count) AS entry_count"),
        expr("sum(error_count) AS error_count"),
        expr("min(example) AS example"),
    )


def _merge_suffix_variants(counts: DataFrame) -> DataFrame:
    """Replace each template with the most frequent one it extends by a short suffix, if any."""
    totals = counts.groupBy("words").agg(expr("sum(entry_count) AS entries"))
    prefixes = (
        totals.selectExpr("*", f"explode(sequence(1, {_MAX_SUFFIX_WORDS})) AS tail")
        .filter("size(words) > tail")
        .withColumn("stem", expr("slice(words, 1, size(words) - tail)"))
        .join(totals.selectExpr("words AS stem", "entries AS stem_entries"), "stem")
        .filter("stem_entries > entries")
        .groupBy("words")
        .agg(expr("max(struct(stem_entries, stem)).stem AS stem"))
    )
    return counts.join(prefixes, "words", "left").withColumn(
        "words", coalesce("stem", "words")
    )


def _mask_variable_positions(counts: DataFrame, min_variants: int) -> DataFrame | None:
    """Mask each message's most variable position, or return None if no position qualifies.

    A context is a message with one position omitted. Its fingerprint is computed by XORing that
    token's hash out of the message fingerprint, so the cost is linear in message length.
    """
    fingerprint_sql = """aggregate(
        transform(words, (word, place) -> xxhash64(place, word)), 0L, (all, one) -> all ^ one)"""
    fixed_count_sql = f"size(array_remove(words, '{PLACEHOLDER}'))"
    counts = counts.withColumn("fingerprint", expr(fingerprint_sql))
    contexts = (
        counts.selectExpr("fingerprint", "words", f"{fixed_count_sql} AS fixed_words")
        .distinct()
        .selectExpr("fingerprint", "fixed_words", "posexplode(words) AS (place, word)")
        .filter(f"word != '{PLACEHOLDER}' AND fixed_words > {_MIN_FIXED_WORDS}")
        .selectExpr(
            "fingerprint", "place", "fingerprint ^ xxhash64(place, word) AS context"
        )
    )
    variable_positions = LookupTable.of(
        contexts.groupBy("context", "place").count().filter(f"count >= {min_variants}"),
        positions="count(*)",
    )
    if not variable_positions.metrics["positions"]:
        return None
    mask_positions = (
        variable_positions.join(contexts, ["context", "place"])
        .groupBy("fingerprint")
        .agg(expr("max(struct(count, place)).place AS opened"))
    )
    mask_sql = (
        f"transform(words, (word, place) -> if(place = opened, '{PLACEHOLDER}', word))"
    )
    return counts.join(mask_positions, "fingerprint", "left").withColumn(
        "words", expr(mask_sql)
    )
