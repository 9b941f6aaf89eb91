"""Entity resolution for keyword spelling variants and renamed programs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pandas_udf

from runsift.operators.aggregations import (
    bucket_order,
    doc_count,
    unpivot_fields,
    most_frequent,
)
from runsift.operators.components import connected_components
from runsift.operators.lookup import LookupTable
from runsift.operators.ordering import with_global_row_number
from runsift.session import checkpoint


def find_keyword_variants(
    logs: DataFrame, fields: Sequence[str] = ("run_title", "run_file")
) -> DataFrame:
    """Find spellings that differ only in case, padding or Unicode form but rank separately."""
    spelling_counts = checkpoint(
        unpivot_fields(logs, fields)
        .where("bucket_key IS NOT NULL")
        .groupBy("field_name", expr("bucket_key AS spelling"))
        .agg(doc_count())
        .withColumn("folded", _normalise_keyword("spelling"))
    )
    variant_groups = LookupTable.of(
        spelling_counts.groupBy("field_name", "folded")
        .agg(
            most_frequent("spelling", "doc_count").alias("main_spelling"),
            expr("sum(doc_count) AS group_count"),
            expr("count(*) AS spellings"),
        )
        .where("spellings >= 2")
    )
    return variant_groups.join(spelling_counts, ["field_name", "folded"]).select(
        "field_name", "spelling", "main_spelling", "doc_count", "group_count"
    )


def rank_program_families(logs: DataFrame) -> DataFrame:
    """Rank programs across renames, grouping files transitively linked by title into families."""
    file_title_counts = checkpoint(
        logs.where("run_file != ''").groupBy("run_file", "run_title").agg(doc_count())
    )
    # Link each file to its title's min(run_file) so the edge count is linear even for common titles.
    hubs = LookupTable.of(
        file_title_counts.where("run_title != ''")
        .groupBy("run_title")
        .agg(expr("min(run_file) AS hub"), expr("count(*) AS files"))
        .where("files > 1")
    )
    components = connected_components(
        hubs.join(file_title_counts, "run_title").select("run_file", "hub")
    )
    members = checkpoint(
        file_title_counts.selectExpr("run_file", "doc_count", "run_file AS family_file")
        .union(components.selectExpr("node", "0L", "root"))
        .groupBy("run_file")
        .agg(
            expr("sum(doc_count) AS doc_count"), expr("min(family_file) AS family_file")
        )
    )
    families = members.groupBy("family_file").agg(
        expr("count(*) AS family_size"), expr("sum(doc_count) AS family_count")
    )
    ranked_families = with_global_row_number(
        families, bucket_order("family_file", "family_count"), "family_rank"
    )
    return (
        LookupTable.of(ranked_families)
        .join(members, "family_file")
        .select(*members.columns, "family_size", "family_count", "family_rank")
    )


def _normalise_keyword(column: str) -> Column:
    """Normalise to NFC, lowercase and trim. Uses pandas as Spark lacks Unicode normalisation."""
    normalise_udf = pandas_udf(
        lambda texts: texts.str.normalize("NFC").str.lower().str.strip(" \t\r\n"),
        "string",
    )
    return normalise_udf(column)
