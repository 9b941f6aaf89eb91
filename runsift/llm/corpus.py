"""Read corpus tables and handle null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from runsift.llm.id_sets import IdSet
from runsift.operators.lookup import LookupTable
from runsift.session import configure
from runsift.sources.datasets import dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    # With long texts, the default of 4,096 rows per batch would use hundreds of megabytes.
    configure(spark).conf.set("spark.sql.parquet.columnarReaderBatchSize", "512")
    return spark.read.parquet(dataset_path(data_dir, name))


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``content_column`` for each id.

    Duplicates are detected from the id column alone, so the content of unique rows is not shuffled.
    """
    valid_rows = df.filter(col(id_column).isNotNull())
    duplicate_counts = valid_rows.groupBy(id_column).count().filter("count > 1")
    duplicate_ids = LookupTable.of(duplicate_counts.select(id_column), ids="count(*)")
    if not duplicate_ids.metrics["ids"]:
        return valid_rows
    deduped = (
        duplicate_ids.join(valid_rows, id_column, "left_semi")
        .groupBy(id_column)
        .agg(max_by(struct("*"), struct(content_column)).alias("chosen"))
    )
    return duplicate_ids.join(valid_rows, id_column, "left_anti").unionByName(
        deduped.select("chosen.*")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_by_id`."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return deduplicate_by_id(texts, "doc_id", "text")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected``."""
    return IdSet.of(rejected, "doc_id").dropped_from(docs)
