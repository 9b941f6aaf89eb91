"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. All but the last only filter rows and preserve
any extra input columns. Null and empty texts get no special handling; deduplication leaves one row
per ``doc_id`` and drops rows with a null ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from runsift.llm.corpus import read_table
from runsift.llm.decontamination import drop_contaminated
from runsift.llm.jaccard_join import drop_near_duplicates
from runsift.llm.mixing import mix_to_targets, vocabulary_topic, word_count
from runsift.llm.quality import drop_low_quality, fit_quality_model, ratings_from_labels
from runsift.llm.queries import TRAINING_MIX
from runsift.llm.sharding import assign_shards
from runsift.session import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``labels`` and keep documents more likely clean than junk or toxic."""
    ratings = ratings_from_labels(read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, fit_quality_model(docs, ratings))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens using the source, language and topic shares in ``TRAINING_MIX``."""
    annotated_docs = docs.select(
        struct("*").alias("original"),
        "doc_id",
        "source",
        "lang",
        vocabulary_topic().alias("topic"),
        word_count().alias("n_tokens"),
    )
    return (
        mix_to_targets(annotated_docs, TRAINING_MIX)
        .filter("selected")
        .select("original.*")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard, then rebalance by shard and sort within partitions."""
    return (
        assign_shards(docs)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "doc_id")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
