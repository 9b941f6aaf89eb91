"""Corpus queries that run the operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2, trim

from runsift.llm.corpus import read_table
from runsift.llm.decontamination import find_contamination
from runsift.llm.embedding_dedup import embedding_components
from runsift.llm.file_blocks import list_files
from runsift.llm.html_extraction import extract_main_text
from runsift.llm.jaccard_join import jaccard_classes
from runsift.llm.mixing import Tempered, mix_to_targets, vocabulary_topic, word_count
from runsift.llm.quality import fit_quality_model, ratings_from_labels, score_quality
from runsift.llm.sharding import assign_shards
from runsift.llm.substring_dedup import remove_repeats
from runsift.llm.warc_pages import archived_pages, write_warc
from runsift.llm.warc_reader import read_warc
from runsift.session import checkpoint, create_scratch_folder

# Upweight rare topics, languages and especially sources without making the mix fully uniform.
TRAINING_MIX = {"topic": Tempered(0.8), "lang": Tempered(0.7), "source": Tempered(0.5)}


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 junk, 1 toxic, 2 clean) and whether it is kept."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, ratings_from_labels(labels))
    return score_quality(docs, model).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment, with the shard's depth and size."""
    return assign_shards(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "shard",
        "shard_depth",
        "shard_bytes",
        "shard_oversized",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    classes = jaccard_classes(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links", "kept")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label at a cosine similarity threshold of 0.93."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    normalized = trim(regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and summarise each archived page."""
    archive_dir = f"{create_scratch_folder(spark)}/archive"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return archived_pages(read_warc(list_files(spark, archive_dir)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a 50% token budget."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        vocabulary_topic().alias("topic"),
        word_count().alias("n_tokens"),
    )
    return mix_to_targets(checkpoint(doc_metadata), TRAINING_MIX)
