"""Spark session configuration and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from runsift.sources.filesystem import FileSystem

REQUIRED_SETTINGS = {
    # Timestamps in log documents have no time zone and are always UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Shuffle joins and table writes rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let the partition count of cached micro-batches adapt to their size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Rule matching uses arrays of wide structs, and all nested fields count toward this limit.
    "spark.sql.codegen.maxFields": "600",
    # The JVM does not JIT-compile larger methods, so above this size separate operators are faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One ingest batch generates more than the default of 100 classes, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With a class loader per session, every stream and cached plan recompiles its classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from spark-submit or ``settings``."""
    builder = SparkSession.builder.appName("runsift")
    return configure(
        builder.config(map={**LAUNCH_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library depends on. Every reader and table calls this."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting within a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="runsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/runsift-{uuid.uuid4().hex}"
    FileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the given SQL aggregates over them in the same pass."""
    observation = Observation()
    aggregates = [expr(f"{metric} AS {name}") for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *aggregates)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` while several writes use them. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize large column expressions, which streams would otherwise rebuild for every batch.

    Columns are backed by JVM objects, so the cache is keyed by SparkContext.
    """
    cached_build = lru_cache(lambda _sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
