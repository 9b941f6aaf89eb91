"""The main ingestion job: validate, timestamp, classify and store the message stream."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from runsift.functions.documents import split_by_validity
from runsift.functions.times import utc_day
from runsift.maintenance.housekeeping import compact
from runsift.rules.classify import classify, ranked_matcher
from runsift.rules.matching import RuleMatcher
from runsift.schema import LOG_SCHEMA, Schema
from runsift.session import overridden
from runsift.sources.log_table import get_or_create_log_table
from runsift.sources.messages import (
    decode_for_storage,
    message_quarantine,
    open_source,
    with_stored_time,
    with_log_id,
)
from runsift.sources.table import BatchId, Table
from runsift.streaming.ledger import DeliveryLedger
from runsift.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)

DEFAULT_COMPACT_EVERY = 100

# Spark sizes tasks by compressed shuffle bytes. Decoded, cached data is several times larger.
_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_SIZE = "16m"

# An offset bucket covers 65,536 consecutive offsets of one broker partition.
_OFFSET_BUCKET_BITS = 16


class RuleReloader:
    """Reloads rules when their table changes, so a running job applies them in its next batch."""

    def __init__(
        self,
        table: Table,
        schema: Schema = LOG_SCHEMA,
        condition: str = "true",
        extended: bool = False,
    ):
        self._table, self._condition = table, condition
        self._prepare = partial(ranked_matcher, schema=schema, extended=extended)
        self._prepared: tuple[int, RuleMatcher] | None = None

    def current(self) -> tuple[int, RuleMatcher]:
        """Return the current version number and a matcher for that snapshot, cached per version."""
        version = self._table.version()
        if self._prepared is None or self._prepared[0] != version.number:
            rules = self._table.read(version.folders).filter(self._condition)
            self._prepared = version.number, self._prepare(rules)
        return self._prepared


class MessageIngestor:
    """Writes each distinct message exactly once, to the log table or its quarantine table.

    With ``extended``, rules in the extended language are also applied. The job compacts the table's
    small files every ``compact_every`` batches, so no separate compaction job is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        rule_table: str,
        log_table: str,
        schema: Schema = LOG_SCHEMA,
        *,
        extended: bool = False,
        compact_every: int = DEFAULT_COMPACT_EVERY,
    ):
        self._schema = schema
        self._compact_every = compact_every
        self._rules = RuleReloader(Table(spark, rule_table), schema, extended=extended)
        self.logs = get_or_create_log_table(spark, log_table, schema)
        self.quarantine = message_quarantine(self.logs)
        self._ledger = DeliveryLedger.of_messages(self.logs)

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        clock: Column | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start ingesting messages. ``clock`` sets ``stored_time`` (default: the batch time)."""
        # Evaluate the batch time on the streaming DataFrame so it stays the same on replay.
        timestamped = messages.withColumn(
            "_clock", current_timestamp() if clock is None else clock
        )
        return start_foreach_batch(timestamped, self.store_batch, checkpoint, every)

    def store_batch(self, messages: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch idempotently, skipping any part that is already committed."""
        rule_version, matcher = self._rules.current()
        # Shuffle the payload once, up front, to parallelize both decoding and writing.
        decoded = decode_for_storage(_repartition_messages(messages), self._schema)
        with (
            overridden(messages.sparkSession, _TASK_SIZE_SETTING, _TASK_SIZE),
            self._ledger.first_deliveries(decoded, batch) as deduplicated,
        ):
            accepted, rejected = split_by_validity(deduplicated)
            logs = classify(with_log_id(with_stored_time(accepted, "_clock")), matcher)
            logs = logs.withColumn("rule_version", lit(rule_version))
            self.logs.append(logs, batch, rebalance=False)
            self.quarantine.append(rejected, batch)
        self.quarantine.fold()
        if self._compact_every and (batch.number + 1) % self._compact_every == 0:
            compact(self.logs)
        logger.info("batch %d is stored in %s", batch.number, self.logs.path)


def stream_ingest(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None,
    rule_table: str,
    log_table: str,
    checkpoint: str,
    *,
    clock: Column | None = None,
    every: str | None = None,
    schema: Schema = LOG_SCHEMA,
    extended: bool = False,
    compact_every: int = DEFAULT_COMPACT_EVERY,
    **source_options: str,
) -> StreamingQuery:
    """Start the ingest job on a Kafka or file source; see :func:`open_source`."""
    messages = open_source(spark, source, topics, **source_options)
    ingestor = MessageIngestor(
        spark,
        rule_table,
        log_table,
        schema,
        extended=extended,
        compact_every=compact_every,
    )
    return ingestor.start(messages, checkpoint, clock, every)


def _repartition_messages(messages: DataFrame) -> DataFrame:
    """Add ``stored_date`` and rebalance messages by date, topic, partition and offset bucket.

    Spark cannot split one map task's output for a single key. Partitioning by date alone would
    cause skew: one task would decode, cache and write all of a busy day's rows from a large file
    or broker partition.
    """
    bucketed = messages.withColumns(
        {
            "stored_date": utc_day("_clock"),
            "_stretch": shiftright("msg_offset", _OFFSET_BUCKET_BITS),
        }
    )
    return bucketed.hint(
        "rebalance", "stored_date", "topic", "msg_partition", "_stretch"
    )
