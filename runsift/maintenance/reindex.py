"""Make more fields searchable by rebuilding a log table from its raw documents."""

from __future__ import annotations

from runsift.functions.documents import decode_documents, split_by_validity
from runsift.schema import LOG_SCHEMA, Field, Schema
from runsift.session import cached
from runsift.sources.log_table import get_or_create_log_table
from runsift.sources.table import BatchId, Table


def reindex_quarantine(table: Table, schema: Schema = LOG_SCHEMA) -> Table:
    """Return the quarantine table for rows rejected by a reindex, in their original ``schema``."""
    message_ddl = "topic string, msg_partition int, msg_offset bigint"
    quarantine_ddl = (
        f"log_id bigint, {schema.ddl}, {message_ddl}, _source string, reason string"
    )
    return table.companion("rejected_rows", quarantine_ddl)


def reindex(
    source: Table, target_path: str, *added_fields: Field, schema: Schema = LOG_SCHEMA
) -> Table:
    """Copy a log table to ``target_path``, backfilling ``added_fields`` from its raw documents.

    Rows without a raw document keep their existing values. The source table is not modified.
    """
    target = get_or_create_log_table(
        source.spark, target_path, schema.extended(*added_fields)
    )
    added_schema = Schema(added_fields)
    source_df = source.scan()
    documents = source_df.filter("_source IS NOT NULL").drop(*added_schema.columns)
    batch_id = BatchId(f"reindex of {source.path}")
    with cached(
        decode_documents(documents, "_source", added_schema).drop("_json")
    ) as decoded_df:
        valid_df, rejected_df = split_by_validity(decoded_df)
        reindex_quarantine(target, schema).append(rejected_df, batch_id)
        valid_df = valid_df.unionByName(
            source_df.filter("_source IS NULL"), allowMissingColumns=True
        )
        target.append(valid_df, batch_id, rebalance=False)
    return target
