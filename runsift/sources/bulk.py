"""Read and write bulk-load files for a search cluster, as pairs of action and document lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, struct, to_json

from runsift.functions.documents import encode_json
from runsift.schema import EXTENDED_LOG_SCHEMA, FieldKind, Schema
from runsift.session import configure

# Every action line starts with this prefix. JSON escapes quotes, so no document can contain it.
_ACTION_PREFIX = '{"index":{'


def bulk_export(
    logs_df: DataFrame, index: str, path: str, schema: Schema = EXTENDED_LOG_SCHEMA
) -> None:
    """Write two lines per log to a new folder. Each pair is one row, so it never spans files."""
    configure(logs_df.sparkSession)
    action_metadata = struct(lit(index).alias("_index"), expr("string(log_id) AS _id"))
    action = to_json(struct(action_metadata.alias("index")))
    logs_df.select(concat_ws("\n", action, encode_json(schema))).write.text(path)


def read_bulk(
    spark: SparkSession, path: str, schema: Schema = EXTENDED_LOG_SCHEMA
) -> DataFrame:
    """Read a bulk export as one row per document, with its fields. Timestamps remain strings.

    The action prefix is used as the record delimiter instead of a newline. That keeps each line
    pair together without a shuffle, and large files remain splittable.
    """
    doc_ddl = ", ".join(
        f"`{field.name}` {'int' if field.kind is FieldKind.INTEGER else 'string'}"
        for field in schema
    )
    return (
        spark.read.text(path, lineSep=_ACTION_PREFIX)
        .filter("value != ''")
        .selectExpr(
            f"'{_ACTION_PREFIX}' || substring_index(value, '\\n', 1) AS action_line",
            "split_part(value, '\\n', 2) AS doc_line",
        )
        .selectExpr(
            "from_json(action_line, 'index struct<_index: string, _id: string>').index AS action",
            "doc_line",
            f"explode_outer(array(from_json(doc_line, '{doc_ddl}'))) AS doc",
        )
        .selectExpr(
            "action._id AS doc_id",
            "action._index AS index_name",
            "doc_line",
            "size(json_object_keys(doc_line)) AS field_count",
            *[f"doc.`{field.name}` AS {field.column}" for field in schema],
        )
    )
