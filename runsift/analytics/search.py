"""Log searches: latest records, boolean queries and IP list filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from runsift.functions.predicates import bool_must, must_not_filter, terms_filter
from runsift.operators.lookup import LookupTable
from runsift.operators.ordering import with_global_row_number
from runsift.operators.topk import DEFAULT_SIZE, validate_size, descending, top_rows
from runsift.schema import CATEGORY_COLUMNS, LOCAL_ADDRESSES, LOG_SCHEMA, Schema
from runsift.sources.messages import MESSAGE_ID_COLUMNS


def bool_search(
    logs: DataFrame, must: Sequence[Column] = (), must_not: Sequence[Column] = ()
) -> DataFrame:
    """Return logs that match all ``must`` conditions and no ``must_not`` conditions."""
    return logs.filter(bool_must(*must, must_not_filter(*must_not)))


def newest(
    logs: DataFrame,
    time_column: str,
    size: int | str = DEFAULT_SIZE,
    ties: Sequence[str] = ("log_id",),
) -> DataFrame:
    """Return the latest ``size`` logs by ``time_column``, with their ``hit_rank``.

    The first scan reads only that column to find the cutoff timestamp. Predicate pushdown then
    lets the second scan skip nearly all row groups instead of reading every column in full.
    """
    size = validate_size(size)
    timestamps = logs.selectExpr(f"unix_micros({time_column}) AS time").orderBy(
        desc("time")
    )
    hit_count, cutoff_micros = (
        timestamps.limit(size).selectExpr("count(time)", "min(time)").collect()[0]
    )
    if size and hit_count == size:
        logs = logs.filter(f"{time_column} >= timestamp_micros({cutoff_micros})")
    hits = top_rows(logs, descending(time_column, ties), size, "hit_rank")
    return hits.selectExpr("hit_rank", *logs.columns)


def latest_logs(logs: DataFrame, size: int | str = DEFAULT_SIZE) -> DataFrame:
    """Return the latest logs by producer timestamp (``_datetime``)."""
    return newest(logs, "_datetime", size)


def latest_logs_excluding_ips(
    logs: DataFrame,
    ips: Sequence[str],
    size: int | str = DEFAULT_SIZE,
    schema: Schema = LOG_SCHEMA,
) -> DataFrame:
    """Return the most recently shipped logs not from ``ips``, with the exact ``total_hits``.

    The exclusion applies only if ``schema`` maps ``client_ip``.
    """
    matching_logs = bool_search(logs, must_not=[terms_filter("client_ip", ips, schema)])
    total_hits = matching_logs.selectExpr("count(*)").scalar()
    hits = newest(matching_logs, "at_timestamp", size).withColumn(
        "total_hits", total_hits
    )
    return hits.selectExpr("hit_rank", "total_hits", *logs.columns)


def latest_documents(logs: DataFrame, schema: Schema = LOG_SCHEMA) -> DataFrame:
    """Run both saved searches on an ingested table, returning each full document as ``log_doc``.

    ``sort_field`` identifies the search: the latest logs overall, or the most recently shipped
    logs from non-local clients. Ties are broken in favour of the earlier message.
    """
    non_local_logs = bool_search(
        logs, must_not=[terms_filter("client_ip", LOCAL_ADDRESSES, schema)]
    )

    def get_latest_hits(matching_logs: DataFrame, sort_field: str) -> DataFrame:
        return newest(
            matching_logs, schema.get(sort_field).column, ties=MESSAGE_ID_COLUMNS
        ).select(
            lit(sort_field).alias("sort_field"),
            "hit_rank",
            matching_logs.selectExpr("count(*)").scalar().alias("total_hits"),
            *MESSAGE_ID_COLUMNS,
            "stored_time",
            *CATEGORY_COLUMNS,
            "client_ip",
            col("_source").alias("log_doc"),
        )

    return get_latest_hits(logs, "_datetime").union(
        get_latest_hits(non_local_logs, "@timestamp")
    )


def logs_in_ip_lists(logs: DataFrame, ip_lists: DataFrame) -> DataFrame:
    """Return one row per log and named IP list that contains its ``client_ip``."""
    return _build_ip_lookup(ip_lists, "list_name", "client_ip").join(logs, "client_ip")


def logs_outside_ip_lists(logs: DataFrame, ip_lists: DataFrame) -> DataFrame:
    """Return logs whose ``client_ip`` is null or not in any named IP list."""
    return _build_ip_lookup(ip_lists, "client_ip").join(logs, "client_ip", "anti")


def export_sorted_logs(
    logs: DataFrame, path: str, page_size: int = DEFAULT_SIZE
) -> DataFrame:
    """Write all logs, most recently shipped first, with ``hit_rank`` and ``page_no``.

    Each file holds a sorted, contiguous range of ranks, so a filter on ``page_no`` reads
    a single row group. Returns a DataFrame backed by the exported files.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be positive: {page_size}")
    paginated_logs = with_global_row_number(
        logs, descending("at_timestamp"), "hit_rank"
    ).selectExpr("*", f"(hit_rank - 1) DIV {page_size} + 1 AS page_no")
    paginated_logs.write.parquet(path)
    return logs.sparkSession.read.schema(paginated_logs.schema).parquet(path)


def _build_ip_lookup(ip_lists: DataFrame, *columns: str) -> LookupTable:
    return LookupTable.of(
        ip_lists.dropna(subset=["list_name", "client_ip"]).select(*columns).distinct()
    )
