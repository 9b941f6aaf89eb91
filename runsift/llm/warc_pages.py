"""Write web pages to WARC archives with payload deduplication, and list the archived pages."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha1,
    when,
)

from runsift.llm.batches import Columns, map_partitions
from runsift.llm.corpus import deduplicate_by_id
from runsift.llm.file_blocks import create_file
from runsift.llm.id_sets import IdSet
from runsift.llm.warc_format import RECORD_END
from runsift.llm.warc_reader import DAMAGED
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint, checkpoint_and_measure
from runsift.sources.filesystem import FileSystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:runsift:page:"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    capture_time: datetime | None = None,
    gzip_level: int | None = 3,
) -> None:
    """Write a record per page (``page_id``, ``url``, ``html``) into a new folder of WARC 1.1 files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response and the others as revisits that refer to it. Each record is
    a separate gzip member, or uncompressed if ``gzip_level`` is None. A file gets its final,
    partition-based name only once it is complete, so executor failures leave no partial or
    duplicate files. Raises ``FileExistsError`` if ``folder`` exists.

    Null HTML is written as an empty payload, and a null URL falls back to the record's URN. Pages
    with a null id are dropped, and for duplicate ids the HTML that sorts last is kept. Other
    columns are ignored.
    """
    fs = FileSystem(pages.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    hashed_pages = deduplicate_by_id(typed_pages, "page_id", "payload").selectExpr(
        "*", "sha1(payload) AS digest", "length(payload) AS payload_bytes"
    )
    revisits = _find_revisits(
        hashed_pages.filter(col("payload_bytes") >= min_revisit_bytes)
    )
    responses = IdSet.of(revisits, "page_id").dropped_from(hashed_pages)
    records = responses.unionByName(revisits, allowMissingColumns=True).select(
        _format_record(capture_time or datetime.now(UTC)).cast("binary").alias("record")
    )
    write_partition = partial(
        _write_partition, folder=fs.uri(folder), gzip_level=gzip_level
    )
    map_partitions(records, write_partition, "path string").count()
    fs.publish_text(f"{folder}/_SUCCESS", "", folder)


def archived_pages(records: DataFrame) -> DataFrame:
    """Return page metadata from the :func:`read_warc` records of a :func:`write_warc` archive.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``,
    ``refers_to`` and ``url``. Size and digest are recomputed from the payload; a revisit uses the
    payload of the response it refers to. Raises ``ValueError`` if a record is damaged or does not
    match its declared digest.
    """
    metadata, error_metrics = checkpoint_and_measure(
        records.select(
            _parse_page_id("record_id").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            _parse_page_id("refers_to").alias("refers_to"),
            "url",
            "declared_digest",
        ),
        count=f"count_if(record_type = '{DAMAGED}' OR record_type = 'response' "
        "AND declared_digest != concat('sha1:', payload_digest))",
    )
    if error_metrics["count"]:
        raise ValueError(f"the archive has {error_metrics['count']} damaged records")
    metadata = metadata.drop("declared_digest")
    responses = metadata.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = metadata.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        revisits.join(payloads.hint("merge"), "refers_to", "left")
    )


def _find_revisits(hashed_pages: DataFrame) -> DataFrame:
    """Return the pages that duplicate an ``original`` page's payload, minus the payload column."""
    metadata = checkpoint(hashed_pages.drop("payload"))
    originals = (
        metadata.groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return (
        LookupTable.of(originals).join(metadata, "digest").filter("page_id != original")
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, gzip_level: int | None
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    path, encode = f"{folder}/part-{TaskContext.get().partitionId():06}.warc", bytes
    if gzip_level is not None:
        path, encode = f"{path}.gz", partial(
            gzip.compress, compresslevel=gzip_level, mtime=0
        )
    with create_file(path) as file:
        for batch in chain([first_batch], batches):
            file.write(
                b"".join(
                    encode(data + RECORD_END) for data in batch["record"].to_pylist()
                )
            )
    yield {"path": [path]}


def _parse_page_id(id_column: str) -> Column:
    return regexp_extract(id_column, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("bigint")


def _format_record(capture_time: datetime) -> Column:
    """Format a WARC record without its trailing line breaks. Null header fields are omitted."""

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
        return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))

    def format_urn(id_column: str) -> Column:
        return concat(lit(_PAGE_URN), id_column)

    is_revisit = col("original").isNotNull()
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("payload_bytes"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    escaped_url = expr(r"replace(replace(url, '\r', '%0D'), '\n', '%0A')")
    warc_header = format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": concat(lit("<"), format_urn("page_id"), lit(">")),
            "WARC-Date": lit(f"{capture_time.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": coalesce(escaped_url, format_urn("page_id")),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": concat(lit("<"), format_urn("original"), lit(">")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return concat(warc_header, http_header, body)
