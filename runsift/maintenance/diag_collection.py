"""Incrementally ingest daily rotating text logs into a table of numbered lines.

The active file grows until it is rotated to ``NAME.yyyy-MM-dd`` and a new file takes its name.
Lines are therefore keyed by file id, and a small companion table tracks each id's current name and
read position. A file is identified across renames by a digest of the lines read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit, regexp_replace

from runsift.functions.times import utc_day
from runsift.maintenance.corrections import delete_by_query
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint
from runsift.sources.diag_files import list_diag_files, read_diag_files
from runsift.sources.table import BatchId, Table

ROTATION_SUFFIX = r"\.\d{4}-\d\d-\d\d\z"

_LINES_SCHEMA = (
    "file_id string, line_no bigint, line_text string, pass_no int, collected_date date"
)
_FILES_SCHEMA = (
    "file_id string, log_file string, size bigint, modified timestamp, line_count bigint, "
    "digest bigint, pass_no int"
)
_LINE_HASH = "xxhash64(line_no, line_text)"
_LINES_VERSION_KEY = "version of the lines"


def collect_diag_files(spark: SparkSession, folder: str, table_path: str) -> None:
    """Ingest new lines from the files under ``folder``. Unchanged files are not opened.

    A final line with no trailing newline may be incomplete, so it is deferred to a later pass.
    """
    lines_table = Table.ensure(spark, table_path, _LINES_SCHEMA, "collected_date")
    files_table = lines_table.companion("files", _FILES_SCHEMA)
    known = files_table.scan()
    changed = checkpoint(
        list_diag_files(spark, folder).join(
            known, ["log_file", "size", "modified"], "anti"
        )
    )
    # Safe to collect: one name per changed file, which Spark's reader needs on the driver anyway.
    file_names = [name for (name,) in changed.select("log_file").collect()]
    if not file_names:
        return
    (pass_no,) = known.selectExpr("coalesce(max(pass_no), 0) + 1").first()
    if lines_table.version().number != files_table.version().batches.get(
        _LINES_VERSION_KEY, 0
    ):
        # Roll back any lines from a pass that failed before updating the files table.
        delete_by_query(lines_table, col("pass_no") >= pass_no)

    lines = _drop_incomplete_lines(
        checkpoint(read_diag_files(spark, folder, file_names)), changed
    )
    file_stats = lines.groupBy("log_file").agg(
        expr("max(line_no) AS line_count"), expr(f"bit_xor({_LINE_HASH}) AS digest")
    )
    progress = LookupTable.of(
        changed.join(file_stats, "log_file")
        .join(_match_continued_files(known, changed, lines), "log_file", "left")
        .withColumn(
            "file_id", expr(f"coalesce(file_id, concat('{pass_no} ', log_file))")
        )
        .withColumn("pass_no", lit(pass_no))
    )
    new_lines = progress.join(lines, "log_file").filter(
        "line_no > coalesce(lines_stored, 0)"
    )
    lines_table.append(
        new_lines.withColumn("collected_date", utc_day(current_timestamp()))
    )
    updated_files = progress.table.drop("lines_stored")
    files_table.rewrite(
        lambda stored: stored.join(updated_files, "file_id", "anti").unionByName(
            updated_files
        ),
        batch=BatchId(_LINES_VERSION_KEY, lines_table.version().number),
    )


def read_collected_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the stored lines with their current file names and the pass that ingested them."""
    lines_table = Table(spark, table_path)
    files = (
        lines_table.companion("files", _FILES_SCHEMA)
        .scan()
        .select("file_id", "log_file", "line_count")
    )
    return (
        LookupTable.of(files)
        .join(lines_table.scan(), "file_id")
        .filter("line_no <= line_count")
        .select("log_file", "line_no", "line_text", "pass_no")
    )


def _drop_incomplete_lines(lines: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Drop the last line of each file whose listed size is too small to include its newline."""
    cutoffs = (
        lines.groupBy("log_file")
        .agg(
            expr("max(line_no) AS last"),
            expr("sum(octet_length(line_text) + 1) AS bytes"),
        )
        .join(file_listing, "log_file")
        .selectExpr("log_file", "last - int(bytes > size) AS last")
    )
    return (
        LookupTable.of(cutoffs)
        .join(lines, "log_file")
        .filter("line_no <= last")
        .drop("last")
    )


def _match_continued_files(
    known: DataFrame, changed: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the files that start with all ``lines_stored`` of a known file, with its ``file_id``.

    A known file may continue under its own name or a newly rotated one. If several files match,
    the earliest rotated one is used.
    """
    same_name = changed.selectExpr("log_file", "log_file AS former")
    rotated = changed.join(known, "log_file", "anti").select(
        "log_file", regexp_replace("log_file", ROTATION_SUFFIX, "")
    )
    previous_state = known.selectExpr(
        "log_file AS former",
        "file_id",
        "line_count AS lines_stored",
        "digest",
        "pass_no",
    )
    candidates = LookupTable.of(
        same_name.union(rotated).distinct().join(previous_state, "former")
    )
    return (
        candidates.join(lines, "log_file")
        .filter("line_no <= lines_stored")
        .groupBy(candidates.table.columns)
        .agg(expr(f"bit_xor({_LINE_HASH}) AS found"))
        .filter("found = digest")
        .groupBy("file_id", "lines_stored", "pass_no")
        .agg(expr("min(struct(log_file = former, log_file)).log_file AS log_file"))
        .groupBy("log_file")
        .agg(expr("max(struct(pass_no, file_id, lines_stored)) AS latest"))
        .select("log_file", "latest.file_id", "latest.lines_stored")
    )
