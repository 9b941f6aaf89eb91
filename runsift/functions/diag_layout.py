"""Format and parse diagnostic log entries: ``[ TIME LEVELCONTEXT] (CLASS:LINE) : MESSAGE``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    lit,
    regexp_extract,
    substring,
    substring_index,
)

from runsift.functions.convert import format_time, parse_datetime_sec
from runsift.schema import FieldKind

# Log levels, from the least to the most severe.
LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")

_PADDED_LEVEL = "|".join(level.ljust(5) for level in LEVELS)
_HEADER_PATTERN = (
    rf"(?s)\A\[ .{{19}} (?:{_PADDED_LEVEL}).*?\] \([^:()]++:(?:\d{{1,9}}|\?)\) : "
)

# Time and level have fixed widths, so everything up to the context has a fixed position.
_TIME_POS = len("[ ") + 1
_LEVEL_POS = len("[ yyyy-MM-dd HH:mm:ss ") + 1
_CONTEXT_POS = len("[ yyyy-MM-dd HH:mm:ss LEVEL") + 1


def level_at_least(min_level: str) -> Column:
    """Build a predicate that ``log_level`` is a known level at or above ``min_level``."""
    if min_level not in LEVELS:
        raise ValueError(
            f"unknown level {min_level!r}; expected one of {', '.join(LEVELS)}"
        )
    return col("log_level").isin(*LEVELS[LEVELS.index(min_level) :])


def filter_by_level(entries: DataFrame, min_level: str = "DEBUG") -> DataFrame:
    """Keep the entries at or above ``min_level``."""
    return entries.filter(level_at_least(min_level))


def format_app_log() -> Column:
    """Format a diagnostic event as a log line.

    The class name is shortened to its last two segments. A missing class or line becomes ``?``.
    """
    return concat(
        lit("[ "),
        format_time("logged_at", FieldKind.SECONDS),
        F.expr("""concat(
                ' ', rpad(log_level, greatest(length(log_level), 5)), coalesce(diag_context, ''),
                '] (', coalesce(substring_index(class_name, '.', -2), '?'),
                ':', coalesce(string(source_line), '?'),
                ') : ', coalesce(message, ''))"""),
    )


def parse_app_log(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into log entry fields.

    Adds ``is_entry``, ``logged_at``, ``log_level``, ``diag_context``, ``class_name``,
    ``source_line`` and ``message``. The parsed fields are null for lines that do not match the
    layout. The regex runs once per line; fields are extracted from the match by position.
    """
    context_length = (
        f"length(_header) - length(_location) - length('] (') - {_CONTEXT_POS - 1}"
    )
    field_exprs = {
        "log_level": f"rtrim(substr(_header, {_LEVEL_POS}, 5))",
        "diag_context": f"nullif(substr(_header, {_CONTEXT_POS}, {context_length}), '')",
        "class_name": "nullif(substring_index(_location, ':', 1), '?')",
        "source_line": "try_cast(split_part(substring_index(_location, ')', 1), ':', 2) AS int)",
        "message": "substr(line_text, length(_header) + 1)",
    }
    # Wrap the regex in a generator so the optimizer cannot inline it into downstream filters.
    header = explode_outer(array(regexp_extract("line_text", _HEADER_PATTERN, 0)))
    return (
        lines.select("*", header.alias("_header"))
        .withColumns(
            {
                "_time": parse_datetime_sec(substring("_header", _TIME_POS, 19)),
                "_location": substring_index("_header", "(", -1),
            }
        )
        .selectExpr(
            *lines.columns,
            "_time IS NOT NULL AS is_entry",
            "_time AS logged_at",
            *[
                f"if(_time IS NULL, NULL, {expr}) AS {name}"
                for name, expr in field_exprs.items()
            ],
        )
    )


def extract_host(log_file: Column | str) -> Column:
    """Extract the host from a path of the form ``HOST/FOLDER/FILE``."""
    return substring_index(log_file, "/", 1)
