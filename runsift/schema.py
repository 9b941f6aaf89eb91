"""Schemas that define the typed, searchable fields of a JSON document.

A schema is static and permissive: every field is optional, and unmapped keys are kept in the
raw document but cannot be searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import Enum


class FieldKind(Enum):
    """The field type, which determines how a JSON value is parsed into a column value."""

    KEYWORD = "keyword"
    INTEGER = "integer"
    SECONDS = "seconds"
    MILLIS = "millis"


SQL_TYPES = {
    FieldKind.KEYWORD: "string",
    FieldKind.INTEGER: "int",
    FieldKind.SECONDS: "timestamp",
    FieldKind.MILLIS: "timestamp",
}

# Timestamp formats used in documents, always in UTC.
TIME_FORMATS = {
    FieldKind.SECONDS: "yyyy-MM-dd HH:mm:ss",
    FieldKind.MILLIS: "yyyy-MM-dd HH:mm:ss.SSS",
}

# ISO 8601 variants that producers send: a T separator, varying fractional digits, a trailing Z.
ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?Z?"


@dataclass(frozen=True)
class Field:
    """A mapped field, named as it appears in documents and rules.

    An unparseable value in a ``lenient`` field becomes null instead of rejecting the document. A
    timestamp field with a ``time_pattern`` accepts matching ISO 8601 strings instead of its format.
    """

    name: str
    kind: FieldKind
    lenient: bool = False
    time_pattern: str | None = None

    @property
    def column(self) -> str:
        """The table column name, e.g. ``at_timestamp`` for ``@timestamp``."""
        return self.name.replace("@", "at_")

    @property
    def is_time(self) -> bool:
        return self.kind in TIME_FORMATS


@dataclass(frozen=True)
class Schema:
    """The mapped fields of a document type."""

    fields: tuple[Field, ...]

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def get(self, name: str) -> Field | None:
        """Return the field with exactly this name, or None if it is unmapped."""
        return next((field for field in self if field.name == name), None)

    def extended(self, *fields: Field) -> Schema:
        return Schema(self.fields + fields)

    def accepting_times(self, pattern: str) -> Schema:
        """Return a copy whose timestamp fields accept values matching ``pattern``."""
        return Schema(
            tuple(replace(f, time_pattern=pattern) if f.is_time else f for f in self)
        )

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self]

    @property
    def keywords(self) -> list[str]:
        return [field.column for field in self if field.kind is FieldKind.KEYWORD]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.column} {SQL_TYPES[field.kind]}" for field in self)


# The fields of a log document.
LOG_SCHEMA = Schema(
    (
        Field("run_title", FieldKind.KEYWORD),
        Field("run_file", FieldKind.KEYWORD),
        Field("_datetime", FieldKind.SECONDS),
        Field("stored_time", FieldKind.SECONDS),
        Field("@timestamp", FieldKind.MILLIS),
        Field("run_sec", FieldKind.INTEGER),
        Field("large_category", FieldKind.KEYWORD),
        Field("medium_category", FieldKind.KEYWORD),
    )
)

CLIENT_IP_FIELD = Field("client_ip", FieldKind.KEYWORD)
EXTENDED_LOG_SCHEMA = LOG_SCHEMA.extended(CLIENT_IP_FIELD)


def to_storage_schema(schema: Schema) -> Schema:
    """Return the schema for stored logs, which includes the client IP even if not searchable."""
    if schema.get(CLIENT_IP_FIELD.name):
        return schema
    return schema.extended(replace(CLIENT_IP_FIELD, lenient=True))


# A rule document has the log fields, a priority, and a "query" validated by the rule parser.
PRIORITY_FIELD = Field("priority", FieldKind.INTEGER)
RULE_SCHEMA = LOG_SCHEMA.extended(PRIORITY_FIELD)

CATEGORY_COLUMNS = ("large_category", "medium_category")

# Client IPs of the site's own gateway and localhost.
LOCAL_ADDRESSES = ("192.168.0.1", "127.0.0.1")

# A duration longer than one week indicates a timer error.
MAX_RUN_SEC = 604_800
