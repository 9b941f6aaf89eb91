"""Parse a WARC record (ISO 28500) at a given offset, either uncompressed or as a gzip member."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/1."
_HEADER = re.compile(rb"WARC/1\.\d\r\n((?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)+)\r\n")
_FIELD = re.compile(r"^([\w-]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_INITIAL_READ_BYTES = 2**11

# read(offset, size) returns size bytes starting at offset, or fewer at EOF.
type Reader = Callable[[int, int], bytes]


@dataclass(frozen=True)
class Frame:
    """A record's header fields, keyed by lowercase name, and the byte range of its content."""

    fields: dict[str, str]
    content_start: int
    content_end: int


def find_magic_offsets(read: Reader, start: int, end: int) -> list[int]:
    """Return the sorted candidate record offsets in ``[start, end)``, found by magic bytes."""
    data = read(start, end - start + len(_PLAIN_MAGIC))
    offsets = [
        start + match.start()
        for magic in (_PLAIN_MAGIC, _GZIP_MAGIC)
        for match in re.finditer(re.escape(magic), data)
    ]
    return sorted(offset for offset in offsets if offset < end)


def next_record_offset(read: Reader, offset: int) -> int | None:
    """Return the next record's offset, or None if no complete record starts at ``offset``."""
    if read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        frame = _parse_frame(read, offset)
        return frame.content_end + len(RECORD_END) if frame else None
    prefix = b""
    for data, end in _inflate(read, offset):
        prefix = (prefix + data)[: len(_PLAIN_MAGIC)]
        if end or not _PLAIN_MAGIC.startswith(prefix):
            return end if prefix == _PLAIN_MAGIC else None
    return None


def read_record(read: Reader, offset: int) -> tuple[dict[str, str], bytes, int] | None:
    """Return the fields, content and end offset of the record at ``offset``, or None if absent.

    A gzip member that is not exactly one record is returned unparsed, with no fields.
    """
    if read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        if not (frame := _parse_frame(read, offset)):
            return None
        content = read(frame.content_start, frame.content_end - frame.content_start)
        return frame.fields, content, frame.content_end + len(RECORD_END)
    chunks = list(_inflate(read, offset))
    member = b"".join(data for data, _ in chunks)
    if not member.startswith(_PLAIN_MAGIC) or not (end := chunks[-1][1]):
        return None
    frame = _parse_frame(lambda start, size: member[start : start + size], 0)
    if not frame or frame.content_end + len(RECORD_END) != len(member):
        return {}, member, end
    return frame.fields, member[frame.content_start : frame.content_end], end


def _parse_frame(read: Reader, offset: int) -> Frame | None:
    size = _INITIAL_READ_BYTES
    while RECORD_END not in (data := read(offset, size)) and _is_truncated_header(
        data, size
    ):
        size *= 4
    if not (header := _HEADER.match(data)):
        return None
    lines = _FIELD.findall(header[1].decode(errors="replace"))
    fields = {
        name.lower(): _LINE_FOLD.sub(" ", value).strip(" \t\r") for name, value in lines
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    start = offset + header.end()
    end = start + int(fields["content-length"])
    return (
        Frame(fields, start, end) if read(end, len(RECORD_END)) == RECORD_END else None
    )


def _is_truncated_header(data: bytes, size: int) -> bool:
    """Return whether ``data`` was truncated at ``size`` bytes and has only header lines so far."""
    complete_lines = data.rpartition(b"\r\n")[0]
    return len(data) == size and bool(
        _HEADER.match(complete_lines + b"\r\nx:" + RECORD_END)
    )


def _inflate(read: Reader, offset: int) -> Iterator[tuple[bytes, int | None]]:
    """Yield the decompressed chunks of a gzip member, stopping early on corrupt data.

    Only the final chunk of a complete member is paired with an end offset; the rest have None.
    """
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof and (compressed := read(offset, 2**14)):
        offset += len(compressed)
        try:
            data = decompressor.decompress(compressed)
        except zlib.error:
            return
        yield data, offset - len(decompressor.unused_data) if decompressor.eof else None
