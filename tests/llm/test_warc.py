"""The records and pages in these tests, including the corrupt ones, are synthetic."""

import gzip
import hashlib
from functools import partial

import pytest

from runsift.llm.file_blocks import create_file, list_files
from runsift.llm.warc_pages import archived_pages, write_warc
from runsift.llm.warc_reader import DAMAGED, read_warc
from tests.llm.support import create_df, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_id, payload, extra_headers=b""):
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: %s\r\n"
        % record_id.encode()
    )
    return (
        header
        + extra_headers
        + b"content-length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)
    )


DECOY_RECORDS = record("decoy", b"x" * 40) * 30
PAYLOADS = {
    "empty": b"",
    "archive": DECOY_RECORDS,
    # The last decoy ends at the same offset as its enclosing record, so it points to the next real one.
    "merging": b"intro" + DECOY_RECORDS[:-4],
    "magic": b"WARC/1.0\r\n" * 50
    + b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n\x1f\x8b\x08",
    "packed": gzip.compress(record("decoy", b"y")) * 9,
    "last": b"z" * 3000,
}


@pytest.mark.parametrize("pack", [bytes, partial(gzip.compress, compresslevel=0)])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, pack):
    long_header = b"WARC-Target-URI: " + b"u" * 2500 + b"\r\n folded\r\n"
    records = [
        record(name, data, long_header * (name == "last"))
        for name, data in PAYLOADS.items()
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(map(pack, records)))
    rows = read_warc(list_files(spark, str(tmp_path)), block_bytes=1100).collect()
    rows.sort(key=lambda row: row.offset)
    assert [(row.record_id, row.payload) for row in rows] == list(PAYLOADS.items())
    assert rows[-1].url == "u" * 2500 + " folded"


def test_reports_truncated_record_as_damaged(spark, tmp_path):
    complete = record("whole", b"text")
    truncated = record("cut", DECOY_RECORDS)[:-900]
    (tmp_path / "cut.warc").write_bytes(complete + truncated)
    records = read_warc(list_files(spark, str(tmp_path)), block_bytes=1000)
    assert sorted(
        (row.offset, row.length, row.record_type) for row in records.collect()
    ) == [
        (0, len(complete), "resource"),
        (len(complete), len(truncated), DAMAGED),
    ]
    with pytest.raises(ValueError, match="1 damaged"):
        archived_pages(records)


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_pages_round_trip_with_large_duplicates_as_revisits(
    spark, tmp_path, gzip_level
):
    html = {
        1: "é" * 500,
        7: "é" * 500,
        -3: "é" * 500,
        4: "x" * 999,
        5: "x" * 999,
        6: None,
        8: "",
    }
    html |= {9: "\r\n\r\n" + DECOY_RECORDS.decode() * 100}
    rows = [
        (n, None if n == 4 else "http://a.example\r\nX: y", page)
        for n, page in html.items()
    ]
    pages = with_conflicting_columns(
        create_df(spark, [*rows, rows[0], (None, "u", "lost")], PAGES_SCHEMA)
    )
    write_warc(pages, f"{tmp_path}/warc", gzip_level=gzip_level)
    actual = archived_pages(
        read_warc(list_files(spark, f"{tmp_path}/warc"), 100_000)
    ).collect()
    expected = [
        (n, len(data), hashlib.sha1(data).hexdigest())
        + (("revisit", 7) if n in (1, -3) else ("response", None))
        for n, data in ((n, (page or "").encode()) for n, page in html.items())
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)


def test_writes_standard_gzip_and_refuses_to_overwrite(spark, tmp_path):
    pages = create_df(spark, [(1, "http://a.example", "<p>text")], PAGES_SCHEMA)
    write_warc(pages, f"{tmp_path}/warc")
    with pytest.raises(FileExistsError):
        write_warc(pages, f"{tmp_path}/warc")
    (archive_path,) = tmp_path.glob("warc/*.warc.gz")
    content = gzip.decompress(archive_path.read_bytes())
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
        b"\r\n\r\n<p>text\r\n\r\n"
    )


def test_interrupted_write_leaves_no_visible_file(spark, tmp_path):
    with pytest.raises(ConnectionError), create_file(
        (tmp_path / "a.warc").as_uri()
    ) as file:
        file.write(b"WARC/1.1")
        raise ConnectionError
    assert list_files(spark, str(tmp_path)).collect() == []


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/warc")
    assert (
        archived_pages(read_warc(list_files(spark, f"{tmp_path}/warc"))).collect() == []
    )
