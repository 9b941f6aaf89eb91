"""Tests for decoding and encoding JSON documents. The corrupted documents are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from runsift.functions.documents import (
    decode_documents,
    decode_json,
    encode_json,
    extract_json_member,
)
from runsift.plans.messages.queries import message_decode, message_fields_as_written
from runsift.plans.tables.queries import bulk_export, log_documents
from runsift.schema import LOG_SCHEMA
from tests import brute_force
from tests.awkward_data import DOCUMENTS
from tests.support import (
    create_df,
    message,
    collect_dicts,
    collect_sorted_tuples,
    parse_utc,
)

NUMBER_LITERALS = [
    "0",
    "-0",
    "-0.0",
    "1.50",
    "1e3",
    "1E+2",
    "12e-1",
    "0.0001e4",
    "0e999999",
    "1e999",
    "1e-999",
    "0.99999999999999999999",
    "2147483647.99999999999999999",
    "2147483648",
    "-2147483648.9",
    "-2147483649",
    "1" + "0" * 50,
    "01",
    "+1",
    "1.",
    ".5",
    "1e",
    "-",
    "0x10",
    "Infinity",
    "1 ",
]
TIMESTAMPS = [
    "2020-02-29 23:59:59",
    "2021-02-29 00:00:00",
    "2021-03-30 24:00:00",
    "2021-03-30 00:00:60",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59",
    "2021-03-30T00:20:00",
    "2021-3-30 00:20:00",
    "2021-03-30 00:20:00\\n",
    "",
    "2021-03-30",
]
OTHER_LITERALS = [
    "true",
    "null",
    "[]",
    "{}",
    '"[1]"',
    '"{}"',
    '"\\u0031"',
    '"\\"1"',
    '"a\tb"',
    "'a'",
]


def assert_decodes_like_brute_force(spark, documents):
    payloads = [message(0, document)["msg_value"] for document in documents]
    decoded = decode_documents(
        create_df(spark, "n int, raw binary", enumerate(payloads)), "raw"
    )
    for row in collect_dicts(
        decoded.select("n", "verdict", "bad_fields", *LOG_SCHEMA.columns)
    ):
        payload = payloads[row.pop("n")]
        assert row == brute_force.decode(payload), payload


def test_decode_matches_reference_for_all_field_and_literal_combinations(spark):
    timestamps = [
        f'"{time}{fraction}"'
        for time in TIMESTAMPS
        for fraction in ("", ".1", ".123", ".1234")
    ]
    literals = [
        *NUMBER_LITERALS,
        *[f'"{number}"' for number in NUMBER_LITERALS],
        *timestamps,
        *OTHER_LITERALS,
    ]
    documents = [
        f'{{"{field.name}": {literal}}}' for field in LOG_SCHEMA for literal in literals
    ]
    assert_decodes_like_brute_force(spark, documents)


def test_decode_matches_reference_for_corrupted_documents(spark):
    valid_doc = (
        b'{"run_title":"a \\"1\\" \xc3\xa9","run_\\u0066ile":1.50,'
        b'"x":[{"run_sec":[]}],"run_sec":2e1}'
    )
    insertions = [b"", b'"', b"}", b"]", b",", b"\\", b" ", b"1"]
    rng = random.Random(3)
    corrupted_docs = [
        valid_doc[:offset] + rng.choice(insertions) + valid_doc[offset + skip :]
        for offset in range(len(valid_doc) + 1)
        for skip in (0, 1, 2, 200)
    ]
    large_doc = json.dumps(
        {"note": '"1" ' * 50_000, "list": list(range(20_000)), "run_title": 1.5}
    )
    assert_decodes_like_brute_force(
        spark, [valid_doc, large_doc, *DOCUMENTS, *corrupted_docs]
    )


def test_validates_documents_exceeding_parser_limits(spark):
    nested = "[" * 1300 + "%s" + "]" * 1300
    digits = "7" * 1100
    long_key = "k" * 60_000
    expected_verdicts = {
        f'"x": {nested % "1"}, "y": {nested % '{"a": "]"}'}': "accepted",
        f'"x": [{digits}, -{digits}.5e3], "run_title": {digits}': "accepted",
        f'"{long_key}": 1, "{long_key}s" : 2': "accepted",
        f'"run_file": {nested % ""}': "ill_typed",
        f'"x": {nested % "1,"}': "malformed",
        f'"x": {nested % '{"a": 1, "a": 2}'}': "malformed",
        f'"x": {nested % "["}': "malformed",
        f'"x": 0{digits}': "malformed",
        f"{digits}: 1": "malformed",
        f'"{long_key}s": 1, "{long_key}\\u0073": 2': "malformed",
    }
    documents = [f'{{{member}, "run_sec": 5}}' for member in expected_verdicts]
    decoded = decode_documents(
        create_df(spark, "n int, doc string", enumerate(documents)), "doc"
    )
    rows = collect_sorted_tuples(decoded, "n", "verdict", "run_sec", "run_title")
    assert [row[1] for row in rows] == list(expected_verdicts.values())
    assert [row[2:] for row in rows[:3]] == [(5, None), (5, digits), (5, None)]


JSON_SCALARS = st.none() | st.booleans() | st.integers() | st.floats() | st.text()
values = st.recursive(
    JSON_SCALARS, lambda children: st.lists(children, max_size=2), max_leaves=3
)
names = st.sampled_from([field.name for field in LOG_SCHEMA]) | st.text(max_size=3)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(names, values, max_size=2), min_size=40, max_size=60))
def test_decode_matches_reference_for_arbitrary_documents(spark, documents):
    assert_decodes_like_brute_force(spark, documents)


def test_encode_and_decode_round_trip(spark):
    seconds_ts = parse_utc("1969-12-31 23:59:59")
    millis_ts = parse_utc("2021-03-30 00:20:00.010")
    logs = create_df(
        spark,
        LOG_SCHEMA.ddl,
        [
            (
                'q"\\\n\U0001f600',
                "",
                seconds_ts,
                seconds_ts,
                millis_ts,
                -(2**31),
                "[1]",
                "1.50",
            ),
            (None,) * 8,
        ],
    )
    encoded = logs.select(encode_json().alias("doc"))
    assert ("{}",) in collect_sorted_tuples(encoded)
    assert collect_sorted_tuples(
        decode_documents(encoded, "doc"), *LOG_SCHEMA.columns
    ) == collect_sorted_tuples(logs)


def test_decoded_fields_preserve_raw_text(spark):
    text = '{"run_sec":2.50e1,"run_file":-0,"query":{"terms":{"run_title":[1.50,"2.0",1e999]}}}'
    decoded = decode_json(create_df(spark, "doc string", [(text,)]), "doc")
    query = extract_json_member("doc", "query")
    raw_fields = decoded.select("_fields.run_sec", "_fields.run_file", query)
    assert collect_sorted_tuples(raw_fields) == [
        ("2.50e1", "-0", '{"terms":{"run_title":[1.50,"2.0",1e999]}}')
    ]


def test_typed_and_untyped_decoding_flag_the_same_malformed_messages(
    spark, awkward_dir
):
    key_columns = ("topic", "msg_partition", "msg_offset")
    typed = message_decode(spark, awkward_dir).withColumn(
        "flag", expr("verdict = 'malformed'")
    )
    untyped = message_fields_as_written(spark, awkward_dir)
    assert collect_sorted_tuples(
        untyped, *key_columns, "is_malformed"
    ) == collect_sorted_tuples(typed, *key_columns, "flag")


def test_exported_documents_match_source_logs(spark, awkward_dir):
    encoded = collect_sorted_tuples(log_documents(spark, awkward_dir))
    documents = {str(log_id): json.loads(document) for log_id, document in encoded}
    exported_rows = collect_dicts(bulk_export(spark, awkward_dir))
    assert len(exported_rows) == len(documents)
    for row in exported_rows:
        log_fields = {
            field.name: row[field.column]
            for field in LOG_SCHEMA
            if row[field.column] is not None
        }
        client_fields = (
            {} if row["client_ip"] is None else {"client_ip": row["client_ip"]}
        )
        assert documents[row["doc_id"]] == log_fields
        assert json.loads(row["doc_line"]) == log_fields | client_fields
