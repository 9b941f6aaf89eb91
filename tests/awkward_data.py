"""Edge-case test data for the jobs. All rows, including the malformed messages and
log lines, are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from runsift.sources.datasets import dataset_path
from tests.support import create_arrow_table, message, rule, parse_utc

# U+FF5E sorts before U+1F600 by code point, but after it by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a\t",
    "a\r\n",
    "a\x00",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    'say "hi" \\',
    '{"index":{',
    "[1]",
    "007",
    "a\u2028b",
    "/x/" + "y" * 3000,
]
TIMES = [
    parse_utc(text)
    for text in (
        "2021-03-30 00:19:59.999999",
        "2021-03-30 00:20:00",
        "2021-03-30 00:29:59",
        "2021-03-30 00:29:59.000001",
        "2021-03-30 00:30:00",
        "2021-03-29 23:59:59.999999",
        "2021-03-30 00:00:00",
        "2021-03-12 12:00:00",
        "2021-04-07 00:00:00",
    )
]
EXTREME_TIMES = [
    parse_utc("1969-12-31 23:59:59.500"),
    parse_utc("1500-01-01 00:00:00"),
    parse_utc("9000-01-01 00:00:00"),
]
SECONDS = [None, -(2**31), -1, 0, 1, 5, 600, 601, 604_800, 604_801, 2**31 - 1]
ADDRESSES = [
    None,
    "",
    "127.0.0.1",
    "127.0.0.1 ",
    "192.168.0.1",
    "192.0.2.7",
    "2001:DB8::1",
]
LABELS = [None, "", "billing", "Billing", "returns"]

QUERIES = [
    {"match_all": {}},
    {"bool": {}},
    {"bool": {"must": [], "must_not": []}},
    {"bool": {"must": [{"match_all": {}}], "must_not": [{"match_all": {}}]}},
    {"terms": {"run_file": []}},
    {"terms": {"run_sec": [5, "5", 5.9, -(2**31)]}},
    {"terms": {"run_title": ["", "\U0001f600", 'say "hi" \\', True, 7]}},
    {"terms": {"stored_time": ["2021-03-30 00:29:59"]}},
    {"range": {"run_title": {"from": "a", "to": "\uff5e"}}},
    {"range": {"run_title": {"from": "a", "to": "a"}}},
    {"range": {"run_sec": {"from": 600, "to": 5}}},
    {"range": {"run_sec": {"to": -1}}},
    {"range": {"run_sec": {"from": None, "to": None}}},
    {"range": {"_datetime": {"from": "2500-01-01 00:00:00"}}},
    {"range": {"@timestamp": {"to": "1969-12-31 23:59:59.500"}}},
    {
        "bool": {
            "must_not": [
                {"terms": {"run_file": ["a"]}},
                {"range": {"run_sec": {"from": 1}}},
            ]
        }
    },
    {
        "bool": {
            "must": [
                {"terms": {"run_file": ["a", "A"]}},
                {"terms": {"run_file": ["A", ""]}},
            ]
        }
    },
    {"bool": dict.fromkeys(("must", "must_not"), [{"terms": {"run_file": ["a"]}}])},
    {
        "bool": {
            "must": [{"terms": {"run_file": ["a"]}}, {"terms": {"run_title": ["a"]}}]
        }
    },
    {
        "bool": {
            "must": [
                {"range": {"run_file": {}}},
                {"range": {"run_title": {"from": "B"}}},
            ]
        }
    },
    {"bool": {"must": [{"bool": {}}]}},
    {"bool": {"should": []}},
    {"bool": {"must": {"match_all": {}}}},
    {"bool": {"must": None}},
    {"bool": {"must": [None]}},
    {"bool": None},
    {"match_all": {"boost": 1}},
    {"range": {"run_sec": {"gt": None}}},
    {"range": {"run_sec": {"from": ""}}},
    {"terms": {"run_sec": [2**31]}},
    {"terms": {"run_file": [["a"]]}},
    '{"match_all":{}} {"match_all":{}}',
    '{"range":{"run_sec":{"from":1,"from":2}}}',
]

DOCUMENTS = [
    "{}",
    " {} ",
    "{}{}",
    '{},"x"]',
    "[]",
    "",
    None,
    b'{"note":"\xff"}',
    "\ufeff{}",
    '{"a":{"b":1,"b":2}}',
    '{"run_sec":NaN}',
    '{"run_sec":1,}',
    '{"":1,"a.b":null,"Run_Sec":[]}',
    {"run_file": "a", "run_sec": "", "client_ip": {"v": 4}},
    {"run_file": "a", "run_sec": "-5.9", "run_title": False, "client_ip": 7},
    {"run_file": "", "run_sec": 2**31 - 1, "@timestamp": "1969-12-31 23:59:59.500"},
    {"run_file": "[1]", "stored_time": "2020-02-29 00:00:00", "large_category": "sent"},
    {"run_file": ["a"], "run_sec": 2**31, "_datetime": "2021-02-29 00:00:00"},
    {"@timestamp": "2021-03-30 00:20:00.1"},
]


def write_edge_case_datasets(sample_dir: str, folder: str) -> None:
    """Add edge-case rows to each sample dataset and write it to ``folder`` in random row order."""
    rng = random.Random(7)
    edge_cases = {
        "run_logs": [
            {"log_id": i - 50, **log} for i, log in enumerate(_generate_logs(rng))
        ],
        "run_messages": _generate_messages(rng),
        "log_writes": _generate_writes(rng),
        "match_rules": _rules(rng),
        "rule_uploads": _generate_uploads(rng),
        "rule_changes": _generate_rule_changes(rng),
        "ip_lists": [
            (name, ip)
            for name in (None, "", "own", "own")
            for ip in rng.sample(ADDRESSES, 3)
        ],
        "rank_requests": _generate_requests(rng),
        "diag_events": _generate_diagnostic_events(rng),
        "diag_lines": _generate_log_lines(rng),
        "fleet_messages": _generate_messages(rng),
    }
    for name, rows in edge_cases.items():
        edge_case_table = create_arrow_table(name, rows)
        table = pa.concat_tables(
            [pq.read_table(dataset_path(sample_dir, name)), edge_case_table]
        )
        shuffled_indices = rng.sample(range(table.num_rows), table.num_rows)
        pq.write_table(table.take(shuffled_indices), dataset_path(folder, name))


def _generate_logs(rng: random.Random) -> Iterator[dict]:
    for _ in range(700):
        log = {
            "run_title": rng.choice(TEXTS),
            "run_file": rng.choice(TEXTS),
            "_datetime": rng.choice([None, *TIMES, *EXTREME_TIMES]),
            "at_timestamp": rng.choice([None, *TIMES, *EXTREME_TIMES]),
            "run_sec": rng.choice(SECONDS),
            "large_category": rng.choice([*LABELS, f"rare {rng.randrange(5)}"]),
            "medium_category": rng.choice([*LABELS, f"rare {rng.randrange(15)}"]),
            "client_ip": rng.choice(ADDRESSES),
        }
        for _ in range(rng.choice([1, 1, 1, 3])):
            yield {**log, "stored_time": rng.choice([None, *TIMES])}

    # Hot key: one scheduled program has a third of all rows. It misses runs and later slows down.
    timestamp = parse_utc("2021-03-16 00:00:00")
    for run_index in range(1500):
        timestamp += timedelta(
            seconds=rng.choice([600] * 20 + [540, 661, 900, 901, 1500, 1800, 1801])
        )
        time_fields = dict.fromkeys(
            ("_datetime", "stored_time", "at_timestamp"), timestamp
        )
        run_sec = 5 if run_index < 900 else 905
        yield {
            "run_file": "/hot",
            "client_ip": "192.0.2.9",
            "run_sec": run_sec,
            **time_fields,
        }

    # A long chain of renames with file names in random order.
    files = [f"/chain/{n}" for n in rng.sample(range(1000), 40)]
    for i, pair in enumerate(zip(files, files[1:])):
        yield from ({"run_file": file, "run_title": f"link {i}"} for file in pair)


def _generate_messages(rng: random.Random) -> Iterator[dict]:
    boundary_offsets = [
        boundary + delta
        for boundary in (0, 2**15, 2**18, 2**50)
        for delta in range(-12, 12)
    ]
    for topic, partition in (("runs", 0), ("Runs", 0), ("", -1)):
        for offset in rng.sample(boundary_offsets, 80):
            time_shift = timedelta(hours=rng.choice([0, 3, 6]))
            row = message(
                offset, rng.choice(DOCUMENTS), topic=topic, msg_partition=partition
            )
            row["msg_key"] = rng.choice([None, "", "a", "A"])
            row["msg_time"] = rng.choice(TIMES) + time_shift
            yield from [row] * rng.choice([1, 2, 2, 3])
    yield message(1, "{}", "2021-04-09 00:00:00", topic="late", msg_key=None)


def _generate_writes(rng: random.Random) -> Iterator[tuple]:
    documents = [json.dumps(doc) if isinstance(doc, dict) else doc for doc in DOCUMENTS]
    for write_id in range(-150, 0):
        operation = rng.choice(["index", "index", "delete", "INDEX", None])
        document = rng.choice([doc for doc in documents if not isinstance(doc, bytes)])
        log_id = rng.choice([None, *range(-60, -30)])
        yield from [(write_id, operation, log_id, document)] * rng.randint(1, 2)


def _rules(rng: random.Random) -> Iterator[tuple]:
    """Generate rules, excluding match-all queries so that some logs stay unmatched."""
    for i, query in enumerate(QUERIES[3:]):
        priority = rng.choice([None, -(2**31), 5, 5, 2**31 - 1])
        yield rule(i - 10, query, priority, rng.choice(LABELS), rng.choice(LABELS))


def _generate_uploads(rng: random.Random) -> Iterator[tuple]:
    for upload_id in range(-80, 0):
        document = {
            "query": rng.choice([*QUERIES, None]),
            "priority": rng.choice([None, "", "7", 7.9, 900, True, "high"]),
            "large_category": rng.choice([*LABELS, 5, []]),
        }
        yield upload_id, rng.choice([None, *range(-20, 10)]), json.dumps(document)


def _generate_rule_changes(rng: random.Random) -> Iterator[tuple]:
    for change_id in range(-90, 0):
        operation = rng.choice(["put"] * 12 + ["delete", "delete", "PUT", "wipe"])
        _, *rule_fields = rule(
            0, rng.choice(QUERIES), rng.choice([None, 0]), rng.choice(LABELS)
        )
        yield change_id, rng.choice(TIMES[:5]), operation, rng.choice(
            [None, 1, 2, 3, 4]
        ), *rule_fields


def _generate_requests(rng: random.Random) -> Iterator[tuple]:
    bounds = [
        None,
        "2021-03-30 00:20:00",
        "2021-03-30 00:29:59",
        "2021-03-30 00:30:00",
    ] * 3
    bounds += ["0001-01-01 00:00:00", "9999-12-31 23:59:59", "2021-02-30 00:00:00", ""]
    limits = [None, None, "1", "003", "999999999", "0", "1000000000", "3\n", "\u0663"]
    for request_id in range(-70, 0):
        field = rng.choice(
            ["run_file", "run_title", "medium_category", "run_sec", None]
        )
        yield request_id, field, rng.choice(bounds), rng.choice(bounds), rng.choice(
            limits
        )


def _generate_diagnostic_events(rng: random.Random) -> Iterator[tuple]:
    for diag_id in range(-80, 0):
        level = rng.choice(
            ["TRACE", "DEBUG", "INFO", "WARN", "FATAL", "info", "NOTICE"]
        )
        class_name = rng.choice([None, "", "A", "a.B", "a.b.C", "a..", "."])
        location = class_name, rng.choice([None, -1, 7])
        event = diag_id, "host", rng.choice(TIMES), level, rng.choice(TEXTS), *location
        yield from [(*event, rng.choice(TEXTS))] * rng.randint(1, 2)


def _generate_log_lines(rng: random.Random) -> Iterator[tuple]:
    lines = [
        "[ 2021-03-30 00:20:00 INFO ] (demo.Loader:42) : ",
        "[ 2021-03-30 00:20:01 ERRORjob-7] (demo.Loader:057) : failed : [a] (b:1) : c",
        "[ 2021-03-30 00:20:01 FATAL ] (x) ] (a:b) ] (?:?) : \U0001f600\r",
        "[ 2021-03-30 00:20:02 ERROR\U0001f600] (a] b:1234567890) : ] (c d:1) : x",
        "[ 1969-12-31 23:59:59 WARN ] (?:1) : before the epoch",
        "[ 2021-03-30 23:59:59 TRACE] (?:?) : tick",
        "[ 2021-02-30 00:20:00 ERROR] (demo.Loader:42) : no such day",
        "[ 2021-03-30 00:20:00 INFO] (demo.Loader:42) : level not padded",
        "[ 2021-03-30 00:20:00 INFO ] (demo.Loader:42) :",
        "",
        "Error",
        "a.b$Exception: x",
        "Caused by: c.Error",
        " d.Error",
        "e.Errors",
        "f.Error\r",
    ]
    block_boundaries = (20, 2**15, 2**16, 2**40)
    boundary_line_nos = [
        boundary + delta for boundary in block_boundaries for delta in range(-15, 15)
    ]
    for file in ("host/a.log", "host/b.log", "bare", "/rooted"):
        for line_no in rng.sample(boundary_line_nos, 100):
            yield from [(file, line_no, rng.choice(lines))] * rng.randint(1, 2)
