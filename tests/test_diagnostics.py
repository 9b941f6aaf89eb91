"""Tests for writing, parsing and mining diagnostic logs. All inline log entries are synthetic."""

from pathlib import Path

import pytest

from runsift.analytics.diagnostics import assemble_diag_entries
from runsift.functions.diag_layout import format_app_log, parse_app_log, filter_by_level
from runsift.maintenance.diag_collection import collect_diag_files, read_collected_lines
from runsift.models.templates import mine_templates
from runsift.plans.diagnostics.queries import diag_parse, diag_template_mining
from runsift.sources.diag_files import read_diag_files, write_daily_logs
from runsift.sources.table import Table
from tests.support import (
    create_df,
    collect_dicts,
    settings,
    collect_sorted_tuples,
    parse_utc,
)

PARSED_COLUMNS = (
    "logged_at",
    "log_level",
    "diag_context",
    "class_name",
    "source_line",
    "message",
)
EVENTS = [
    (
        1,
        "host",
        parse_utc("2021-03-30 00:20:00"),
        "INFO",
        None,
        "demo.Loader",
        42,
        "stored \u00e9",
    ),
    (
        2,
        "host",
        parse_utc("2021-03-30 00:20:01"),
        "ERROR",
        "job-7",
        "demo.Loader",
        57,
        "[a] (b:1) : c",
    ),
    (3, "host", parse_utc("2021-03-30 23:59:59"), "TRACE", None, None, None, ""),
    (
        4,
        "host",
        parse_utc("2021-03-31 00:00:00"),
        "WARN",
        "job-7 (2)",
        "demo.Loader$1",
        9,
        "two\nlines",
    ),
]


def test_format_and_parse_round_trip(spark):
    events = create_df(spark, "diag_events", EVENTS)
    parsed = parse_app_log(events.select(format_app_log().alias("line_text")))
    assert collect_sorted_tuples(parsed, *PARSED_COLUMNS) == collect_sorted_tuples(
        events, *PARSED_COLUMNS
    )


def test_filter_by_level_rejects_unknown_level(spark):
    with pytest.raises(ValueError):
        filter_by_level(create_df(spark, "diag_events", EVENTS), "debug")


def test_write_daily_logs_appends_to_existing_partitions(spark, tmp_path):
    write_daily_logs(create_df(spark, "diag_events", EVENTS[:1] * 2), str(tmp_path))
    write_daily_logs(
        create_df(spark, "diag_events", EVENTS), str(tmp_path), min_level="WARN"
    )

    def read_partition(day):
        files = Path(tmp_path, f"log_date={day}").glob("part-*")
        return sorted(file.read_text(encoding="utf-8") for file in files)

    assert read_partition("2021-03-30") == [
        "[ 2021-03-30 00:20:00 INFO ] (demo.Loader:42) : stored \u00e9\n",
        "[ 2021-03-30 00:20:01 ERRORjob-7] (demo.Loader:57) : [a] (b:1) : c\n",
    ]
    assert read_partition("2021-03-31") == [
        "[ 2021-03-31 00:00:00 WARN job-7 (2)] (demo.Loader$1:9) : two\nlines\n"
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "a host/x+y/job.log": [f"line {n % 7}" for n in range(200)],
        "b/job.log": ["", "\r"],
    }
    log_dir = tmp_path / "all hosts"
    for name, lines in files.items():
        (log_dir / name).parent.mkdir(parents=True)
        (log_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        actual = collect_sorted_tuples(read_diag_files(spark, str(log_dir)))
    assert actual == [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]


def test_mine_templates_recovers_templates_and_flags_new_ones(spark):
    names = ("red", "green", "blue")
    recurring = [f"batch {n} wrote /srv/out" for n in range(4)] + [
        "idle",
        "stopping",
        "started",
    ]
    recurring += [f"moved queue {a} to pool {b}" for a in names for b in names]
    entries = [(day, text) for day in (29, 30) for text in recurring] + [
        (30, "disk sda1 is full")
    ]
    lines = [
        ("host/a.log", n, f"[ 2021-03-{day} 00:00:00 INFO ] (demo.Loader:1) : {text}")
        for n, (day, text) in enumerate(entries)
    ]
    lines += [lines[-1], ("host/a.log", 99, "\tat demo.Loader.run")]
    templates = mine_templates(create_df(spark, "diag_lines", lines))
    assert collect_sorted_tuples(
        templates.filter("log_date = '2021-03-30'"), "template", "entry_count", "is_new"
    ) == [
        ("batch <*> wrote <*>", 4, False),
        ("disk <*> is full", 1, True),
        ("idle", 1, False),
        ("moved queue <*> to pool <*>", 9, False),
        ("started", 1, False),
        ("stopping", 1, False),
    ]


def test_templates_count_each_entry_once_and_match_their_examples(spark, awkward_dir):
    templates = collect_dicts(diag_template_mining(spark, awkward_dir))
    entry_count = diag_parse(spark, awkward_dir).filter("is_entry").count()
    assert sum(row["entry_count"] for row in templates) == entry_count
    for row in templates:
        template, example = row["template"].split(), row["example"].split()
        assert 0 <= len(example) - len(template) <= 2
        assert all(token in ("<*>", word) for token, word in zip(template, example))


def test_is_new_ignores_trailing_tokens_but_flags_new_exceptions(spark):
    def format_entry(day, text):
        return f"[ 2021-03-{day} 00:00:00 ERROR] (demo.Loader:1) : {text}"

    texts = [
        format_entry(29, f"batch {n} {status}")
        for n in range(3)
        for status in ("started", "failed")
    ]
    texts += [
        "demo.OldError",
        format_entry(30, "batch 7 started 12"),
        format_entry(30, "batch 8 started again"),
    ]
    texts += [
        "demo.OldError",
        format_entry(30, "batch 9 failed"),
        "Caused by: demo.NewException: x",
    ]
    lines = create_df(
        spark, "diag_lines", [("host/a.log", *line) for line in enumerate(texts)]
    )
    second_day_templates = mine_templates(lines).filter("log_date = '2021-03-30'")
    assert collect_sorted_tuples(
        second_day_templates, "template", "root_cause", "is_new"
    ) == [
        ("batch <*> failed", "demo.NewException", True),
        ("batch <*> started", None, False),
        ("batch <*> started", "demo.OldError", False),
    ]


def test_assembles_multiline_entries_and_orphan_lines_across_blocks(spark):
    header = "[ 2021-03-30 00:00:00 WARN ] (demo.Loader:1) : "
    lines = [
        (1, "lost"),
        (70_000, "too"),
        (70_001, header + "a"),
        (70_002, header + "b"),
        (70_003, ""),
    ]
    lines += [
        (140_000, " b2"),
        (140_000, " b2"),
        (210_000, "b3"),
        (210_001, header + "c"),
    ]
    entries = assemble_diag_entries(
        create_df(spark, "diag_lines", [("f", *line) for line in lines])
    )
    assert collect_sorted_tuples(entries.drop("log_file", "logged_at")) == [
        (1, 70_000, 2, None, "lost\ntoo"),
        (70_001, 70_001, 1, "WARN", "a"),
        (70_002, 210_000, 4, "WARN", "b\n\n b2\nb3"),
        (210_001, 210_001, 1, "WARN", "c"),
    ]


def test_incremental_collection_handles_appends_failures_and_log_rotation(
    spark, tmp_path, monkeypatch
):
    active_log = tmp_path / "logs" / "h[1]" / "job.log"
    table_path = f"{tmp_path}/lines"
    active_log.parent.mkdir(parents=True)

    def run_collection():
        collect_diag_files(spark, f"{tmp_path}/logs", table_path)
        return Table(spark, table_path).version()

    active_log.write_text("a\n\nhal")
    run_collection()
    active_log.write_text("a\n\nhalf\na\n")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "rewrite", None)
        run_collection()
    active_log.rename(active_log.with_name("job.log.2021-03-30"))
    active_log.write_text("a\n\n")
    assert run_collection() == run_collection()
    assert collect_sorted_tuples(read_collected_lines(spark, table_path)) == [
        ("h[1]/job.log", 1, "a", 2),
        ("h[1]/job.log", 2, "", 2),
        ("h[1]/job.log.2021-03-30", 1, "a", 1),
        ("h[1]/job.log.2021-03-30", 2, "", 1),
        ("h[1]/job.log.2021-03-30", 3, "half", 2),
        ("h[1]/job.log.2021-03-30", 4, "a", 2),
    ]
