"""End-to-end CLI tests covering the table lifecycle."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from runsift.cli import main
from runsift.sources.bulk import read_bulk
from tests.support import create_arrow_table, message, collect_sorted_tuples


def test_table_lifecycle_from_ingest_to_export(spark, tmp_path, capsys):
    def run_cli(command, *extra_args):
        main(["--map-client-ip", *command.format(tmp_path).split(), *extra_args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    def write_parquet(name, dataset, rows):
        pq.write_table(create_arrow_table(dataset, rows), tmp_path / name)

    runs = [
        {"run_file": "a", "run_sec": 1, "client_ip": "192.0.2.1"},
        {"run_file": "a", "run_sec": 2},
        {"run_file": "b", "run_sec": 50},
    ]
    rule_upload = {
        "large_category": "partner",
        "query": {"terms": {"client_ip": ["192.0.2.1"]}},
    }
    late_log = {
        "run_file": "c",
        "client_ip": "192.0.2.1",
        "stored_time": "2021-03-30 09:00:00",
    }
    write_parquet("uploads", "rule_uploads", [(1, 1, json.dumps(rule_upload))])
    write_parquet("messages", "run_messages", map(message, range(3), runs))
    write_parquet(
        "archive",
        "run_messages",
        [message(9, {"run_file": "old"}, "2021-03-01 00:00:00")],
    )
    write_parquet("writes", "log_writes", [(1, "index", 7, json.dumps(late_log))])
    logs = "--logs {0}/logs"
    rules = "--rules {0}/rules"

    assert run_cli(f"load-rules {rules} --uploads {{0}}/uploads") == [
        {"outcome": "added", "count": 1}
    ]
    run_cli(
        f"ingest {rules} {logs} --source {{0}}/messages --checkpoint {{0}}/progress --message-time"
    )
    (top,) = run_cli(f"rank {logs} --size 1", "--from", "2021-03-30 00:20:00")
    assert (top["run_file"], top["rank_sum"], top["other_count"]) == ("a", 3, 1)
    assert sorted(
        log["run_sec"] for log in run_cli(f"latest {logs} --exclude-ip 192.0.2.1")
    ) == [2, 50]

    inserted = run_cli(f"backfill {rules} {logs} --messages {{0}}/archive")
    assert inserted == [{"stored_date": "2021-03-01", "count": 1}]
    run_cli(f"upsert {logs} --writes {{0}}/writes")
    assert run_cli(f"reclassify {rules} {logs}") == [{"rule_id": 1, "count": 1}]
    deleted = run_cli(f"delete {logs}", "--where", "run_sec > 1")
    assert deleted == [{"stored_date": "2021-03-30", "rows_deleted": 2}]
    run_cli(f"retain {logs} --summary {{0}}/daily")
    assert [day["files_after"] for day in run_cli(f"compact {logs}")] == [1]
    superseded_dirs = [Path(row["folder"]) for row in run_cli(f"superseded {logs}")]
    assert any((path / "stored_date=2021-03-01").exists() for path in superseded_dirs)
    assert run_cli(f"wipe-rules {rules}") == [{"rows_deleted": 1}]

    run_cli(f"export {logs} --target {{0}}/bulk")
    exported = collect_sorted_tuples(
        read_bulk(spark, f"{tmp_path}/bulk"), "run_file", "large_category"
    )
    assert exported == [("a", "partner"), ("c", "partner")]


def test_writes_named_query_to_parquet(spark, sample_dir, tmp_path):
    main(
        ["--out", f"{tmp_path}/result", "query", "run_file_rank", "--data", sample_dir]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 10
