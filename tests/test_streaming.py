"""Tests for streaming jobs with multiple batches, out-of-order data and failures between writes."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from runsift.functions.times import to_epoch_day
from runsift.maintenance.backfill import backfill_logs
from runsift.plans.sql import load_duckdb_sql
from runsift.plans.workspace import build_rule_table
from runsift.sources.datasets import SCHEMAS, dataset_path, stream_parquet
from runsift.sources.messages import (
    from_kafka_records,
    build_kafka_options,
    message_quarantine,
    open_source,
)
from runsift.sources.rule_table import create_rule_table
from runsift.sources.table import BatchId, Table
from runsift.streaming import activity, entities, rankings, windows
from runsift.streaming.ingest import MessageIngestor, stream_ingest
from runsift.streaming.ledger import DeliveryLedger
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    create_duckdb_connection,
    get_executed_plan,
    create_df,
    message,
    collect_dicts,
    rule,
    settings,
    collect_sorted_tuples,
    parse_utc,
)


def ingest(messages, rule_table, path, checkpoint, clock):
    return MessageIngestor(messages.sparkSession, rule_table, path).start(
        messages, checkpoint, clock
    )


# Maps each reference SQL query name to (job, input dataset, whether the job needs rules).
JOBS = {
    "stream_ingest": (ingest, "run_messages", True),
    "stream_sliding_category_load": (
        windows.stream_sliding_category_load,
        "run_messages",
        True,
    ),
    "stream_rule_alerts": (windows.stream_rule_alerts, "run_messages", True),
    "stream_client_sessions": (activity.stream_client_sessions, "run_logs", False),
    "stream_program_status": (entities.stream_program_status, "run_messages", False),
    "stream_window_rank": (rankings.stream_window_rank, "run_logs", False),
    "stream_diag_error_rate": (windows.stream_diag_error_rate, "diag_lines", False),
    "stream_resend_dedupe": (entities.stream_resend_dedupe, "run_messages", False),
    "stream_producer_silence": (
        activity.stream_producer_silence,
        "run_messages",
        False,
    ),
}


def write_stream_file_atomically(input_dir, arrow_table):
    """Atomically add a Parquet file to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table, input_dir / "_arriving")
    (input_dir / "_arriving").rename(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )


def count_rows_on_disk(table_path):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table_path, "data").rglob("*.parquet")
    )


@pytest.fixture(scope="module")
def extreme_dir(spark, awkward_dir, tmp_path_factory):
    """Extend the edge-case data with min and max timestamps for each of the three batches."""
    data_dir = str(tmp_path_factory.mktemp("extreme"))
    extra_rows = {name: [] for name in SCHEMAS}
    for n, time in enumerate(
        ["0001-01-01 00:00:00.000", "9999-12-31 23:59:59.999"] * 3, 10**12
    ):
        base_log = {"run_file": "edge", "client_ip": "192.0.2.9"}
        extra_rows["run_messages"].append(
            message(n, base_log | {"@timestamp": time}, time)
        )
        times = dict.fromkeys(["at_timestamp", "stored_time"], parse_utc(time))
        extra_rows["run_logs"].append(base_log | times | {"log_id": n})
        extra_rows["diag_lines"].append(
            ("edge/a.log", n, f"[ {time[:19]} ERROR] (demo.Edge:1) : edge")
        )
    for name, rows in extra_rows.items():
        original = pq.read_table(dataset_path(awkward_dir, name))
        combined = pa.concat_tables(
            [original, create_arrow_table(name, rows).cast(original.schema)]
        )
        pq.write_table(combined, dataset_path(data_dir, name))
    return data_dir


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, extreme_dir, tmp_path_factory):
    """Run each selected job over three batches, failing the second after its first commit.

    Returns futures for the output DataFrames, keyed by job name.
    """
    failing_paths = set()
    original_commit = Table._commit

    def commit_then_fail(table, *args):
        folders = original_commit(table, *args)
        if any(table.path.startswith(path) for path in list(failing_paths)):
            raise RuntimeError("stopped by the test")
        return folders

    def run_with_failure(name, work_dir):
        job, dataset, needs_rules = JOBS[name]
        rows = pq.read_table(dataset_path(extreme_dir, dataset))
        rule_args = [build_rule_table(spark, extreme_dir).path] if needs_rules else []
        options = {"clock": col("msg_time")} if needs_rules else {}
        path = f"{work_dir}/table"

        def process_available():
            stream = stream_parquet(spark, f"{work_dir}/inbox", SCHEMAS[dataset])
            job(
                stream, *rule_args, path, f"{work_dir}/checkpoint", **options
            ).awaitTermination()

        first, second, third = (
            rows.take(list(range(n, rows.num_rows, 3))) for n in range(3)
        )
        write_stream_file_atomically(work_dir / "inbox", first)
        process_available()
        write_stream_file_atomically(work_dir / "inbox", second)
        failing_paths.add(path)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            process_available()
        failing_paths.remove(path)
        write_stream_file_atomically(work_dir / "inbox", third)
        process_available()
        return Table(spark, path).scan()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Table, "_commit", commit_then_fail)
        return {
            name: pool.submit(run_with_failure, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_order_and_restarts(
    interrupted_runs, extreme_dir, name
):
    sql = load_duckdb_sql(name)
    columns = create_duckdb_connection(extreme_dir).sql(sql).columns
    assert_matches_sql(
        interrupted_runs[name].result().select(columns), sql, extreme_dir
    )


def test_sessions_extend_across_days_without_rewriting_older_partitions(
    spark, awkward_dir, tmp_path
):
    logs = pq.read_table(dataset_path(awkward_dir, "run_logs"))
    is_before_cutoff = pc.field("at_timestamp") < parse_utc("2021-03-22 00:00:00")
    versions = []
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        write_stream_file_atomically(tmp_path / "inbox", logs.filter(batch_filter))
        stream = stream_parquet(spark, f"{tmp_path}/inbox", SCHEMAS["run_logs"])
        query = activity.stream_client_sessions(
            stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        sessions = Table(spark, f"{tmp_path}/table")
        versions.append(sessions.version())
    unaffected_days = [
        day for day in versions[0].days if day < to_epoch_day("2021-03-21")
    ]
    assert (
        versions[0].folders_of(unaffected_days)
        == versions[1].folders_of(unaffected_days)
        != []
    )
    sql = load_duckdb_sql("stream_client_sessions")
    assert_matches_sql(
        sessions.scan().drop("first_log_id", "end_date"), sql, awkward_dir
    )


def test_late_log_merges_sessions_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    initial_times = ["01 23:40:00", "02 00:40:00", "10 12:00:00", "20 12:00:00"]
    folders_per_batch = []
    for times in (initial_times, ["02 00:10:00", "21 12:00:00"]):
        logs = [
            {"client_ip": "192.0.2.1", "at_timestamp": parse_utc(f"2021-03-{t}")}
            for t in times
        ]
        write_stream_file_atomically(
            tmp_path / "inbox", create_arrow_table("run_logs", logs)
        )
        stream = stream_parquet(spark, f"{tmp_path}/inbox", SCHEMAS["run_logs"])
        query = activity.stream_client_sessions(
            stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        sessions = Table(spark, f"{tmp_path}/table")
        unaffected_days = [to_epoch_day("2021-03-10"), to_epoch_day("2021-03-20")]
        folders_per_batch.append(sessions.version().folders_of(unaffected_days))
    session_rows = collect_sorted_tuples(sessions.scan(), "session_start", "run_count")
    assert [(start.day, run_count) for start, run_count in session_rows] == [
        (1, 3),
        (10, 1),
        (20, 1),
        (21, 1),
    ]
    assert folders_per_batch[0] == folders_per_batch[1]


def test_running_ingest_reloads_rules_and_preserves_existing_logs(spark, tmp_path):
    def create_rules(category):
        return create_df(
            spark, "match_rules", [rule(1, {"match_all": {}}, large=category)]
        )

    rules = create_rule_table(spark, f"{tmp_path}/rules", create_rules("old"))
    payload = {"run_file": "a", "stored_time": "2001-01-01 00:00:00", "unmapped": [1]}
    first_batch = [
        message(1, payload),
        message(2, {"run_sec": "x"}),
        message(3, payload, topic="other"),
    ]
    write_stream_file_atomically(
        tmp_path / "inbox", create_arrow_table("run_messages", first_batch)
    )
    start_time = datetime.now(timezone.utc).replace(microsecond=0)
    paths = (rules.path, f"{tmp_path}/logs", f"{tmp_path}/checkpoint")
    query = stream_ingest(
        spark, f"{tmp_path}/inbox", ["runs"], *paths, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        rules.rewrite(lambda _: create_rules("new"))
        write_stream_file_atomically(
            tmp_path / "inbox",
            create_arrow_table("run_messages", [*first_batch, message(4, payload)]),
        )
        while sum(progress.numInputRows > 0 for progress in query.recentProgress) < 2:
            query.processAllAvailable()
    finally:
        query.stop()

    logs = Table(spark, f"{tmp_path}/logs")
    assert collect_sorted_tuples(logs.scan(), "msg_offset", "large_category") == [
        (1, "old"),
        (4, "new"),
    ]
    for log in collect_dicts(logs.scan()):
        assert json.loads(log["_source"]) == payload
        assert (
            log["stored_time"] >= start_time
            and log["stored_date"] == log["stored_time"].date()
        )
    quarantined = collect_sorted_tuples(
        message_quarantine(logs).scan(), "msg_value", "reason"
    )
    assert quarantined == [(b'{"run_sec": "x"}', "ill_typed: run_sec")]


def test_closed_slots_are_written_once_and_late_logs_are_stored_separately(
    spark, tmp_path
):
    for times in (
        ["00:01:00", "00:02:00", "00:25:00"],
        ["00:03:00", "00:26:00", "00:45:00"],
    ):
        logs = [
            {"run_file": "a", "stored_time": parse_utc(f"2021-03-30 {time}")}
            for time in times
        ]
        logs.append({"run_file": "a", "stored_time": parse_utc("9999-12-31 23:59:59")})
        write_stream_file_atomically(
            tmp_path / "inbox", create_arrow_table("run_logs", logs)
        )
        stream = stream_parquet(spark, f"{tmp_path}/inbox", SCHEMAS["run_logs"])
        ranking = rankings.rank_closed_slots(
            stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        )
    slots = collect_sorted_tuples(ranking.scan(), "slot_start", "doc_count")
    assert Counter((start.minute, count) for start, count in slots) == {
        (0, 2): 1,
        (20, 2): 1,
    }
    late_logs = collect_sorted_tuples(
        rankings.late_logs_table(ranking).scan(), "stored_time"
    )
    assert late_logs == [(parse_utc("2021-03-30 00:03:00"),)]


def test_backlog_closes_same_slots_regardless_of_batch_count(
    spark, extreme_dir, tmp_path
):
    logs = pq.read_table(dataset_path(extreme_dir, "run_logs"))
    for n in range(6):
        write_stream_file_atomically(
            tmp_path / "inbox", logs.take(list(range(n, logs.num_rows, 6)))
        )
    stream = stream_parquet(
        spark, f"{tmp_path}/inbox", SCHEMAS["run_logs"], maxFilesPerTrigger="1"
    )
    ranking = rankings.rank_closed_slots(
        stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    )
    sql = load_duckdb_sql("stream_closed_slot_rank")
    assert_matches_sql(ranking.scan().drop("slot_date"), sql, extreme_dir)
    assert rankings.late_logs_table(ranking).scan().isEmpty()


@pytest.mark.parametrize(
    ("job", "state", "batches"),
    [
        (rankings.stream_window_rank, "totals", 20),
        (activity.stream_client_sessions, "files", 10),
    ],
)
def test_write_amplification_is_bounded_across_same_day_batches(
    spark, tmp_path, job, state, batches
):
    for batch in range(batches):
        time = parse_utc("2021-03-30 00:00:00") + timedelta(hours=batch)
        base_log = {"stored_time": time, "at_timestamp": time}
        logs = [
            base_log | {"run_file": f"f{n}", "client_ip": f"192.0.2.{n}"}
            for n in range(5)
        ]
        write_stream_file_atomically(
            tmp_path / "inbox", create_arrow_table("run_logs", logs)
        )
    stream = stream_parquet(
        spark, f"{tmp_path}/inbox", SCHEMAS["run_logs"], maxFilesPerTrigger="1"
    )
    job(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    for table in (
        Table(spark, f"{tmp_path}/table"),
        Table(spark, f"{tmp_path}/table/{state}"),
    ):
        assert table.scan().count() == 5 * batches
        assert count_rows_on_disk(table.path) <= 2 * 5 * batches
        assert len(table.version().folders) < 8


def test_deduplication_shuffles_only_in_batch_duplicates(spark, tmp_path):
    ledger = DeliveryLedger.of_messages(create_rule_table(spark, f"{tmp_path}/table"))
    for batch_number, (offsets, expected) in enumerate(
        [([1, 1, 63], [1, 63]), ([-1, 1, 63, 64, 64], [-1, 64])]
    ):
        messages = create_df(
            spark, "run_messages", [message(offset, "{}") for offset in offsets]
        )
        with ledger.first_deliveries(
            messages, BatchId("test", batch_number)
        ) as deduplicated:
            plan = get_executed_plan(deduplicated).splitlines()
            assert sorted(row.msg_offset for row in deduplicated.collect()) == expected
    (shuffle_index,) = [
        n for n, line in enumerate(plan) if "Exchange hashpartitioning" in line
    ]
    assert "_doubled" in next(line for line in plan[shuffle_index:] if "Filter" in line)


def test_ingest_shuffles_payload_once(spark, tmp_path, monkeypatch):
    original_append, plans = Table.append, []

    def capture_plan_and_append(table, df, batch=None, *, rebalance=True):
        if table.path.endswith("logs"):
            plans.append((df._jdf.queryExecution().analyzed().toString(), rebalance))
        return original_append(table, df, batch, rebalance=rebalance)

    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    ingestor = MessageIngestor(
        spark, create_rule_table(spark, f"{tmp_path}/rules").path, f"{tmp_path}/logs"
    )
    messages = create_df(spark, "run_messages", [message(1, "{}")])
    ingestor.store_batch(
        messages.withColumn("_clock", col("msg_time")), BatchId("test")
    )
    ((plan, rebalanced_on_append),) = plans
    # The cached rows appear twice in the plan: once for unique rows and once for duplicates.
    assert (plan.count("RebalancePartitions"), plan.count("Deduplicate")) == (2, 1)
    assert not rebalanced_on_append and "strategy=merge" not in plan


@pytest.mark.parametrize(
    ("partition", "offset"), [("0", "id * 500"), ("id % 50", "id DIV 50")]
)
def test_ingest_splits_large_date_partition_across_tasks(
    spark, tmp_path, partition, offset
):
    # Synthetic data: 48 MB of poorly compressible hashes, all from a single source task.
    padding = "array_join(transform(sequence(1, 125), n -> sha2(concat(id, ' ', n), 256)), '')"
    message_ids = spark.range(0, 6100, 1, 1).selectExpr("id % 6000 AS id")
    messages = message_ids.selectExpr(
        "'runs' AS topic",
        f"int({partition}) AS msg_partition",
        f"{offset} AS msg_offset",
        f"binary(to_json(struct(id AS run_sec, {padding} AS padding))) AS msg_value",
        "timestamp'2021-03-30 00:20:00' AS msg_time",
    )
    ingestor = MessageIngestor(
        spark, create_rule_table(spark, f"{tmp_path}/rules").path, f"{tmp_path}/logs"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        original_conf = spark.conf.getAll
        ingestor.store_batch(
            messages.withColumn("_clock", col("msg_time")), BatchId("test")
        )
        assert spark.conf.getAll == original_conf
    assert collect_sorted_tuples(ingestor.logs.scan(), "run_sec") == [
        (n,) for n in range(6000)
    ]
    # Each task writes one file to the date partition, so file row counts reflect task sizes.
    files = Path(ingestor.logs.path, "data").rglob("*.parquet")
    rows_per_file = [pq.read_metadata(file).num_rows for file in files]
    assert max(rows_per_file) <= 2500 and len(rows_per_file) <= 8


@pytest.mark.parametrize("backfill_first", [True, False])
def test_backfill_and_ingest_store_each_message_once_with_client_ip(
    spark, tmp_path, backfill_first
):
    payloads = [
        {"run_sec": 1, "client_ip": "192.0.2.1"},
        {"run_sec": 2, "client_ip": [1]},
        "{",
    ]
    payloads += [payloads[0], '{"run_sec": 3, "client_ip": 1.50}']
    write_stream_file_atomically(
        tmp_path / "inbox",
        create_arrow_table("run_messages", map(message, range(5), payloads)),
    )
    input_dir, rules_path, path = (
        f"{tmp_path}/{name}" for name in ("inbox", "rules", "logs")
    )
    create_rule_table(spark, rules_path)
    jobs = [
        lambda: stream_ingest(
            spark, input_dir, None, rules_path, path, f"{path}-state"
        ).awaitTermination(),
        lambda: backfill_logs(spark, input_dir, rules_path, path),
    ]
    for job in reversed(jobs) if backfill_first else jobs:
        job()
    logs = Table(spark, path)
    actual = collect_sorted_tuples(logs.scan(), "msg_offset", "client_ip")
    assert actual == [(0, "192.0.2.1"), (1, None), (3, "192.0.2.1"), (4, "1.50")]
    assert message_quarantine(logs).scan().count() == 1


def test_ingest_applies_wildcard_rules_and_compacts_between_batches(spark, tmp_path):
    wildcard_rules = create_df(
        spark, "match_rules", [rule(1, {"wildcard": {"run_file": "*.sh"}})]
    )
    rules = create_rule_table(spark, f"{tmp_path}/rules", wildcard_rules)
    for offset, name in enumerate(["a.sh", "a.py"]):
        messages = [message(offset, {"run_file": name})]
        write_stream_file_atomically(
            tmp_path / "inbox", create_arrow_table("run_messages", messages)
        )
    ingestor = MessageIngestor(
        spark, rules.path, f"{tmp_path}/logs", extended=True, compact_every=2
    )
    stream = open_source(spark, f"{tmp_path}/inbox", maxFilesPerTrigger="1")
    ingestor.start(stream, f"{tmp_path}/checkpoint", col("msg_time")).awaitTermination()
    assert collect_sorted_tuples(ingestor.logs.scan(), "run_file", "rule_id") == [
        ("a.py", None),
        ("a.sh", 1),
    ]
    assert len(ingestor.logs.scan().inputFiles()) == 1


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    record = (b"host.example", b"{}", "runs", 0, 5, parse_utc("2021-03-30 00:20:00"), 0)
    messages = from_kafka_records(create_df(spark, kafka_schema, [record]))
    assert collect_dicts(messages) == [message(5, "{}")]
    assert messages.dtypes == create_df(spark, "run_messages", []).dtypes


def test_kafka_options():
    assert build_kafka_options(
        "broker.example:9092", ["a", "b"], startingOffsets="latest"
    ) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError):
        build_kafka_options("broker.example:9092", [])
