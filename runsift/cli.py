"""Ingest, maintain and query run logs from the command line."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, to_json

from runsift.analytics.rankings import run_file_rank
from runsift.analytics.requests import answer_requests, report_invalid_requests
from runsift.analytics.search import latest_logs, latest_logs_excluding_ips
from runsift.functions.predicates import match_all
from runsift.functions.times import from_epoch_day
from runsift.maintenance import corrections, housekeeping
from runsift.maintenance.backfill import backfill_logs
from runsift.maintenance.diag_collection import collect_diag_files
from runsift.maintenance.replay import replay_quarantine
from runsift.maintenance.vacuum import find_unused_folders
from runsift.plans.catalog import named_queries
from runsift.rules.uploads import rule_load
from runsift.schema import EXTENDED_LOG_SCHEMA, ISO_TIME_PATTERN, LOG_SCHEMA
from runsift.session import build_session
from runsift.sources.bulk import bulk_export
from runsift.sources.datasets import SCHEMAS, read_parquet
from runsift.sources.log_table import read_log_table
from runsift.sources.messages import message_quarantine
from runsift.sources.rule_table import RULE_TABLE_SCHEMA
from runsift.sources.table import Table
from runsift.streaming.ingest import DEFAULT_COMPACT_EVERY, stream_ingest

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_PATH_ARG_HELP = {
    "logs": "folder of the log table",
    "rules": "folder of the rule table",
    "source": "kafka://HOST:PORT, or a folder of Parquet message files",
    "checkpoint": "folder in which the job records its progress",
    "uploads": "Parquet data with upload_id, rule_id and rule_doc",
    "messages": "Parquet data of archived messages",
    "writes": "Parquet data with write_id, write_kind, log_id and log_doc",
    "summary": "folder of the daily summary table",
    "target": "new folder for the export",
    "requests": "Parquet data of ranking requests",
    "report": "new folder for the list of invalid requests",
    "files": "folder of daily rolling text logs",
    "lines": "folder of the line table",
    "data": "folder of NAME.parquet datasets",
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate, classify and store a message stream."""
    stream_ingest(
        spark,
        args.source,
        args.topics,
        args.rules,
        args.logs,
        args.checkpoint,
        clock=col("msg_time") if args.message_time else None,
        every=args.every,
        schema=args.schema,
        extended=args.extended_rules,
        compact_every=args.compact_every,
        **dict(option.split("=", 1) for option in args.option),
    ).awaitTermination()


def load_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check uploaded rules and merge them into the rule table, creating it if need be."""
    uploads = read_parquet(spark, args.uploads, SCHEMAS["rule_uploads"])
    table = Table.ensure(spark, args.rules, RULE_TABLE_SCHEMA)
    loaded = rule_load(table, uploads, args.replace, args.schema, args.extended_rules)
    return loaded.groupBy("outcome").count()


def wipe_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete every rule."""
    return corrections.delete_by_query(Table(spark, args.rules), match_all()).by_day


def rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the most often run programs in a range of stored times."""
    return run_file_rank(
        read_log_table(spark, args.logs), args.from_, args.to, args.size
    )


def rank_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a table of ranking requests, and report the invalid ones."""
    requests = read_parquet(spark, args.requests, SCHEMAS["rank_requests"])
    report_invalid_requests(requests, args.report)
    return answer_requests(read_log_table(spark, args.logs), requests)


def latest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the newest logs or, leaving out some callers, the last shipped ones."""
    logs = read_log_table(spark, args.logs).select(
        "log_id", *EXTENDED_LOG_SCHEMA.columns, "_source"
    )
    if args.exclude_ip:
        return latest_logs_excluding_ips(logs, args.exclude_ip, args.size, args.schema)
    return latest_logs(logs, args.size)


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert the runs of archived messages that the log table lacks."""
    inserted = backfill_logs(
        spark, args.messages, args.rules, args.logs, args.schema, args.extended_rules
    )
    return inserted.groupBy("stored_date").count()


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the quarantined messages that pass with wider time formats, and count the rest."""
    logs = Table(spark, args.logs)
    rules = Table(spark, args.rules)
    replay_quarantine(logs, rules, args.time_pattern, args.schema, args.extended_rules)
    return message_quarantine(logs).scan().groupBy("reason").count()


def collect(spark: SparkSession, args: Namespace) -> None:
    """Add the new lines of daily rolling text logs to a table."""
    collect_diag_files(spark, args.files, args.lines)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Insert, replace or delete whole logs by id."""
    writes = read_parquet(spark, args.writes, SCHEMAS["log_writes"])
    corrections.upsert_logs(Table(spark, args.logs), writes, args.schema)


def delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the logs that meet a condition."""
    return corrections.delete_by_query(Table(spark, args.logs), expr(args.where)).by_day


def reclassify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the stored categories under the current rules."""
    logs = Table(spark, args.logs)
    rules = Table(spark, args.rules).scan()
    changes = corrections.reclassify_logs(logs, rules, args.schema, args.extended_rules)
    return changes.groupBy("rule_id").count()


def retain(spark: SparkSession, args: Namespace) -> None:
    """Fold old days into a summary and drop them from the log table."""
    housekeeping.apply_retention(Table(spark, args.logs), args.summary, args.keep_days)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of each day."""
    for files in housekeeping.compact(Table(spark, args.logs), args.file_mb * 2**20):
        name = None if files.day is None else from_epoch_day(files.day)
        print(json.dumps(files._asdict() | {"day": name}))


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the log table and its companions do not use. Stop writers first."""
    for folder in find_unused_folders(Table(spark, args.logs)):
        print(json.dumps({"folder": folder}))


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the logs as files that a search cluster can bulk-load."""
    bulk_export(read_log_table(spark, args.logs), args.index, args.target)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    return named_queries()[args.name](spark, args.data)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="runsift", description=__doc__)
    parser.add_argument(
        "--out", help="write the result to this folder as Parquet, not to stdout"
    )
    parser.add_argument(
        "--map-client-ip",
        dest="schema",
        action="store_const",
        const=EXTENDED_LOG_SCHEMA,
        default=LOG_SCHEMA,
        help="treat client_ip as a mapped field in documents, rules and searches",
    )
    parser.add_argument(
        "--extended-rules",
        action="store_true",
        help="let rules use wildcards, prefixes, alternatives and nesting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *paths: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=_PATH_ARG_HELP[path])
        return options

    options = add(ingest, "source", "rules", "logs", "checkpoint")
    options.add_argument("--topics", nargs="+")
    options.add_argument(
        "--every", help='such as "30 seconds"; without it, stop when caught up'
    )
    options.add_argument(
        "--message-time", action="store_true", help="stamp with the message time"
    )
    options.add_argument(
        "--option", action="append", default=[], help="source option, KEY=VALUE"
    )
    options.add_argument(
        "--compact-every",
        type=int,
        default=DEFAULT_COMPACT_EVERY,
        help="batches; 0 for never",
    )

    options = add(load_rules, "rules", "uploads")
    options.add_argument(
        "--replace", action="store_true", help="drop all rules not uploaded"
    )
    add(wipe_rules, "rules")

    options = add(rank, "logs")
    options.add_argument(
        "--from", dest="from_", help="yyyy-MM-dd HH:mm:ss in UTC, included"
    )
    options.add_argument("--to", help="yyyy-MM-dd HH:mm:ss in UTC, included")
    options.add_argument("--size", type=int, default=10)

    options = add(latest, "logs")
    options.add_argument("--exclude-ip", nargs="+")
    options.add_argument("--size", type=int, default=10)

    add(rank_batch, "logs", "requests", "report")
    add(replay, "logs", "rules").add_argument(
        "--time-pattern", default=ISO_TIME_PATTERN
    )
    add(collect, "files", "lines")
    add(backfill, "messages", "rules", "logs")
    add(upsert, "logs", "writes")
    add(delete, "logs").add_argument(
        "--where", required=True, help="a Spark SQL condition"
    )
    add(reclassify, "logs", "rules")
    add(retain, "logs", "summary").add_argument("--keep-days", type=int, default=7)
    add(compact, "logs").add_argument("--file-mb", type=int, default=128)
    add(superseded, "logs")
    add(export, "logs", "target").add_argument("--index", default="run-logs")
    add(query, "data").add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("runsift").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        for (line,) in result.select(to_json(struct("*"))).toLocalIterator():
            print(line)
