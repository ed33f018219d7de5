"""Command-line interface to publish exports, sync the user table, or run a batch job on stored tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowtide.location import Location
from rowtide.operators.layout import TableLayout
from rowtide.plans import JOBS
from rowtide.schemas import USER_LOOKUP_SCHEMA
from rowtide.session import build_session
from rowtide.sinks.database import Database, DatabaseTable
from rowtide.sinks.database_loader import DatabaseLoader
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sinks.loader import Loader
from rowtide.sinks.publisher import publish_files
from rowtide.sinks.tables import VersionedTable
from rowtide.sinks.target import Target
from rowtide.sources.change_files import watch_files
from rowtide.sources.topics import FolderTopic, KafkaTopic, Topic
from rowtide.streaming.evolution import SchemaEvolutionSync, SchemaWideningSync
from rowtide.streaming.intake import FileIngest, TopicArchive
from rowtide.streaming.job import (
    EVERY_MINUTE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    StreamingJob,
)
from rowtide.streaming.lookups import TopicLookupSync
from rowtide.streaming.sync import StagedSync, TopicSync

_PATH_OPTION_HELP = {
    "files": "the JSON-lines exports",
    "data": "the input tables; of several folders, separated by commas, the first that has a table counts",
    "out": "where to write",
    "checkpoint": "where the job keeps its progress",
    "reports": "where refused records and metrics go",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    if args.command is not _list_jobs and SparkSession.getActiveSession() is None:
        build_session(args.name)
    try:
        args.command(args)
    except FileNotFoundError as exc:
        raise SystemExit(f"not found: {exc}") from exc


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    spark, job = SparkSession.active(), JOBS[args.job]
    type_hints = typing.get_type_hints(job)
    if unknown_params := sorted(set(dict(args.set)) - set(type_hints)):
        raise SystemExit(f"{args.job} has no parameter {unknown_params[0]}")
    options = {
        name: _convert_parameter(text, type_hints[name], args)
        for name, text in args.set
    }
    if "out_dir" in type_hints:
        options["out_dir"] = args.out
    result = job(spark, args.data, **options)
    if args.result:
        result = VersionedTable(_at(args.result)).replace(result)
    result.show(args.show)


def _publish(args: argparse.Namespace) -> None:
    topic = _build_topic(args)
    if isinstance(topic, FolderTopic):
        topic.create_if_missing(args.partitions)
    publish_files(
        _at(args.files), topic, _at(args.reports) / "set_aside", args.by_event_time
    )


def _sync(args: argparse.Namespace) -> None:
    if (args.add_field or args.follow_schema or args.schema) and args.target.startswith(
        "jdbc:"
    ):
        raise SystemExit(
            "only a Parquet target can have other columns than the user table's"
        )
    if bool(args.schema) != bool(args.key):
        raise SystemExit("--schema and --key go together")
    topic = _build_topic(args)
    loader = _build_loader(args)
    checkpoint = _at(args.checkpoint)
    if args.staging:
        job = StagedSync(
            loader, checkpoint, _at(args.staging), partitions=topic.partition_count()
        )
    elif args.lookup:
        job = TopicLookupSync(
            loader, checkpoint, partial(_at(args.lookup).read, USER_LOOKUP_SCHEMA)
        )
    elif args.add_field:
        job = SchemaWideningSync(loader, checkpoint, args.add_field)
    else:
        job = (SchemaEvolutionSync if args.follow_schema else TopicSync)(
            loader, checkpoint
        )
    _run_stream(
        job.in_offset_order() if args.offset_order else job, topic.read_stream(), args
    )


def _build_loader(args: argparse.Namespace) -> Loader:
    if args.schema:
        layout = TableLayout(args.schema, args.key, args.insert_only, args.event_time)
        target = KeyedTable(_at(args.target), layout.key, layout.schema)
        return Loader(target, _at(args.reports), layout=layout, on_error=args.on_error)
    target = _build_target(args)
    loader_cls = DatabaseLoader if isinstance(target, DatabaseTable) else Loader
    return loader_cls(target, _at(args.reports), on_error=args.on_error)


def _publish_and_sync(args: argparse.Namespace) -> None:
    _publish(args)
    _sync(args)


def _ingest(args: argparse.Namespace) -> None:
    _run_stream(
        FileIngest(_at(args.out), _at(args.checkpoint)),
        watch_files(_at(args.files), args.files_per_batch),
        args,
    )


def _archive(args: argparse.Namespace) -> None:
    _run_stream(
        TopicArchive(_at(args.out), _at(args.checkpoint)),
        _build_topic(args).read_stream(),
        args,
    )


def _show(args: argparse.Namespace) -> None:
    _build_target(args).read().show(args.show, truncate=False)


def _run_stream(job: StreamingJob, stream: DataFrame, args: argparse.Namespace) -> None:
    job.run(
        stream,
        AVAILABLE_NOW_TRIGGER if args.catch_up else {"processingTime": args.every},
    )


def _at(path: str) -> Location:
    return Location(SparkSession.active(), path)


def _build_topic(args: argparse.Namespace) -> Topic:
    if not args.kafka:
        return FolderTopic(_at(args.topic))
    spark = SparkSession.active()
    return KafkaTopic(
        spark,
        args.kafka,
        args.topic,
        args.group,
        args.records_per_batch,
        args.kafka_properties,
    )


def _build_target(args: argparse.Namespace) -> Target:
    if args.target.startswith("jdbc:"):
        return DatabaseTable(
            Database(SparkSession.active(), args.target, args.jdbc_properties),
            args.table,
        )
    return KeyedTable(_at(args.target), args.key or "user_id")


def _convert_parameter(
    text: str, param_type: typing.Any, args: argparse.Namespace
) -> object:
    """Convert a ``--set`` value to the declared type of the job parameter."""
    if typing.get_origin(param_type) is Sequence:
        return [
            _convert_parameter(item, typing.get_args(param_type)[0], args)
            for item in text.split(",")
        ]
    if Database in typing.get_args(param_type):
        return Database(SparkSession.active(), text, args.jdbc_properties)
    if param_type is datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return param_type(text)


def _load_json_properties(path: str) -> dict[str, str]:
    return {
        name: str(value)
        for name, value in json.loads(Path(path).read_text(encoding="utf-8")).items()
    }


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    parser.add_argument(
        "--name",
        default="rowtide",
        help="the application's name, and the writer's in the metrics",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=handler)
        for option in path_options:
            sub.add_argument(
                f"--{option}",
                required=True,
                metavar="FOLDER",
                help=_PATH_OPTION_HELP[option],
            )
        return sub

    publish = add_command(
        "publish", _publish, "publish exports to the topic", "files", "reports"
    )
    sync = add_command(
        "sync",
        _sync,
        "keep the user table current from the topic",
        "checkpoint",
        "reports",
    )
    publish_and_sync = add_command(
        "publish-and-sync",
        _publish_and_sync,
        "do one after the other",
        "files",
        "checkpoint",
        "reports",
    )
    ingest = add_command(
        "ingest",
        _ingest,
        "load exports into a typed table as they land",
        "files",
        "out",
        "checkpoint",
    )
    archive = add_command(
        "archive",
        _archive,
        "archive the topic into hourly folders",
        "out",
        "checkpoint",
    )
    show = add_command("show", _show, "print rows of the user table")
    run = add_command("run", _run, "run a job on stored tables", "data")
    add_command("jobs", _list_jobs, "list the jobs that run on stored tables")

    for sub in (publish, sync, publish_and_sync, archive):
        sub.add_argument(
            "--topic", required=True, help="a folder, or with --kafka the topic's name"
        )
        sub.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
        sub.add_argument(
            "--kafka-properties",
            metavar="JSON_FILE",
            type=_load_json_properties,
            default={},
            help="client settings",
        )
        sub.add_argument(
            "--group", default="rowtide", help="the prefix of the Kafka consumer group"
        )
        sub.add_argument(
            "--records-per-batch",
            type=int,
            help="the most Kafka records in one micro-batch",
        )
    for sub in (publish, publish_and_sync):
        sub.add_argument(
            "--partitions",
            type=int,
            default=24,
            help="the partitions of a new folder topic",
        )
        sub.add_argument(
            "--by-event-time",
            action="store_true",
            help="publish by event time, not in file order",
        )
    for sub in (sync, publish_and_sync, show):
        sub.add_argument("--target", required=True, help="a folder or a JDBC URL")
        sub.add_argument(
            "--table", default="enriched_user", help="the table's name in a database"
        )
        sub.add_argument(
            "--key",
            action="append",
            metavar="COLUMN",
            help="a key column of a table other than users",
        )
    for sub in (sync, publish_and_sync, show, run):
        sub.add_argument(
            "--jdbc-properties",
            metavar="JSON_FILE",
            type=_load_json_properties,
            default={},
            help="credentials",
        )
    for sub in (sync, publish_and_sync, ingest, archive):
        sub.add_argument(
            "--every",
            default=EVERY_MINUTE_TRIGGER["processingTime"],
            help="the time between commits",
        )
        sub.add_argument(
            "--catch-up",
            action="store_true",
            help="process what is there now, then stop",
        )
    for sub in (sync, publish_and_sync):
        sub.add_argument(
            "--on-error",
            choices=("quarantine", "fail"),
            default="quarantine",
            help="for refused changes",
        )
        sub.add_argument(
            "--offset-order",
            action="store_true",
            help="go by offsets alone, not by record times",
        )
        sub.add_argument(
            "--insert-only",
            action="append",
            default=[],
            metavar="COLUMN",
            help="kept by updates",
        )
        sub.add_argument(
            "--event-time", metavar="COLUMN", help="says when a change happened"
        )
        mode_group = sub.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--schema",
            metavar="COLUMNS",
            help="sync a table of these typed columns, not users",
        )
        mode_group.add_argument(
            "--lookup",
            metavar="FOLDER",
            help="enrich from this Parquet table of profile versions",
        )
        mode_group.add_argument(
            "--staging",
            metavar="FOLDER",
            help="apply each minute by event time, through this table",
        )
        mode_group.add_argument(
            "--add-field",
            action="append",
            metavar="NAME",
            help="widen the target by this field",
        )
        mode_group.add_argument(
            "--follow-schema",
            action="store_true",
            help="follow added, renamed and retyped fields",
        )
    for sub in (show, run):
        sub.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )

    ingest.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    run.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    run.add_argument(
        "--out",
        metavar="FOLDER",
        help="where the job writes; a temporary folder if not given",
    )
    run.add_argument(
        "--result", metavar="FOLDER", help="also store the job's result here"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="NAME=VALUE",
        help="a parameter",
    )
    return parser
