"""Airline on-time analytics on Spark: clean flight records, answer questions, look up results."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally import catalog
from airtally.jobs import batch, incremental, ingest, loader, serving
from airtally.plans import deliveries
from airtally.plans.flights import parse_flights
from airtally.plans.punctuality import TOP_N
from airtally.plans.trips import TRIP_YEAR
from airtally.queries import get_all_queries
from airtally.schema import (
    CSV_POSITIONS,
    ROUTE_FIELDS,
    TRIP_REQUEST_SCHEMA,
    ColumnTypes,
    to_ddl,
)
from airtally.session import build_session
from airtally.sources.filesystem import stream_parquet
from airtally.sources.lines import read_lines, stream_lines
from airtally.sources.tables import ParquetTable, TableStore
from airtally.sources.topic import open_topic
from airtally.streaming import changes, delays, monitoring, questions
from airtally.streaming.ingest import start_archive_ingest, start_flight_ingest
from airtally.streaming.requests import start_trip_answers
from airtally.streaming.runner import StreamOptions, await_queries

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50

# Arguments shared by multiple subcommands.
_COMMON_ARGUMENTS = {
    "source": {
        "help": "input folder, or a Parquet table that holds its files or lines"
    },
    "output": {"help": "folder in which the job replaces its own subfolders"},
    "questions": {"nargs": "+", "choices": ("all", *catalog.QUESTION_NAMES)},
    "--store": {
        "required": True,
        "help": "serving tables: a folder or cassandra://KEYSPACE",
    },
    "--pattern": {
        "help": "read only the files whose names match, such as '*2008*.txt'"
    },
    "--keep-names": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "write a subfolder for each cleaned file, which publish and merge need (default)",
    },
    "-n": {
        "type": int,
        "default": TOP_N,
        "help": "length of rankings (default: %(default)s)",
    },
    "--year": {
        "type": int,
        "default": TRIP_YEAR,
        "help": "year of trips (default: %(default)s)",
    },
}
_TOPIC_HELP = "kafka://BROKERS/NAME, or a folder standing in for the topic"

# Streaming jobs for the `watch` command, grouped by source type.
_FOLDER_JOBS = ("flight_files", "archive_deliveries", "trip_requests")
_JOBS_WITH_HISTORY = ("backfilled_routes", "delay_alerts")
_TOPIC_JOBS = {
    "deduplicated_carriers": delays.start_deduplicated_carriers,
    "daily_airports": delays.start_daily_airports,
    "carrier_quantiles": delays.start_carrier_quantiles,
    "ranking_changes": changes.start_ranking_changes,
    "feed_health": monitoring.start_feed_health,
    "feed_activity": monitoring.start_feed_activity,
}


class UsageError(Exception):
    """Raised when arguments parse successfully but form an invalid combination."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    try:
        return args.run(build_session(f"airtally {args.command}"), args) or 0
    except UsageError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *common_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in common_args:
            subparser.add_argument(argument, **_COMMON_ARGUMENTS[argument])
        return subparser

    subparser = add_command("ingest", _run_ingest, "source", "output", "--keep-names")
    subparser.add_argument("--positions", nargs="+", type=int, default=CSV_POSITIONS)

    subparser = add_command("extract", _run_extract, "source", "output", "--keep-names")
    subparser.add_argument(
        "positions", nargs="*", type=int, default=CSV_POSITIONS, help="from 0"
    )

    add_command("parse", _run_parse, "source", "output", "--pattern")
    add_command("quarantine", _run_quarantine, "source", "output", "--pattern")

    subparser = add_command("publish", _run_publish, "source", "--pattern")
    subparser.add_argument("topic", help=_TOPIC_HELP)
    subparser.add_argument(
        "--append", action="store_true", help="add to the messages that are there"
    )
    subparser.set_defaults(pattern=ingest.DEFAULT_PUBLISH_GLOB)

    batch_arguments = (
        "source",
        "output",
        "questions",
        "--store",
        "-n",
        "--year",
        "--pattern",
    )
    add_command("batch", _run_batch, *batch_arguments)
    add_command("merge", _run_merge, "source", "--store", "--pattern")

    subparser = add_command("load", _run_load, "source", "--store")
    subparser.add_argument("table", choices=loader.TARGET_TABLES)
    subparser.add_argument(
        "--truncate", action="store_true", help="empty the table first"
    )

    subparser = add_command(
        "stream", _run_stream, "questions", "--store", "-n", "--year"
    )
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topic", help=_TOPIC_HELP)
    source_group.add_argument(
        "--folder", help="folder in which cleaned text files arrive"
    )
    _add_stream_options(subparser)

    subparser = add_command("watch", _run_watch)
    subparser.add_argument(
        "job", choices=(*_FOLDER_JOBS, *_JOBS_WITH_HISTORY, *_TOPIC_JOBS)
    )
    subparser.add_argument(
        "source", help=f"a folder for {', '.join(_FOLDER_JOBS)}; else the topic"
    )
    subparser.add_argument("output", help="folder of the job's tables")
    subparser.add_argument("--history", help="cleaned lines from before the topic")
    _add_stream_options(subparser)

    add_command("tables", _run_tables, "--store")

    subparser = add_command("ask", _run_ask, "--store", "-n")
    subparser.add_argument("question", choices=catalog.QUESTION_NAMES)
    subparser.add_argument(
        "key", nargs="*", help="ORIGIN, or ORIGIN DEST, or X Y Z YYYY-MM-DD"
    )
    subparser.add_argument(
        "--requests", help="Parquet table of many requests, in place of one key"
    )
    subparser.add_argument(
        "--output", help="write the answers below this folder instead of showing them"
    )

    subparser = add_command("query", _run_query)
    subparser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="NAME", help="%(choices)s"
    )
    subparser.add_argument("data", help="folder of Parquet tables")
    subparser.add_argument(
        "--output", help="write the result below this folder instead of showing it"
    )
    return parser


def _add_stream_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    subparser.add_argument(
        "--interval",
        type=float,
        default=StreamOptions.interval_seconds,
        help="seconds between micro-batches (default: %(default)s)",
    )
    subparser.add_argument(
        "--idle",
        type=float,
        default=StreamOptions.idle_seconds,
        help="stop after this many seconds without input, or 'inf' (default: %(default)s)",
    )
    subparser.add_argument(
        "--drain", action="store_true", help="stop after the input that is there now"
    )
    subparser.add_argument(
        "--truncate", action="store_true", help="empty the tables at a fresh start"
    )
    subparser.add_argument(
        "--batch-limit", type=int, help="most messages or files per micro-batch"
    )
    subparser.add_argument(
        "--state-partitions", type=int, help="state stores, fixed by the first start"
    )


def _stream_options(args: Arguments) -> StreamOptions:
    return StreamOptions(
        checkpoint=args.checkpoint,
        interval_seconds=args.interval,
        idle_seconds=args.idle,
        drain=args.drain,
        truncate=args.truncate,
        state_partitions=args.state_partitions,
    )


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Convert zipped CSV files to cleaned lines."""
    _run_extraction_job(ingest.ingest_archives, spark, args)


def _run_extract(spark: SparkSession, args: Arguments) -> None:
    """Extract columns from uncompressed CSV files into cleaned lines."""
    _run_extraction_job(ingest.extract_csv_columns, spark, args)


def _run_extraction_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: Arguments
) -> None:
    extracted_df = job(spark, args.source, args.output, args.positions, args.keep_names)
    deliveries.ingest_statistics(extracted_df).show()
    deliveries.get_extraction_failures(extracted_df).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run_parse(spark: SparkSession, args: Arguments) -> None:
    """Parse cleaned lines into a typed table partitioned by year."""
    flights = ingest.build_flight_table(spark, args.source, args.output, args.pattern)
    print(f"{flights.count()} flights")


def _run_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Validate cleaned lines and quarantine the invalid ones."""
    quarantined_df = ingest.quarantine_lines(
        spark, args.source, args.output, args.pattern
    )
    quarantined_df.groupBy("faults").count().show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_publish(spark: SparkSession, args: Arguments) -> None:
    """Publish cleaned lines to the topic."""
    topic = open_topic(spark, args.topic)
    ingest.publish_lines(spark, args.source, topic, args.pattern, args.append)


def _run_batch(spark: SparkSession, args: Arguments) -> int:
    """Answer questions from cleaned lines and refresh their serving tables."""
    store = TableStore(spark, args.store)
    outcomes = batch.run_questions(
        args.questions, args.source, args.output, store, args.n, args.year, args.pattern
    )
    for outcome in outcomes:
        status = "FAILED" if outcome.error else "ok"
        print(f"{outcome.question}: {status} ({outcome.seconds:.1f} s)")
    return int(any(outcome.error for outcome in outcomes))


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge unprocessed cleaned files into the stored delay totals."""
    lines = read_lines(spark, args.source, args.pattern)
    totals_df = incremental.merge_delay_files(lines, TableStore(spark, args.store))
    totals_df.filter("new_count > 0").show(_MAX_DISPLAY_ROWS)


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Load result files into a serving table."""
    report = loader.load_result(
        TableStore(spark, args.store), args.source, args.table, args.truncate
    )
    print(f"{report.inserted} lines inserted, {report.rejected} rejected")


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Continuously update serving tables from a topic or a directory of cleaned files."""
    if args.topic:
        lines = open_topic(spark, args.topic).stream(args.batch_limit)
    else:
        lines = stream_lines(spark, args.folder, max_files=args.batch_limit)
    store = TableStore(spark, args.store)
    questions.run_questions(
        args.questions, lines, store, _stream_options(args), args.n, args.year
    )


def _run_watch(spark: SparkSession, args: Arguments) -> None:
    """Run an auxiliary streaming job that stores its tables in the output directory."""
    store = TableStore(spark, args.output)
    options = _stream_options(args)
    if (args.job in _JOBS_WITH_HISTORY) != bool(args.history):
        raise UsageError(f"--history goes with {' and '.join(_JOBS_WITH_HISTORY)}")

    def stream_messages() -> DataFrame:
        return open_topic(spark, args.source).stream(args.batch_limit)

    match args.job:
        case "flight_files":
            lines = stream_lines(spark, args.source, max_files=args.batch_limit)
            query = start_flight_ingest(lines, args.output, options)
        case "archive_deliveries":
            query = start_archive_ingest(args.source, store, options, args.batch_limit)
        case "trip_requests":
            requests = stream_parquet(
                spark, args.source, TRIP_REQUEST_SCHEMA, args.batch_limit
            )
            query = start_trip_answers(requests, store, args.output, options)
        case "backfilled_routes":
            history_df = read_lines(spark, args.history)
            query = delays.start_backfilled_routes(
                history_df, stream_messages(), store, options
            )
        case "delay_alerts":
            history_df = parse_flights(
                read_lines(spark, args.history), [*ROUTE_FIELDS, "arr_delay"]
            )
            query = delays.start_alerts(
                history_df, stream_messages(), store, args.output, options
            )
        case _:
            query = _TOPIC_JOBS[args.job](stream_messages(), store, options)
    await_queries([query], options)


def _run_tables(spark: SparkSession, args: Arguments) -> None:
    """Show control totals for the serving tables and list their outdated subdirectories."""
    store = TableStore(spark, args.store)
    serving.compute_control_totals(store).show(truncate=False)
    for table in map(store.table, catalog.SERVING_TABLES):
        for path in table.outdated_folders() if isinstance(table, ParquetTable) else ():
            print(f"outdated: {path}")


def _run_ask(spark: SparkSession, args: Arguments) -> None:
    """Look up the answer to a question in the serving tables."""
    store = TableStore(spark, args.store)
    if args.question in serving.REPORTS:
        result_df = serving.build_report(store, args.question, args.n)
    elif question := serving.LOOKUPS.get(args.question):
        schema = {"request_id": "bigint", **question.table.keys}
        result_df = serving.lookup(
            store, question, _build_request_df(spark, args, schema)
        )
    else:
        result_df = serving.plan_trips(
            store, _build_request_df(spark, args, TRIP_REQUEST_SCHEMA)
        )

    if args.output:
        result_df.write.parquet(f"{args.output}/{args.question}", mode="overwrite")
    else:
        result_df.orderBy(*result_df.columns).show(
            max(args.n, _MAX_DISPLAY_ROWS), truncate=False
        )


def _build_request_df(
    spark: SparkSession, args: Arguments, schema: ColumnTypes
) -> DataFrame:
    if args.requests:
        return spark.read.parquet(args.requests).select(*schema)
    _, *key_columns = schema
    try:
        values = [
            datetime.date.fromisoformat(text) if schema[column] == "date" else text
            for column, text in zip(key_columns, args.key, strict=True)
        ]
    except ValueError:
        raise UsageError(
            f"{args.question} needs {' '.join(key_columns).upper()}"
        ) from None
    return spark.createDataFrame([(1, *values)], to_ddl(schema))


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against a directory of Parquet tables."""
    result_df = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(f"{args.output}/{args.name}", mode="overwrite")
    else:
        result_df.show(_MAX_DISPLAY_ROWS)
