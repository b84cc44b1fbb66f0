"""The command line: reports, named queries and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skylattice.catalog import QUERIES
from skylattice.jobs import csv_load, flight_report, graph_report, text_report
from skylattice.jobs.sections import print_table
from skylattice.plans.folders import intermediates_released
from skylattice.session import build_session
from skylattice.sources import schemas
from skylattice.sources.landing import UNLIMITED_FILE_AGE, stream_lines, stream_parquet
from skylattice.streaming.aircraft_sessions import AircraftSessionsJob
from skylattice.streaming.flight_load import FlightIngestionJob
from skylattice.streaming.flight_matching import FlightMatchingJob
from skylattice.streaming.report_archive import ReportArchiveJob
from skylattice.streaming.totals import (
    AirportDegreesJob,
    KeywordCountsJob,
    MonthlyTrafficJob,
)

# Maps each job name to its class and input Parquet schema; None means the job reads text files.
STREAM_JOBS = {
    "flight-load": (FlightIngestionJob, None),
    "monthly-traffic": (MonthlyTrafficJob, schemas.FLIGHT_SCHEMA),
    "airport-degrees": (AirportDegreesJob, schemas.NETWORK_SCHEMA),
    "keyword-watch": (KeywordCountsJob, schemas.BOOK_LINE_SCHEMA),
    "report-archive": (ReportArchiveJob, schemas.REPORT_SCHEMA),
    "flight-matching": (FlightMatchingJob, schemas.REPORT_SCHEMA),
    "aircraft-sessions": (AircraftSessionsJob, schemas.REPORT_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    if args.command == "query" and args.store and not _accepts_output_path(args.name):
        parser.error(
            f"{args.name} stores no tables of its own; use --output for its result"
        )
    if args.command == "stream" and (args.job == "keyword-watch") != bool(
        args.search_words
    ):
        parser.error("--search-words is needed by keyword-watch, and only there")

    spark = build_session(f"skylattice {args.command}", args.master)
    with intermediates_released(spark):
        result_df = args.run(spark, args)
        if args.output:
            result_df.write.parquet(args.output)
        elif args.command == "load-csv":
            print_table(
                "Loaded columns", result_df.columns, result_df.toLocalIterator()
            )
        elif args.command in ("query", "stream"):
            result_df.show(truncate=60)


def _accepts_output_path(query_name: str) -> bool:
    return "output" in inspect.signature(QUERIES[query_name]).parameters


def _run_flight_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return flight_report.run(
        spark, args.path, multiline=args.multiline, rejects=args.rejects
    )


def _run_graph_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return graph_report.run(
        spark, args.path, multiline=args.multiline, rejects=args.rejects
    )


def _run_text_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return text_report.run(spark, args.path, args.keyword)


def _run_csv_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return csv_load.run(spark, args.path, args.folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {"output": args.store} if args.store else {}
    return QUERIES[args.name](spark, args.data_dir, **options)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class, schema = STREAM_JOBS[args.job]
    static_dfs = [spark.read.parquet(args.search_words)] if args.search_words else []
    job = job_class(spark, args.folder, *static_dfs)
    source_limits = (args.files_per_batch, args.max_file_age)
    if schema is None:
        stream_df = stream_lines(spark, args.landing, *source_limits)
    else:
        stream_df = stream_parquet(spark, args.landing, schema, *source_limits)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    return job.result()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skylattice", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str, handler: object, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, handler, summary in (
        (
            "flight-report",
            _run_flight_report,
            "route, month and week statistics of CSV files",
        ),
        ("graph-report", _run_graph_report, "airport graph analytics of CSV files"),
    ):
        report_parser = add_command(name, handler, summary)
        report_parser.add_argument("path", help="flight CSV file, folder or pattern")
        report_parser.add_argument(
            "--multiline", action="store_true", help="allow line ends in quotes"
        )
        report_parser.add_argument(
            "--rejects", help="new folder for damaged lines and their reasons"
        )

    text_parser = add_command(
        "text-report", _run_text_report, "line, token and keyword counts of text files"
    )
    text_parser.add_argument("path", help="UTF-8 text file, folder or pattern")
    text_parser.add_argument("keyword")

    load_parser = add_command(
        "load-csv", _run_csv_load, "load CSV files into one table with inferred types"
    )
    load_parser.add_argument("path", help="CSV file, folder or pattern")
    load_parser.add_argument(
        "folder", help="new folder for the table and the quarantine"
    )

    query_parser = add_command(
        "query", _run_query, "run a named query on a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--store", help="folder for the tables or saved progress of the query"
    )

    stream_parser = add_command(
        "stream", _run_stream, "keep a result up to date as files land in a folder"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("landing", help="folder that files are delivered to")
    stream_parser.add_argument(
        "folder", help="the job's checkpoint and tables; reuse it to resume"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--max-file-age",
        default=UNLIMITED_FILE_AGE,
        help="forget and skip older files, such as '30d'",
    )
    stream_parser.add_argument(
        "--search-words", help="Parquet table with a word column"
    )
    return parser
