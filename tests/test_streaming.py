"""Streaming job tests. Each input batch uses a new job instance, which also exercises restarts."""

import os
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skylattice.sources.landing import stream_lines, stream_parquet
from skylattice.sources.schemas import BOOK_LINE_SCHEMA, FLIGHT_SCHEMA, REPORT_SCHEMA
from skylattice.streaming.aircraft_sessions import AircraftSessionsJob
from skylattice.streaming.flight_load import FlightIngestionJob
from skylattice.streaming.flight_matching import FlightMatchingJob, match_reports
from skylattice.streaming.report_archive import ReportArchiveJob
from skylattice.streaming.totals import (
    AirportDegreesJob,
    KeywordCountsJob,
    MonthlyTrafficJob,
)
from tests.compare import assert_rows, collect_rows
from tests.tables import make_arrow_table, make_flight, frame, search_words

ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_at(hours):
    return datetime(2004, 12, 31, 12) + timedelta(hours=hours)


def make_report(report_id, kind, reported_at, received_at=None, **overrides):
    timestamps = {"reported_at": reported_at, "received_at": received_at or reported_at}
    defaults = make_flight("A", "B", uniquecarrier="X", flightnum=1, tailnum="T")
    return {"report_id": report_id, "kind": kind, **timestamps, **defaults, **overrides}


def inject_failure_after_write(job):
    """Make the job fail after writing a batch but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    job.store = store_and_fail
    return job


@pytest.fixture
def feed(spark, tmp_path):
    """Write rows to the landing directory and run a new job, optionally after a simulated crash."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    file_ids = count()

    def write_and_process(job_factory, schema, rows, crash_first=False):
        pq.write_table(
            make_arrow_table(rows, schema), landing_dir / f"{next(file_ids)}.parquet"
        )
        stream = stream_parquet(spark, str(landing_dir), schema)
        if crash_first:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                inject_failure_after_write(
                    job_factory(spark, f"{tmp_path}/job")
                ).catch_up(stream)
        job = job_factory(spark, f"{tmp_path}/job")
        job.catch_up(stream)
        return job.result()

    return write_and_process


def test_monthly_traffic_includes_late_rows_and_recovers_from_crash(feed):
    first_result = feed(
        MonthlyTrafficJob,
        FLIGHT_SCHEMA,
        [make_flight("A", "B", distance=5)],
        crash_first=True,
    )
    assert_rows(first_result, [("A", 2004, 1, 1, 5), ("B", 2004, 1, 1, 5)])
    late_flights = [
        make_flight("A", "A", distance=1),
        make_flight(None, None, year=1990),
    ]
    assert_rows(
        feed(MonthlyTrafficJob, FLIGHT_SCHEMA, late_flights),
        [("A", 2004, 1, 3, 7), ("B", 2004, 1, 1, 5), (None, 1990, 1, 2, 0)],
    )


def test_raises_when_tables_exist_without_checkpoint(feed, tmp_path):
    (tmp_path / "job" / "totals").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        feed(MonthlyTrafficJob, FLIGHT_SCHEMA, [make_flight("A", "B")])


def test_degree_ratio_is_null_until_both_degrees_are_nonzero(feed):
    first_result = feed(
        AirportDegreesJob,
        FLIGHT_SCHEMA,
        [make_flight("A", "B"), make_flight("A", "B"), make_flight("C", None)],
    )
    assert_rows(first_result, [("A", 0, 2, None), ("B", 2, 0, None)])
    second_result = feed(AirportDegreesJob, FLIGHT_SCHEMA, [make_flight("B", "A")])
    assert_rows(second_result, [("A", 1, 2, 0.5), ("B", 2, 1, 2.0)])


def test_keyword_counts_handle_out_of_order_lines(spark, feed):
    job_factory = partial(
        KeywordCountsJob, search_words=search_words(spark, "Año", "año", "", None)
    )
    feed(
        job_factory,
        BOOK_LINE_SCHEMA,
        [{"book_id": 1, "line_no": 9, "line": "año  AÑO, 17"}],
    )
    result = feed(
        job_factory, BOOK_LINE_SCHEMA, [{"book_id": 1, "line_no": 2, "line": "ano año"}]
    )
    assert collect_rows(result) == [(1, "año", 3, 2)]


def test_archive_deduplicates_reports_and_preserves_all_columns(spark, feed):
    on_time_report = make_report(1, "departure", timestamp_at(0), timestamp_at(1))
    late_report = make_report(
        2, "correction", timestamp_at(0), timestamp_at(1) + ONE_MICROSECOND, origin=None
    )
    future_report = make_report(
        3, "arrival", timestamp_at(30_000), timestamp_at(29_000)
    )
    feed(ReportArchiveJob, REPORT_SCHEMA, [on_time_report, on_time_report])
    feed(ReportArchiveJob, REPORT_SCHEMA, [future_report], crash_first=True)
    feed(ReportArchiveJob, REPORT_SCHEMA, [])
    archive = feed(
        ReportArchiveJob, REPORT_SCHEMA, [late_report, on_time_report, future_report]
    )
    reports = collect_rows(
        frame(spark, [on_time_report, late_report, future_report], REPORT_SCHEMA)
    )
    assert_rows(archive, [(*row, row[0] == 2) for row in reports])


def test_growing_archive_bounds_directory_scans_and_deduplicates_old_reports(
    spark, tmp_path
):
    archive = ReportArchiveJob(spark, str(tmp_path), [])
    directory_counts = []
    first_report = make_report(0, "departure", timestamp_at(0))
    for batch_id in range(36):
        batch_df = frame(
            spark,
            [
                first_report,
                make_report(batch_id, "departure", timestamp_at(6 * batch_id)),
            ],
            REPORT_SCHEMA,
        )
        files = archive.earlier_reports(
            batch_id, archive.add(batch_df, batch_id)
        ).inputFiles()
        directory_counts.append(len({path.split("/attempt")[0] for path in files}))
    assert max(directory_counts[18:]) <= max(directory_counts[:18]) + 3
    assert_rows(archive.result().select("report_id"), zip(range(36)))


@pytest.mark.usefixtures("large_data_plans")
def test_matching_distributes_skewed_join_key_across_partitions(spark):
    skewed_rows = [
        make_report(n, "arrival" if n % 2 else "departure", timestamp_at(n / 100))
        for n in range(80)
    ]
    reports = frame(spark, skewed_rows, REPORT_SCHEMA).selectExpr("*", "0 AS day")
    matches = match_reports(reports, reports).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = matches.collect()
    assert_rows(
        [row[:2] for row in rows],
        [(a, b) for a in range(0, 80, 2) for b in range(a + 1, 80, 2)],
    )
    assert len({row.task for row in rows}) == 8


def test_late_report_completes_match(feed):
    first_batch = [
        make_report(1, "departure", timestamp_at(0)),
        make_report(2, "arrival", timestamp_at(24), flightnum=2),
        make_report(3, "departure", timestamp_at(0), flightnum=None),
    ]
    assert_rows(
        feed(FlightMatchingJob, REPORT_SCHEMA, first_batch),
        [(1, None, None), (3, None, None)],
    )
    second_batch = [
        *first_batch,
        make_report(4, "arrival", timestamp_at(24)),
        make_report(5, "arrival", timestamp_at(1) - ONE_MICROSECOND),
        make_report(6, "arrival", timestamp_at(24) + ONE_MICROSECOND),
        make_report(7, "arrival", timestamp_at(0) - ONE_MICROSECOND),
        make_report(8, "departure", timestamp_at(0), flightnum=2),
        make_report(9, "arrival", timestamp_at(0), flightnum=None),
    ]
    assert_rows(
        feed(FlightMatchingJob, REPORT_SCHEMA, second_batch, crash_first=True),
        [(1, 4, 1440), (1, 5, 59), (3, None, None), (8, 2, 1440)],
    )


def test_late_report_merges_two_sessions(feed):
    next_session_start = timestamp_at(18) + ONE_MICROSECOND
    first_batch = [
        make_report(1, "departure", timestamp_at(0)),
        make_report(2, "arrival", timestamp_at(12)),
        make_report(3, "arrival", next_session_start),
    ]
    assert feed(AircraftSessionsJob, REPORT_SCHEMA, first_batch).count() == 3
    ignored_reports = [
        make_report(5, "correction", timestamp_at(15)),
        make_report(6, "arrival", timestamp_at(0), tailnum="UNKNOWN"),
    ]
    second_batch = [
        make_report(4, "departure", timestamp_at(6)),
        first_batch[0],
        *ignored_reports,
    ]
    assert_rows(
        feed(AircraftSessionsJob, REPORT_SCHEMA, second_batch, crash_first=True),
        [
            ("T", timestamp_at(0), timestamp_at(12), 2, 1),
            ("T", next_session_start, next_session_start, 0, 1),
        ],
    )


def test_ingests_files_exactly_once_with_per_file_headers(spark, tmp_path):
    def with_file_basename(df):
        return df.selectExpr("substring_index(file, '/', -1)", "* EXCEPT (file)")

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = stream_lines(spark, str(landing_dir))
    job_factory = partial(FlightIngestionJob, spark, f"{tmp_path}/job")
    # The malformed lines are synthetic test data.
    (landing_dir / "a.csv").write_text(
        "Year,Distance\n2003,5\n\nYear,Distance\n2003,5.0\n"
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        inject_failure_after_write(job_factory()).catch_up(stream)
    (landing_dir / "b.csv").write_text("DISTANCE,Remark,YEAR\r\n7,x,NA\r\n7\r\n")
    os.utime(landing_dir / "b.csv", (86_400, 86_400))
    for _ in range(3):
        job_factory().catch_up(stream)

    job = job_factory()
    flights = with_file_basename(
        job.result().select("file", "year", "month", "distance")
    )
    assert_rows(flights, [("a.csv", 2003, None, 5), ("b.csv", None, None, 7)])
    assert_rows(
        with_file_basename(job.rejects()),
        [
            ("a.csv", "2003,5.0", "bad_integer", "distance"),
            ("b.csv", "7", "too_few_fields", None),
        ],
    )
    assert_rows(
        with_file_basename(job.loaded_files().drop("header")),
        [("a.csv", 0), ("b.csv", 1)],
    )


def test_applies_file_header_across_input_splits(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "large.csv").write_text(
        "\n".join(["Distance", *map(str, range(2000))])
    )
    job = FlightIngestionJob(spark, f"{tmp_path}/job")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        job.catch_up(stream_lines(spark, str(landing_dir)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(job.result().select("distance"), zip(range(2000)))
