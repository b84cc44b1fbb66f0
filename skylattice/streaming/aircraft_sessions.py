"""Sessionize each aircraft's streaming reports by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from skylattice.sources.batch_table import BatchTable, UpsertTable
from skylattice.sources.schemas import UNKNOWN_AIRCRAFT
from skylattice.streaming.job import StreamJob
from skylattice.streaming.report_archive import ReportArchiveJob

MAX_GAP_HOURS = 6

_SESSION_SCHEMA = """tailnum string, first_report timestamp_ntz, last_report timestamp_ntz,
               departures bigint, arrivals bigint"""


class AircraftSessionsJob(StreamJob):
    """Sessionizes departure and arrival reports; a gap of over six hours starts a new session.

    A late report may bridge two sessions, so no session is ever final. Each batch writes sessions
    for its own reports, and the table merges those that overlap or fall within the maximum gap.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._archive = ReportArchiveJob(spark, folder, ["tailnum"])
        self._sessions = UpsertTable(
            BatchTable(spark, f"{folder}/sessions", _SESSION_SCHEMA), _merge_sessions
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            f"kind IN ('departure', 'arrival') AND tailnum != '{UNKNOWN_AIRCRAFT}'"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._archive.store(batch, batch_id)
        self._sessions.upsert(
            sessionize_reports(self._archive.new_reports(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        """Return all sessions, including open ones.

        Columns: ``tailnum, first_report, last_report, departures, arrivals``.
        """
        return self._sessions.read()


def sessionize_reports(reports: DataFrame) -> DataFrame:
    """Group deduplicated reports into sessions.

    Reports in the same six-hour bucket always share a session. Pre-aggregating by bucket leaves at
    most four rows per aircraft per day, regardless of its report count.
    """
    time_bucket = [
        expr("date(reported_at)"),
        expr(f"hour(reported_at) div {MAX_GAP_HOURS}"),
    ]
    return _merge_sessions(
        reports.groupBy("tailnum", *time_bucket).agg(
            F.min("reported_at").alias("first_report"),
            F.max("reported_at").alias("last_report"),
            expr("count_if(kind = 'departure') AS departures"),
            expr("count_if(kind = 'arrival') AS arrivals"),
        )
    )


def _merge_sessions(parts: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``MAX_GAP_HOURS`` apart."""
    window = Window.partitionBy("tailnum").orderBy("first_report")
    previous_end = F.max("last_report").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_report") - previous_end > expr(
        f"INTERVAL '{MAX_GAP_HOURS}' HOUR"
    )
    return (
        parts.withColumn("rested", exceeds_gap)
        .withColumn("session", count_if("rested").over(window))
        .groupBy("tailnum", "session")
        .agg(
            F.min("first_report").alias("first_report"),
            F.max("last_report").alias("last_report"),
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
        )
        .drop("session")
    )
