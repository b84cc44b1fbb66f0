"""Match departure reports with arrival reports, including late and out-of-order ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skylattice.plans.skew import get_rows_per_slice, skew_join
from skylattice.sources.batch_table import DayPartitionedTable
from skylattice.sources.schemas import FLIGHT_KEY
from skylattice.streaming.job import StreamJob
from skylattice.streaming.report_archive import ReportArchiveJob

_MATCH_SCHEMA = "departure_id bigint, arrival_id bigint, minutes_apart int, day int"


class FlightMatchingJob(StreamJob):
    """Pairs each departure with every arrival of the same flight reported 0 to 24 hours later.

    A stream-stream outer join requires a watermark and would drop reports that are days late.
    Instead, each batch's new reports are joined with each other and with archived reports from the
    same and adjacent days. Each pair is emitted once, in the batch that delivers its second report.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._archive = ReportArchiveJob(spark, folder, FLIGHT_KEY)
        self._matches = DayPartitionedTable(
            spark, f"{folder}/matches", StructType.fromDDL(_MATCH_SCHEMA)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter("kind IN ('departure', 'arrival')")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_days = self._archive.add(batch, batch_id)
        days = {day + offset for day in batch_days for offset in (-1, 0, 1)}
        new_df = self._archive.new_reports(batch_id)
        archived_df = self._archive.earlier_reports(batch_id, days)
        matches = match_reports(new_df, new_df.union(archived_df)).union(
            match_reports(archived_df, new_df)
        )
        self._matches.append(matches, batch_id, days)

    def result(self) -> DataFrame:
        """Return ``departure_id, arrival_id, minutes_apart``; unmatched departures get nulls."""
        last_batch_id = self._matches.last_batch()
        departures = self._archive.reports(last=last_batch_id).filter(
            "kind = 'departure'"
        )
        matches = self._matches.read(last=last_batch_id).drop("day")
        return departures.selectExpr("report_id AS departure_id").join(
            matches, "departure_id", "left"
        )


def match_reports(departure_source: DataFrame, arrival_source: DataFrame) -> DataFrame:
    """Return the matches between two sets of deduplicated reports, with the arrival ``day``.

    Reports are joined on flight key and day. Hot keys are split into tiles to mitigate skew.
    """
    departures = departure_source.filter("kind = 'departure'").selectExpr(
        *FLIGHT_KEY,
        "report_id AS departure_id",
        "reported_at AS departed_at",
        "explode(array(day, day + 1)) AS day",
    )
    arrivals = arrival_source.filter("kind = 'arrival'").selectExpr(
        *FLIGHT_KEY, "report_id AS arrival_id", "reported_at AS arrived_at", "day"
    )
    tile_size = math.isqrt(get_rows_per_slice(arrivals.sparkSession))
    return (
        skew_join(departures, arrivals, [*FLIGHT_KEY, "day"], tile_size)
        .filter(
            "arrived_at - departed_at BETWEEN INTERVAL '0' HOUR AND INTERVAL '24' HOUR"
        )
        .selectExpr(
            "departure_id",
            "arrival_id",
            "int((arrived_at - departed_at) div INTERVAL '1' MINUTE) AS minutes_apart",
            "day",
        )
    )
