"""Archive a stream of flight reports exactly once, despite redelivery and restarts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skylattice.sources.batch_table import DayPartitionedTable
from skylattice.sources.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    REPORT_ENVELOPE_SCHEMA,
)
from skylattice.streaming.job import StreamJob, held_in_memory

LATENESS_THRESHOLD = "INTERVAL '1' HOUR"


class ReportArchiveJob(StreamJob):
    """Stores the first delivery of each ``report_id``, flagging whether it was received ``late``.

    Duplicates can arrive arbitrarily late, so the archive itself serves as the deduplication state.
    They share the same ``reported_at``, so each batch is checked only against the days of its own
    reports, and the amount read does not grow with the age of the archive.

    Jobs that use the archive only for deduplication keep just the ``flight_columns`` they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        flight_columns: Sequence[str] = FLIGHT_COLUMNS,
    ) -> None:
        super().__init__(spark, folder)
        schema = (
            StructType(
                [
                    *REPORT_ENVELOPE_SCHEMA,
                    *(FLIGHT_SCHEMA[name] for name in flight_columns),
                ]
            )
            .add("late", "boolean")
            .add("day", "integer")
        )
        self._reports = DayPartitionedTable(spark, f"{folder}/reports", schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.add(batch, batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Archive the batch's new reports and return the distinct epoch days in the batch."""
        enriched_df = batch.selectExpr(
            "*",
            f"received_at - reported_at > {LATENESS_THRESHOLD} AS late",
            "unix_date(date(reported_at)) AS day",
        )
        with held_in_memory(enriched_df) as reports:
            # Safe to collect: distinct days are bounded by the date range, not the batch size.
            days = reports.selectExpr("collect_set(day)").first()[0]
            existing_ids = self.earlier_reports(batch_id, days).select("report_id")
            new_df = reports.dropDuplicates(["report_id"]).join(
                existing_ids, "report_id", "anti"
            )
            self._reports.append(new_df, batch_id, days)
        return days

    def result(self) -> DataFrame:
        """Return the deduplicated reports with all their columns and the ``late`` flag."""
        return self.reports()

    def reports(self, last: int | None = None) -> DataFrame:
        """Return the archived reports as of batch ``last`` (default: latest)."""
        return self._reports.read(last=last).drop("day")

    def new_reports(self, batch_id: int) -> DataFrame:
        """Return the reports first seen in batch ``batch_id``, with their ``day``."""
        return self._reports.read_batch(batch_id)

    def earlier_reports(self, batch_id: int, days: Iterable[int]) -> DataFrame:
        """Return the reports issued on ``days`` and archived before batch ``batch_id``."""
        return self._reports.read(days, batch_id - 1)
