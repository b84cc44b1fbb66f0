"""Ingest flight CSV files from a landing directory into a typed table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from skylattice.operators.quality.csv_lines import (
    validate_lines,
    extract_headers_from_splits,
    with_flight_columns,
)
from skylattice.sources.batch_table import BatchTable
from skylattice.sources.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from skylattice.streaming.job import StreamJob, held_in_memory

_REJECT_COLUMNS = ("line", "reason", "bad_column")
_RECORD_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in ("file", *_REJECT_COLUMNS)),
        *FLIGHT_SCHEMA,
    ]
)


class FlightIngestionJob(StreamJob):
    """Parses lines from ``sources.landing.stream_lines`` using each file's own header.

    Files may differ in column order, casing and which columns they include. Invalid lines are kept
    with a reject reason; see ``operators.quality.csv_lines`` for the validation rules.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._files = BatchTable(spark, f"{folder}/files", "file string, header string")
        self._records = BatchTable(spark, f"{folder}/records", _RECORD_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with held_in_memory(batch) as lines:
            self._files.append(extract_headers_from_splits(lines), batch_id)
            headers = self._files.read_batch(batch_id)
            parsed = with_flight_columns(
                validate_lines(lines.select("file", "line"), headers, "file")
            )
            line_if_rejected = expr("if(reason IS NULL, NULL, line)")
            self._records.append(parsed.withColumn("line", line_if_rejected), batch_id)

    def result(self) -> DataFrame:
        """Return the loaded flights with their source ``file``."""
        return (
            self._records.read()
            .filter("reason IS NULL")
            .select("file", *FLIGHT_COLUMNS)
        )

    def rejects(self) -> DataFrame:
        """Return the rejected lines as ``file, line, reason, bad_column``."""
        return (
            self._records.read()
            .filter("reason IS NOT NULL")
            .select("file", *_REJECT_COLUMNS)
        )

    def loaded_files(self) -> DataFrame:
        """Return the fully loaded files as ``file, header, batch``."""
        return self._files.read(last=self._records.last_batch())
