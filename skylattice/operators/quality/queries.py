"""Quality checks over a data directory's ``flight_csv_lines`` and ``flight_history`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.quality import audit, conflicts, csv_lines
from skylattice.plans.folders import new_shared_path
from skylattice.sources.tables import read_table


def flight_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw CSV lines that fail flight schema validation, with their location and reason."""
    return csv_lines.get_rejected_lines(read_table(spark, data_dir, "flight_csv_lines"))


def flight_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each raw CSV file."""
    return csv_lines.infer_column_types(read_table(spark, data_dir, "flight_csv_lines"))


def flight_quality_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid flights separately under ``output`` and count violations per rule."""
    flights = read_table(spark, data_dir, "flight_history")
    return audit.audit_flights(flights, output or new_shared_path(spark, "audit"))


def refiled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and revised records by carrier and month."""
    return conflicts.count_duplicate_flights(
        read_table(spark, data_dir, "flight_history")
    )


def route_distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport pairs with conflicting or invalid distances, and their most common distance."""
    return conflicts.find_distance_conflicts(
        read_table(spark, data_dir, "flight_history")
    )
