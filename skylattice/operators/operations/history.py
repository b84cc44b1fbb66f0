"""Upsert live reports into the flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, struct, when

from skylattice.operators.operations.status import reported_value
from skylattice.plans.lineage import materialize_as_parquet, materialize
from skylattice.sources.schemas import FLIGHT_COLUMNS, FLIGHT_KEY

_VALUE_COLUMNS = [name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY]


def merge_reports(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert ``reports`` into ``flights`` on the flight key and return all records.

    Each column takes its ``reported_value``, falling back to the existing value if that is null.
    ``change`` is ``inserted``, ``updated`` or ``unchanged``. The merge is idempotent, and reports
    with a null key column are ignored.
    """
    join_keys = list(FLIGHT_KEY)
    reported_values = struct(*map(reported_value, _VALUE_COLUMNS)).alias("reported")
    updates = materialize(
        reports.dropna(subset=join_keys).groupBy(*join_keys).agg(reported_values)
    )
    merged_columns = {
        name: coalesce(f"reported.{name}", name).alias(name) for name in _VALUE_COLUMNS
    }
    is_unchanged = struct(*merged_columns.values()) == struct(*_VALUE_COLUMNS)
    existing_flights = (
        flights.join(updates.for_join(), join_keys, "left")
        .withColumn(
            "change",
            when(isnull("reported") | is_unchanged, "unchanged").otherwise("updated"),
        )
        .select(*(merged_columns.get(name, name) for name in FLIGHT_COLUMNS), "change")
    )
    matched_keys = (
        flights.select(*join_keys)
        .join(updates.for_join(), join_keys, "semi")
        .distinct()
    )
    new_flights = updates.frame.join(matched_keys, join_keys, "anti")
    return existing_flights.unionByName(
        new_flights.selectExpr(*join_keys, "reported.*", "'inserted' AS change")
    )


def write_merged_history(
    flights: DataFrame, reports: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the merged history; ``output_dir`` can then be used as a data directory.

    Reports with a null key column are deduplicated and written to ``output_dir/quarantine``.
    """
    invalid_reports = reports.filter(
        " OR ".join(f"{name} IS NULL" for name in FLIGHT_KEY)
    )
    invalid_reports.distinct().write.parquet(f"{output_dir}/quarantine")
    return materialize_as_parquet(
        merge_reports(flights, reports), f"{output_dir}/flight_history.parquet"
    )
