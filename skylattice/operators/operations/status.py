"""Derive the latest status of each flight from its live reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, max_by, struct, when

from skylattice.sources.schemas import FLIGHT_KEY


def reported_value(name: str) -> Column:
    """Build an aggregate that selects a column's highest-priority non-null value for a flight.

    Corrections take precedence over other report kinds regardless of timestamp. Ties are broken by
    the latest ``reported_at``, then the highest ``report_id``, so out-of-order or duplicate
    delivery does not affect the result.
    """
    priority = struct(col("kind") == "correction", "reported_at", "report_id")
    return max_by(name, when(isnotnull(name), priority)).alias(name)


def get_latest_status(reports: DataFrame) -> DataFrame:
    """Return one row per flight with its latest status.

    The columns are the flight key and ``status, corrected, as_of, dest, depdelay, arrdelay``.
    ``status`` is the kind of the latest non-correction report, and ``as_of`` is the timestamp of
    the latest report of any kind. Destination and delays are resolved by ``reported_value``.
    Reports with a null in the flight key are dropped.
    """
    sort_key = struct("reported_at", "report_id")
    is_correction = col("kind") == "correction"
    return (
        reports.dropna(subset=FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY)
        .agg(
            max_by("kind", when(~is_correction, sort_key)).alias("status"),
            bool_or(is_correction).alias("corrected"),
            F.max("reported_at").alias("as_of"),
            *map(reported_value, ("dest", "depdelay", "arrdelay")),
        )
    )
