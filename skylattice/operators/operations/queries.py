"""Operational statistics over a data directory's ``flight_history`` and ``flight_reports``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.operations import (
    connections,
    history,
    itineraries,
    late_model,
    punctuality,
    status,
)
from skylattice.plans.folders import new_shared_path
from skylattice.sources.tables import read_table

FIRST_SCORED_DAY = date(2004, 10, 1)

_GRAPH_COLUMN_MAPPING = {"origin": "src", "dest": "dst"}


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's monthly cancellations, diversions, on-time share and arrival delay."""
    return punctuality.carrier_scorecard(read_table(spark, data_dir, "flight_history"))


def carrier_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the delay minutes of late arrivals by carrier and cause."""
    return punctuality.delay_causes(read_table(spark, data_dir, "flight_history"))


def aircraft_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often an arrival delay propagates to the next departure, by carrier and airport."""
    return punctuality.delay_carryover(read_table(spark, data_dir, "flight_history"))


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's scheduled connections with a layover of 45 to 180 minutes."""
    return connections.count_connections(read_table(spark, data_dir, "flight_history"))


def fastest_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's fastest scheduled itinerary from the busiest airport to every other one."""
    return itineraries.fastest_itineraries(
        read_table(spark, data_dir, "flight_history")
    )


def flight_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported flight's latest status, destination and delays after corrections."""
    return status.get_latest_status(read_table(spark, data_dir, "flight_reports"))


def flight_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge live reports into the flight history, write the result and flag the changes."""
    flights = read_table(spark, data_dir, "flight_history")
    reports = read_table(spark, data_dir, "flight_reports")
    merged = history.write_merged_history(
        flights, reports, output or new_shared_path(spark, "history")
    )
    return merged.withColumnsRenamed(_GRAPH_COLUMN_MAPPING)


def late_arrival_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a late-arrival model on flights before October 2004, then score the rest."""
    flights = late_model.completed_flights(
        read_table(spark, data_dir, "flight_history")
    )
    is_holdout = flights["date"] >= FIRST_SCORED_DAY
    path = output or new_shared_path(spark, "late-model")
    late_model.train(flights.filter(~is_holdout), path)
    scored = late_model.score(flights.filter(is_holdout), path).withColumnsRenamed(
        _GRAPH_COLUMN_MAPPING
    )
    return scored.select(
        "date",
        "uniquecarrier",
        "flightnum",
        "src",
        "dst",
        "crsdeptime",
        "late",
        "probability",
    )
