"""Detect duplicate and conflicting records.

Statistics use records as is, without deduplication or validation. These checks show how much
duplicates inflate the counts and which distances are unreliable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when, xxhash64

from skylattice.plans.partitions import repartition_by_row_count
from skylattice.sources.schemas import FLIGHT_KEY


def count_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Count duplicate flight records by ``uniquecarrier, year, month``.

    The flight key is date, carrier, flight number and origin; records with a null in it are
    dropped. ``records`` is the sum of ``flights`` (distinct keys), ``exact_repeats`` (identical
    copies of a record) and ``revisions`` (additional distinct versions of a flight).

    Versions are compared by a 64-bit hash to avoid shuffling the non-key columns. Most keys are
    unique, so aggregation runs only after the shuffle, in fixed-size partitions.
    """
    value_columns = [name for name in flights.columns if name not in FLIGHT_KEY]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*value_columns, *map(isnull, value_columns)).alias("version")
    hashed_records = flights.dropna(subset=FLIGHT_KEY).select(*FLIGHT_KEY, row_hash)
    return (
        repartition_by_row_count(hashed_records, flights.count(), *FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY, "version")
        .count()
        .groupBy(*FLIGHT_KEY)
        .agg(F.sum("count").alias("records"), F.count("*").alias("versions"))
        .groupBy("uniquecarrier", "year", "month")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("flights"),
            expr("sum(records - versions) AS exact_repeats"),
            expr("sum(versions - 1) AS revisions"),
        )
    )


def find_distance_conflicts(flights: DataFrame) -> DataFrame:
    """Find airport pairs whose flights, in either direction, have conflicting or invalid distances.

    Returns ``airport_a, airport_b, flights, usual_distance, other_distances, invalid_distances``.
    ``usual_distance`` is the mode of the positive distances (the shortest on ties, null if there
    are none). ``other_distances`` counts flights with a different positive distance, and
    ``invalid_distances`` counts those with a null or non-positive distance.
    """
    is_valid = col("distance") > 0
    count = col("count")
    return (
        flights.filter("origin != dest")
        .selectExpr(
            "least(origin, dest) AS airport_a",
            "greatest(origin, dest) AS airport_b",
            "*",
        )
        .groupBy("airport_a", "airport_b", "distance")
        .count()
        .withColumn("votes", when(is_valid, count).otherwise(0))
        .groupBy("airport_a", "airport_b")
        .agg(
            F.sum(count).alias("flights"),
            F.min(when(is_valid, struct(-count, "distance"))).distance.alias(
                "usual_distance"
            ),
            expr("sum(votes) - max(votes) AS other_distances"),
            expr("sum(count - votes) AS invalid_distances"),
        )
        .filter("other_distances + invalid_distances > 0")
    )
