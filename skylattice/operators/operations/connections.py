"""Count the possible connections in a schedule without enumerating them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from skylattice.functions.dates import MINUTES_PER_DAY, flight_date
from skylattice.operators.operations.schedule import (
    MAX_LAYOVER_MINUTES,
    MIN_LAYOVER_MINUTES,
    get_scheduled_legs,
)
from skylattice.plans.partitions import repartition_by_row_count
from skylattice.plans.skew import get_rows_per_slice


def count_connections(
    flights: DataFrame,
    min_layover: int = MIN_LAYOVER_MINUTES,
    max_layover: int = MAX_LAYOVER_MINUTES,
) -> DataFrame:
    """Return ``airport, connections, same_carrier`` for each airport that has connections.

    A connection is an arrival and a departure ``min_layover`` to ``max_layover`` minutes later that
    does not return to the arriving flight's origin.

    Connections grow quadratically with an airport's traffic, so they are never enumerated. Flights
    are counted per minute, departures within the layover range are the difference of two running
    totals, and return flights are subtracted. Each window covers one day at one airport.
    """
    if not 0 <= min_layover <= max_layover:
        raise ValueError("layovers must satisfy 0 <= min_layover <= max_layover")

    def count_departures(*match_columns: str) -> Column:
        """Count the departures in an arrival's layover range that match it on ``match_columns``."""
        window = Window.partitionBy("airport", "lot", *match_columns).orderBy("minute")
        up_to_max_layover = window.rangeBetween(
            Window.unboundedPreceding, max_layover - min_layover
        )
        below_min_layover = window.rangeBetween(Window.unboundedPreceding, -1)
        departures = F.sum("departures")
        return departures.over(up_to_max_layover) - zeroifnull(
            departures.over(below_min_layover)
        )

    return (
        _movements_per_minute(flights, min_layover, max_layover)
        .withColumn("any_carrier", count_departures() - count_departures("far_end"))
        .withColumn(
            "own_carrier",
            count_departures("carrier") - count_departures("carrier", "far_end"),
        )
        .groupBy("airport")
        .agg(
            expr("sum(arrivals * any_carrier) AS connections"),
            expr("sum(if(carrier IS NULL, 0, arrivals * own_carrier)) AS same_carrier"),
        )
        .filter("connections > 0")
    )


def _movements_per_minute(
    flights: DataFrame, min_layover: int, max_layover: int
) -> DataFrame:
    """Count ``arrivals`` and ``departures`` per ``airport, lot, minute, carrier, far_end``.

    Flights are shuffled once by bucket (``lot``) for both this aggregation and the downstream
    windows, and only then split into arrival and departure rows. Few flights share all five
    grouping keys, so partial aggregation before the shuffle would only waste memory.
    """
    daily_counts = flights.groupBy(flight_date().alias("date")).count().dropna()
    flight_count, max_daily_count = daily_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    num_slices = max(
        1, math.ceil(max_daily_count / get_rows_per_slice(flights.sparkSession))
    )
    legs = _assign_legs_to_buckets(flights, min_layover, max_layover, num_slices)
    movements_sql = """stack(2, dest, origin, arrives, true, origin, dest, last_feeder, false)
                   AS (airport, far_end, minute, arriving)"""
    is_arrival = col("arriving")
    return (
        # Size for two movements per flight, plus headroom for tasks that get an extra bucket.
        repartition_by_row_count(legs, 3 * flight_count, "lot", in_turn=True)
        .selectExpr("lot", "carrier", movements_sql)
        .filter("minute IS NOT NULL")
        .groupBy("airport", "lot", "minute", "carrier", "far_end")
        .agg(
            count_if(is_arrival).alias("arrivals"),
            count_if(~is_arrival).alias("departures"),
        )
    )


def _assign_legs_to_buckets(
    flights: DataFrame, min_layover: int, max_layover: int, num_slices: int
) -> DataFrame:
    """Return one row per flight and bucket: ``lot, last_feeder, arrives, origin, dest, carrier``.

    A bucket (``lot``) covers one day for one of ``num_slices`` groups of airports. Unless daily
    volume requires several slices, most flights depart and arrive in the same bucket and need only
    one row. A departure or arrival time that belongs to another bucket is null.

    A departure is indexed by the latest arrival minute that can connect to it (``last_feeder``),
    and is assigned to every day whose arrivals can connect to it.
    """

    def get_bucket_id(airport_col: str, minute_col: str) -> Column:
        """Return the day number plus a hashed per-slice offset, so a slice's IDs are consecutive."""
        offset = shiftright(F.hash(pmod(F.hash(airport_col), lit(num_slices))), 1)
        return (offset + floor(col(minute_col) / MINUTES_PER_DAY)).cast("int")

    buckets_sql = (
        "explode(array_union(sequence(first_lot, last_lot), array(arrival_lot))) AS lot"
    )
    return (
        get_scheduled_legs(flights)
        .withColumn("first_feeder", col("departs") - max_layover)
        .withColumn("last_feeder", col("departs") - min_layover)
        .withColumn("first_lot", get_bucket_id("origin", "first_feeder"))
        .withColumn("last_lot", get_bucket_id("origin", "last_feeder"))
        .withColumn("arrival_lot", get_bucket_id("dest", "arrives"))
        .selectExpr("*", buckets_sql)
        .selectExpr(
            "lot",
            "if(lot BETWEEN first_lot AND last_lot, last_feeder, NULL) AS last_feeder",
            "if(lot = arrival_lot, arrives, NULL) AS arrives",
            "origin",
            "dest",
            "uniquecarrier AS carrier",
        )
    )
