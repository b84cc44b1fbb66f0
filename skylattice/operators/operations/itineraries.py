"""Find the fastest scheduled journeys from one airport for each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    lead,
    lit,
    sort_array,
    struct,
)

from skylattice.functions.dates import minutes_to_timestamp_ntz
from skylattice.operators.operations.schedule import (
    MIN_LAYOVER_MINUTES,
    get_scheduled_legs,
)
from skylattice.plans.lineage import MaterializedFrame, materialize
from skylattice.plans.ranking import top_n_per_group
from skylattice.plans.skew import SaltedTable

_STOP_KEY = ["date", "airport"]
_TIEBREAK_COLUMNS = ["departure", "stops", "flights"]


def fastest_itineraries(
    flights: DataFrame,
    origin: str | None = None,
    min_layover: int = MIN_LAYOVER_MINUTES,
) -> DataFrame:
    """Find the fastest journey per date and destination from ``origin`` (default: busiest airport).

    A journey is any number of flights scheduled on one date, with at least ``min_layover`` minutes
    for each connection. Its duration needs no time zone conversion: it is the scheduled flight
    times plus the layovers, each of which is measured in one airport's local time. Flights without
    a positive scheduled flight time cannot be timed and are excluded. Ties are broken by earliest
    arrival, then fewest legs.

    Returns ``date, origin, dest, departure, arrival, minutes, legs, stops, flights``, with local
    times, the airports in order from the origin, and each flight's carrier and number.

    All dates are searched together. Each pass adds one leg and prunes dominated journeys (based on
    Delling, Pajor and Werneck, 2015). The search ends when a pass finds no new journeys.
    """
    if min_layover < 0:
        raise ValueError(f"min_layover must not be negative, not {min_layover}")
    origin_airport = lit(_busiest_origin(flights) if origin is None else origin).cast(
        "string"
    )
    # Exclude flights to the origin: returning through it is never faster than departing later.
    timetable = SaltedTable(
        _build_timetable(flights).filter(col("dest") != origin_airport), _STOP_KEY
    )
    candidates = _first_legs(timetable.frame.filter(col("airport") == origin_airport))
    known_journeys = candidates.limit(0)
    while (
        frontier := _group_by_stop(_prune_dominated(candidates, known_journeys))
    ).rows:
        new_journeys = frontier.frame.select(*_STOP_KEY, inline("journeys"))
        known_journeys = known_journeys.unionByName(new_journeys.drop("next_arrival"))
        candidates = _extend_journeys(frontier, timetable, min_layover)
    return top_n_per_group(known_journeys, _STOP_KEY, ["minutes", "arrival"]).select(
        "date",
        origin_airport.alias("origin"),
        col("airport").alias("dest"),
        minutes_to_timestamp_ntz("departure").alias("departure"),
        minutes_to_timestamp_ntz("arrival").alias("arrival"),
        "minutes",
        "legs",
        "stops",
        "flights",
    )


def _busiest_origin(flights: DataFrame) -> str | None:
    departure_counts = (
        flights.dropna(subset=["origin", "dest"]).groupBy("origin").count()
    )
    busiest = departure_counts.orderBy(desc("count"), "origin").first()
    return None if busiest is None else busiest.origin


def _build_timetable(flights: DataFrame) -> DataFrame:
    """Deduplicate scheduled legs by date, route and times, keeping the shortest flight."""
    legs = get_scheduled_legs(flights.filter("crselapsedtime > 0")).selectExpr(
        "date",
        "origin AS airport",
        "dest",
        "departs",
        "arrives",
        "bigint(crselapsedtime) AS duration",
        "concat_ws(' ', uniquecarrier, flightnum) AS flight",
    )
    return top_n_per_group(
        legs, ["departs", "arrives", *_STOP_KEY, "dest"], ["duration", "flight"]
    )


def _prune_dominated(candidates: DataFrame, known_journeys: DataFrame) -> DataFrame:
    """Keep candidates that are faster than taking any earlier journey to the airport and waiting.

    Candidates are first deduplicated to one per stop and arrival minute, which bounds the window
    partition size. ``next_arrival`` is the arrival time of the next non-dominated journey.
    """
    best_candidates = top_n_per_group(
        candidates, ["arrival", *_STOP_KEY], ["minutes", *_TIEBREAK_COLUMNS]
    )
    known_arrivals = known_journeys.selectExpr(
        *_STOP_KEY, "arrival", "minutes", "true AS known"
    )
    arrival_window = Window.partitionBy(*_STOP_KEY).orderBy(
        "arrival", "minutes", desc("known")
    )
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    duration_with_wait = col("arrival") + F.min(col("minutes") - col("arrival")).over(
        preceding_window
    )
    return (
        best_candidates.unionByName(known_arrivals, allowMissingColumns=True)
        .withColumn("by_waiting", duration_with_wait)
        .filter("by_waiting IS NULL OR minutes < by_waiting")
        .withColumn("next_arrival", lead("arrival").over(arrival_window))
        .filter("known IS NULL")
        .drop("known", "by_waiting")
    )


def _first_legs(departures: DataFrame) -> DataFrame:
    return departures.selectExpr(
        "date",
        "dest AS airport",
        "departs AS departure",
        "arrives AS arrival",
        "duration AS minutes",
        "1 AS legs",
        "array(airport, dest) AS stops",
        "array(flight) AS flights",
    )


def _group_by_stop(journeys: DataFrame) -> MaterializedFrame:
    """Collect each stop's ``journeys``, at most one per minute, into an array sorted by arrival."""
    journey = struct("arrival", *journeys.drop("arrival", *_STOP_KEY).columns)
    grouped = journeys.groupBy(*_STOP_KEY).agg(
        sort_array(collect_list(journey)).alias("journeys")
    )
    return materialize(grouped, longest="coalesce(max(size(journeys)), 0)")


def _extend_journeys(
    frontier: MaterializedFrame, timetable: SaltedTable, min_layover: int
) -> DataFrame:
    """Extend journeys by one leg, appending each flight only to the best connecting journey.

    This is an as-of join: each flight joins to the single row for its stop, and a binary search
    picks the last journey that arrives in time. Salting spreads out the flights of skewed stops.
    """
    flights = timetable.join(frontier.for_join()).withColumn("in_time", lit(0))
    cutoff_sql = f"departs - {min_layover:d}"
    for bit in reversed(range(frontier.metrics["longest"].bit_length())):
        step = 1 << bit
        can_connect_sql = f"get(journeys, in_time + {step - 1}).arrival <= {cutoff_sql}"
        flights = flights.withColumn(
            "in_time", expr(f"in_time + if({can_connect_sql}, {step}, 0)")
        )
    return (
        flights.selectExpr(
            "*", "inline(if(in_time > 0, slice(journeys, in_time, 1), NULL))"
        )
        .filter(f"next_arrival IS NULL OR next_arrival > {cutoff_sql}")
        .selectExpr(
            "date",
            "dest AS airport",
            "departure",
            "arrives AS arrival",
            "minutes + departs - arrival + duration AS minutes",
            "legs + 1 AS legs",
            "array_append(stops, dest) AS stops",
            "array_append(flights, flight) AS flights",
        )
    )
