"""Find temporal triangles: round trips of three flights on strictly increasing dates.

A *triangle* is a triple of edges a->b, b->c, c->a with a != b and b != c, each dated after the
previous one. Edges with a null date are ignored, and duplicate edges are counted separately.

A self-join on edges would produce every two-leg path through a hub, so cycles are first found at
the route level. Counts and minima then take one pass over each cycle's flight dates, bounded by the
number of calendar days. Individual edges are needed only to enumerate triangles.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    coalesce,
    collect_list,
    concat,
    datediff,
    expr,
    inline,
    isnotnull,
    least,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skylattice.operators.graph.cycles import route_cycles
from skylattice.operators.graph.model import FlightGraph
from skylattice.plans.lineage import MaterializedFrame, checkpoint, materialize
from skylattice.plans.parallel import run_concurrently
from skylattice.plans.partitions import repartition_by_row_count
from skylattice.plans.ranking import top_n_per_group
from skylattice.plans.skew import SaltedTable

_CYCLE_COLUMNS = ("a", "b", "c")
_LEGS = ("ab", "bc", "ca")
_TRIANGLE_COLUMNS = (
    *_CYCLE_COLUMNS,
    *(f"{leg}_{field}" for field in ("date", "distance") for leg in _LEGS),
)

_FLIGHTS_PER_BLOCK = 32
_TRIPLES_PER_TASK = 100_000_000
# Tiles with at most this many flight triples are not worth shuffling.
_LIGHT_TILE_TRIPLES = 100


def temporal_triangles(graph: FlightGraph) -> DataFrame:
    """Return all triangles as ``a, b, c``, each leg's date and distance, and ``total_distance``.

    Each route's flights are split into small blocks, and a *tile* is one block for each leg of a
    cycle. Single-block routes carry their flights through the cycle search, so light tiles of these
    routes are exploded without another shuffle. The remaining tiles are repartitioned based on
    their total number of flight triples, which spreads skewed cycles across all cores.
    """
    spark = graph.edges.sparkSession
    blocks = _build_flight_blocks(
        materialize(graph.edges.filter("date IS NOT NULL").drop("day_of_year"))
    )
    unsplit_blocks = blocks.filter("block IS NULL").drop("block")
    split_blocks = blocks.filter("block IS NOT NULL").drop("block")
    salted_blocks, cycles = run_concurrently(
        spark,
        lambda: SaltedTable(split_blocks, ["src", "dst"]),
        lambda: _cycles_with_flights(unsplit_blocks, split_blocks),
    )
    triple_count_sql = "bigint(array_size(ab)) * array_size(bc) * array_size(ca)"
    is_light = expr(f"coalesce({triple_count_sql} <= {_LIGHT_TILE_TRIPLES}, false)")
    tiles = cycles.filter(~is_light)
    for leg in _LEGS:
        tiles = (
            salted_blocks.join(
                tiles.selectExpr("*", f"{leg[0]} AS src", f"{leg[1]} AS dst"), "left"
            )
            .withColumn(leg, coalesce(leg, "flights"))
            .filter(isnotnull(leg))
            .select(*cycles.columns)
        )
    heavy_tiles = materialize(tiles, triples=f"coalesce(sum({triple_count_sql}), 0)")
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, heavy_tiles.metrics["triples"] // _TRIPLES_PER_TASK
    )
    trips = cycles.filter(is_light).union(heavy_tiles.frame.repartition(num_partitions))
    for leg, date_filter in (
        ("bc", "true"),
        ("ab", "ab_date < bc_date"),
        ("ca", "bc_date < ca_date"),
    ):
        exploded_leg = inline(leg).alias(f"{leg}_date", f"{leg}_distance")
        trips = trips.select("*", exploded_leg).drop(leg).filter(date_filter)
    total_distance_sql = (
        "bigint(ab_distance) + bc_distance + ca_distance AS total_distance"
    )
    return trips.selectExpr(*_TRIANGLE_COLUMNS, total_distance_sql)


def count_per_cycle(graph: FlightGraph) -> DataFrame:
    """Return ``a, b, c, triangles`` for each cycle that has triangles, with counts as doubles.

    For each date of the middle leg, its flight count is multiplied by the number of earlier first
    legs and later last legs. Both are looked up in each route's running totals.
    """
    running_total_sql = (
        "sum(double(count)) OVER (PARTITION BY src, dst ORDER BY date) AS so_far"
    )
    timetables = materialize(
        graph.edges.filter("date IS NOT NULL")
        .groupBy("src", "dst", "date")
        .count()
        .selectExpr("*", running_total_sql)
        .groupBy("src", "dst")
        .agg(
            expr("sort_array(collect_list(date)) AS dates"),
            expr("array_prepend(sort_array(collect_list(so_far)), 0D) AS totals"),
        )
        .selectExpr("src", "dst", "struct(dates, totals) AS facts"),
        most_days="coalesce(max(size(facts.dates)), 0)",
    )
    cycle_days = route_cycles(timetables).selectExpr(
        "*", "posexplode(bc.dates) AS (place, date)", "0 AS earlier", "0 AS no_later"
    )
    # Unroll both binary searches so that Spark's code generation can compile them.
    for bit in reversed(range(timetables.metrics["most_days"].bit_length())):
        step = 1 << bit
        cycle_days = cycle_days.selectExpr(
            "* EXCEPT (earlier, no_later)",
            f"earlier + if(get(ab.dates, earlier + {step - 1}) < date, {step}, 0) AS earlier",
            f"no_later + if(get(ca.dates, no_later + {step - 1}) <= date, {step}, 0) AS no_later",
        )
    triangles_sql = """ab.totals[earlier] * (bc.totals[place + 1] - bc.totals[place])
                   * (element_at(ca.totals, -1) - ca.totals[no_later])"""
    counts = cycle_days.groupBy(*_CYCLE_COLUMNS).agg(
        expr(f"sum({triangles_sql}) AS triangles")
    )
    return counts.filter("triangles > 0")


def triangles_per_cycle(
    graph: FlightGraph, count_type: Literal["bigint", "double"] = "bigint"
) -> DataFrame:
    """Return ``a, b, c, triangles, min_distance, min_days`` for each cycle that has triangles.

    ``min_days`` is the minimum time from first to last leg, and ``min_distance`` the minimum total
    over legs of positive distance. Use ``count_type="double"`` if the count may exceed 2 ** 63.
    """
    timetables = materialize(
        graph.edges.filter("date IS NOT NULL")
        .groupBy("src", "dst", "date")
        .agg(
            F.count("*").alias("flights"),
            expr("min(distance) FILTER (WHERE distance > 0) AS miles"),
        )
        .groupBy("src", "dst")
        .agg(expr("collect_list(struct(date, flights, miles)) AS facts"))
    )

    def extend_trips(trips: Column, prefixes: Column, event: Column) -> Column:
        return struct(
            (trips.triangles + prefixes.triangles * event.flights).alias("triangles"),
            least(trips.min_distance, prefixes.min_distance + event.miles).alias(
                "min_distance"
            ),
            least(trips.min_days, datediff(event.date, prefixes.last_start)).alias(
                "min_days"
            ),
            when(event.leg == 1, event.date)
            .otherwise(prefixes.last_start)
            .alias("last_start"),
        )

    leg_events = (
        expr(
            f"transform({route}, d -> {_leg_event_sql('d.date', str(leg), 'd.flights, d.miles')})"
        )
        for leg, route in enumerate(_LEGS, start=1)
    )
    summary = _aggregate_trips(
        concat(*leg_events),
        f"struct<triangles: {count_type}, min_distance: bigint, min_days: int, last_start: date>",
        not_started=expr("struct(1, 0, NULL, NULL)"),
        no_trips=expr("struct(0, NULL, NULL, NULL)"),
        extended=extend_trips,
    )
    return (
        route_cycles(timetables)
        .select(*_CYCLE_COLUMNS, inline(array(summary)))
        .filter("triangles > 0")
        .drop("last_start")
    )


def airport_triangle_counts(graph: FlightGraph) -> DataFrame:
    """Aggregate triangles by starting airport into ``id, triangles, min_distance, min_days``."""
    return (
        triangles_per_cycle(graph)
        .withColumnRenamed("a", "id")
        .unionByName(graph.vertices, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("coalesce(sum(triangles), 0) AS triangles"),
            F.min("min_distance").alias("min_distance"),
            F.min("min_days").alias("min_days"),
        )
    )


def triangle_total(cycles: DataFrame) -> DataFrame:
    """Return one row with the sum of ``triangles`` across all cycles."""
    return cycles.selectExpr("coalesce(sum(triangles), 0) AS triangles")


def shortest_triangles(graph: FlightGraph, count: int) -> DataFrame:
    """Return the ``count`` shortest triangles whose legs all have a positive distance.

    Rows are as in ``temporal_triangles``, ordered by total distance and then by all other columns.
    Only the top ``count`` cycles are searched. The result is still exact, because a triangle from
    any other cycle ranks behind the shortest triangle of each of them.
    """
    cycles = triangles_per_cycle(graph, "double").filter("min_distance IS NOT NULL")
    top_cycles = cycles.orderBy("min_distance", *_CYCLE_COLUMNS).limit(count)
    return shortest_on_cycles(graph.edges.filter("distance > 0"), top_cycles, count)


def shortest_on_cycles(edges: DataFrame, cycles: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` shortest triangles in ``edges`` on a small set of ``a, b, c`` cycles."""
    routes = cycles.selectExpr(
        *_CYCLE_COLUMNS, "stack(3, 1, a, b, 2, b, c, 3, c, a) AS (leg, src, dst)"
    )
    flights = edges.filter("date IS NOT NULL").join(
        materialize(routes).for_join(), ["src", "dst"]
    )

    def extend_trips(trips: Column, prefixes: Column, flight: Column) -> Column:
        def append_flight(trip: Column) -> Column:
            return struct(
                (trip.total + flight.distance).alias("total"),
                array_append(trip.dates, flight.date).alias("dates"),
                array_append(trip.distances, flight.distance).alias("distances"),
            )

        return F.slice(
            sort_array(concat(trips, transform(prefixes, append_flight))), 1, count
        )

    shortest_trips = _aggregate_trips(
        collect_list(expr(_leg_event_sql("date", "leg", "distance"))),
        "array<struct<total: bigint, dates: array<date>, distances: array<int>>>",
        not_started=expr("array(struct(0, array(), array()))"),
        no_trips=array(),
        extended=extend_trips,
    )
    return (
        top_n_per_group(flights, [*_CYCLE_COLUMNS, "leg", "date"], ["distance"], count)
        .groupBy(*_CYCLE_COLUMNS)
        .agg(shortest_trips.alias("best"))
        .selectExpr(*_CYCLE_COLUMNS, "inline(best)")
        .selectExpr(
            *_CYCLE_COLUMNS,
            *(f"dates[{i}] AS {leg}_date" for i, leg in enumerate(_LEGS)),
            *(f"distances[{i}] AS {leg}_distance" for i, leg in enumerate(_LEGS)),
            "total AS total_distance",
        )
        .orderBy("total_distance", *_TRIANGLE_COLUMNS)
        .limit(count)
    )


def _build_flight_blocks(dated_edges: MaterializedFrame) -> DataFrame:
    """Group each route's flights into blocks of about 32, as ``src, dst, block, flights``.

    ``block`` is null for routes whose flights fit in a single block.
    """
    block_counts = materialize(
        dated_edges.frame.groupBy("src", "dst")
        .agg(expr(f"ceil(count(*) / {_FLIGHTS_PER_BLOCK}) AS blocks"))
        .filter("blocks > 1")
    )
    # Materialized rows get IDs that are stable across retries and unique even for duplicate rows.
    salted_edges = dated_edges.frame.withColumn(
        "lot", xxhash64(monotonically_increasing_id())
    )
    flights = salted_edges.join(
        block_counts.for_join(), ["src", "dst"], "left"
    ).selectExpr("src", "dst", "pmod(lot, blocks) AS block", "date", "distance")
    # Repartition first: partially aggregated lists would be larger to shuffle than the raw rows.
    return checkpoint(
        repartition_by_row_count(flights, dated_edges.rows, "src", "dst", "block")
        .groupBy("src", "dst", "block")
        .agg(expr("collect_list(struct(date, distance)) AS flights"))
    )


def _cycles_with_flights(
    unsplit_blocks: DataFrame, split_blocks: DataFrame
) -> DataFrame:
    """Return ``a, b, c`` and flights ``ab, bc, ca`` for cycles whose dates may allow a triangle.

    ``unsplit_blocks`` holds the single-block routes and ``split_blocks`` the multi-block routes.
    Flights are null for legs on a multi-block route.
    """
    date_ranges = split_blocks.groupBy("src", "dst").agg(
        expr("min(array_min(flights.date)) AS first_date"),
        expr("max(array_max(flights.date)) AS last_date"),
    )
    routes = unsplit_blocks.unionByName(
        date_ranges, allowMissingColumns=True
    ).selectExpr("src", "dst", "struct(first_date, last_date, flights) AS facts")

    def may_precede(leg: str, next_leg: str) -> Column:
        start = coalesce(f"{leg}.first_date", array_min(f"{leg}.flights.date"))
        return start < coalesce(
            f"{next_leg}.last_date", array_max(f"{next_leg}.flights.date")
        )

    return checkpoint(
        route_cycles(materialize(routes))
        .filter(may_precede("ab", "bc") & may_precede("bc", "ca"))
        .selectExpr(*_CYCLE_COLUMNS, *(f"{leg}.flights AS {leg}" for leg in _LEGS))
    )


def _leg_event_sql(date: str, leg: str, extra_fields: str) -> str:
    """Build the SQL for an event struct on leg 1, 2 or 3.

    Later legs sort first within a date, which prevents chaining same-day flights.
    """
    return f"struct({date} AS date, -{leg} AS turn, {leg} AS leg, {extra_fields})"


def _aggregate_trips(
    events: Column,
    summary_type: str,
    not_started: Column,
    no_trips: Column,
    extended: Callable[[Column, Column, Column], Column],
) -> Column:
    """Aggregate a cycle's ``events`` in date order into a summary of its triangles.

    The accumulator holds one summary each for trips with 0, 1, 2 and 3 legs. An event for leg n
    replaces ``acc[n]`` with ``extended(acc[n], acc[n - 1], event)``.
    """

    def merge_event(acc: Column, event: Column) -> Column:
        def update_summary(summary: Column, num_legs: Column) -> Column:
            new_summary = extended(summary, acc[num_legs - 1], event)
            return when(num_legs == event.leg, new_summary).otherwise(summary)

        return transform(acc, update_summary)

    initial = array(not_started, no_trips, no_trips, no_trips).cast(
        f"array<{summary_type}>"
    )
    return aggregate(sort_array(events), initial, merge_event)[3]
