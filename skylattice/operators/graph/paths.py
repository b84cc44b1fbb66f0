"""Shortest paths from source airports by hop count, distance or arrival date, with no hop limit.

``sources`` is a DataFrame with distinct airports in a ``hub`` column, as returned by
``FlightGraph.hubs``. Unreachable airports are omitted from the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skylattice.operators.graph.model import FlightGraph
from skylattice.operators.graph.spreading import BellmanFord

_MIN_DAY_SENTINEL = -(2**31)


def fewest_hops(graph: FlightGraph, sources: DataFrame) -> DataFrame:
    """Return the minimum hop count from each source to each airport as ``hub, id, hops``."""
    solver = BellmanFord(
        graph.routes.filter("src != dst").selectExpr("src", "dst", "1 AS legs"),
        offer="value + legs",
        chained=["first.legs + second.legs AS legs"],
        by=["hub"],
    )
    initial_state = sources.selectExpr("hub", "hub AS id", "0 AS value")
    return solver.settled(initial_state).withColumnRenamed("value", "hops")


def shortest_miles(graph: FlightGraph, sources: DataFrame) -> DataFrame:
    """Return each airport's shortest path from the nearest source as ``id, miles, legs, previous``.

    Only edges with a positive distance are used. Ties are broken by fewest legs, then by smallest
    ``previous`` airport, so following ``previous`` traces one shortest path back to its source.
    """
    routes = (
        graph.edges.filter("src != dst AND distance > 0")
        .groupBy("src", "dst")
        .agg(F.min("distance").cast("bigint").alias("miles"))
    )
    solver = BellmanFord(
        routes.selectExpr("*", "1 AS legs", "src AS previous"),
        offer="struct(value.miles + miles AS miles, value.legs + legs AS legs, previous)",
        chained=[
            "first.miles + second.miles AS miles",
            "first.legs + second.legs AS legs",
            "second.previous",
        ],
    )
    initial_state = sources.selectExpr(
        "hub AS id", "struct(0L AS miles, 0 AS legs, string(NULL) AS previous) AS value"
    )
    return solver.settled(initial_state).select("id", "value.*")


def earliest_arrivals(graph: FlightGraph, sources: DataFrame) -> DataFrame:
    """Return the earliest arrival at each non-source airport as ``id, arrival_date``.

    A journey may leave a source on any day; each connecting flight must be on a strictly later day.
    """
    route_dates = (
        graph.edges.filter("src != dst")
        .select("src", "dst", "date")
        .dropna()
        .distinct()
    )
    solver = BellmanFord(
        route_dates.selectExpr(
            "src", "dst", "unix_date(date) AS departs", "unix_date(date) AS arrives"
        ),
        offer="if(value < departs, arrives, NULL)",
        chained=[
            "first.departs",
            "if(first.arrives < second.departs, second.arrives, NULL) AS arrives",
        ],
    )
    return (
        solver.settled(
            sources.selectExpr("hub AS id", f"int({_MIN_DAY_SENTINEL}) AS value")
        )
        .filter(col("value") > _MIN_DAY_SENTINEL)
        .selectExpr("id", "date_from_unix_date(value) AS arrival_date")
    )
