"""Propose direct routes between airports that are connected through many transfer airports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from skylattice.operators.graph.model import FlightGraph, join_endpoint_attribute
from skylattice.plans.lineage import materialize_as_parquet, materialize
from skylattice.plans.skew import SaltedTable


def propose_routes(
    graph: FlightGraph, count: int, hub_threshold: int | None = None
) -> DataFrame:
    """Find each airport's top ``count`` unserved destinations by number of transfer airports.

    Returns ``src, dst, rank, transfer_airports, via``, where ``via`` is the transfer airport with
    the smallest ID. Ties are broken by ascending destination.

    Paths through a hub grow quadratically with its degree, so they are not enumerated per airport.
    Airports that fly to the same hubs share one ranked list of those hubs' destinations. Each
    airport considers only the top of that list and the destinations it reaches through non-hubs.

    A hub has an out-degree above ``hub_threshold``, which defaults to the square root of the route
    count. The threshold does not affect the result.
    """
    routes = SaltedTable(
        graph.routes.filter("src != dst").selectExpr("src AS via", "dst"), ["via"]
    )
    hub_threshold = math.isqrt(routes.rows) if hub_threshold is None else hub_threshold
    edges = routes.frame.withColumnRenamed("via", "src")
    degrees = materialize(
        edges.groupBy(col("src").alias("id")).agg(F.count("*").alias("routes"))
    )
    first_legs = join_endpoint_attribute(edges, degrees, "routes").withColumnRenamed(
        "dst", "via"
    )
    is_via_hub = col("dst_routes") > hub_threshold
    airport_hubs = materialize_as_parquet(
        first_legs.filter(is_via_hub)
        .groupBy("src", "src_routes")
        .agg(expr("sort_array(collect_list(via)) AS hubs"))
        .withColumn("hub_set", expr("unhex(sha2(to_json(hubs), 256))"))
    )
    hub_sets = airport_hubs.dropDuplicates(["hub_set"]).selectExpr(
        "hub_set", "explode(hubs) AS via"
    )
    hub_destinations = materialize_as_parquet(
        routes.join(hub_sets)
        .groupBy("hub_set", "dst")
        .agg(F.count("*").alias("hub_count"), F.min("via").alias("first_hub"))
    )
    non_hub_paths = routes.join(first_legs.filter(~is_via_hub).select("src", "via"))
    rank_sql = "row_number() OVER (PARTITION BY src ORDER BY transfer_airports DESC, dst) AS rank"
    return (
        _top_candidates_via_hubs(airport_hubs, hub_destinations, count, hub_threshold)
        .unionByName(non_hub_paths, allowMissingColumns=True)
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.count("via").alias("others"), F.min("via").alias("first_other"))
        .join(edges, ["src", "dst"], "anti")
        .join(airport_hubs.select("src", "hub_set"), "src", "left")
        .join(hub_destinations, ["hub_set", "dst"], "left")
        .withColumn("transfer_airports", col("others") + zeroifnull("hub_count"))
        .selectExpr(
            "src",
            "dst",
            rank_sql,
            "transfer_airports",
            "least(first_other, first_hub) AS via",
        )
        .filter(col("rank") <= count)
    )


def _top_candidates_via_hubs(
    airport_hubs: DataFrame, hub_destinations: DataFrame, count: int, hub_threshold: int
) -> DataFrame:
    """Return enough top-ranked ``src, dst`` candidates per airport to cover ``count`` unserved ones.

    Only the airport itself and its direct destinations are filtered out later. Hubs are few, so
    they keep their full candidate lists.
    """
    rank_sql = (
        "row_number() OVER (PARTITION BY hub_set ORDER BY hub_count DESC, dst) AS place"
    )
    top_ranked = hub_destinations.selectExpr("hub_set", "dst", rank_sql).filter(
        f"place <= {hub_threshold + 1 + count}"
    )
    is_hub = col("src_routes") > hub_threshold
    ranks = expr(f"explode(sequence(1, int(src_routes) + 1 + {count:d}))")
    non_hub_candidates = (
        airport_hubs.filter(~is_hub)
        .withColumn("place", ranks)
        .join(top_ranked, ["hub_set", "place"])
    )
    hub_candidates = airport_hubs.filter(is_hub).join(hub_destinations, "hub_set")
    return non_hub_candidates.select("src", "dst").union(
        hub_candidates.select("src", "dst")
    )
