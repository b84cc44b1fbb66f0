"""Measure the impact of hub closures on network connectivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    sort_array,
    transform,
    when,
)

from skylattice.operators.graph.components import find_component_leaders
from skylattice.operators.graph.model import FlightGraph, with_reverse_edges
from skylattice.plans.lineage import materialize

MAX_HUBS = 10


def hub_closure_impact(graph: FlightGraph, hub_count: int = 5) -> DataFrame:
    """Measure how closing each of the busiest hubs, one at a time, splits its connected component.

    Returns ``hub, connected, pieces, largest_piece, cut_off``: the number of other airports
    reachable from the hub, the number of components they form without it, the size of the largest,
    and the number of airports outside that one. Edge direction is ignored.

    Components are computed once, with all hubs removed. Each scenario then depends only on which
    hubs these components (fragments) are adjacent to, giving at most ``2 ** hub_count`` groups.
    """
    if not 1 <= hub_count <= MAX_HUBS:
        raise ValueError(f"hub_count must be between 1 and {MAX_HUBS}, not {hub_count}")

    def drop_closed_hub(hubs: Column) -> Column:
        return array_remove(hubs, col("hub"))

    hub_sets = col("kinds.hubs")
    reachable_hubs = _connected_hubs(array("hub"), hub_sets, hub_count)
    component_hubs = _connected_hubs(
        drop_closed_hub(col("hubs")), transform(hub_sets, drop_closed_hub), hub_count
    )
    return (
        _group_fragments_by_hubs(graph, materialize(graph.hubs(hub_count)).for_join())
        .selectExpr("collect_list(struct(*)) AS kinds")
        .selectExpr("kinds", "explode(array_distinct(flatten(kinds.hubs))) AS hub")
        .withColumn("region", reachable_hubs)
        .selectExpr("*", "inline(kinds)")
        .filter("arrays_overlap(hubs, region)")
        .withColumn("piece", component_hubs)
        .groupBy("hub", "piece")
        .agg(
            # Fragments connected by open hubs form one component with them; the rest are isolated.
            expr("sum(airports) + size(piece) AS airports"),
            expr("if(size(piece) > 0, 1, sum(fragments)) AS pieces"),
            expr(
                "if(size(piece) > 0, sum(airports) + size(piece), max(largest)) AS largest"
            ),
        )
        .groupBy("hub")
        .agg(
            F.sum("airports").alias("connected"),
            F.sum("pieces").alias("pieces"),
            F.max("largest").alias("largest_piece"),
        )
        .selectExpr("*", "connected - largest_piece AS cut_off")
    )


def _connected_hubs(start_hubs: Column, hub_sets: Column, hub_count: int) -> Column:
    """Return the sorted hubs reachable from ``start_hubs`` through overlapping ``hub_sets``."""

    def merge_overlapping(acc: Column, hubs: Column) -> Column:
        return when(arrays_overlap(acc, hubs), array_union(acc, hubs)).otherwise(acc)

    # Each pass adds at least one hub until convergence, so hub_count passes are enough.
    repeated_sets = flatten(array_repeat(hub_sets, hub_count))
    return sort_array(aggregate(repeated_sets, start_hubs, merge_overlapping))


def _group_fragments_by_hubs(graph: FlightGraph, hubs: DataFrame) -> DataFrame:
    """Group the components left after removing all hubs by their set of adjacent hubs.

    Returns ``hubs, fragments, airports, largest``. A direct edge between two hubs is treated as a
    fragment with no airports.
    """
    edges = with_reverse_edges(graph.routes)
    for endpoint in ("src", "dst"):
        edges = edges.join(
            hubs.selectExpr(f"hub AS {endpoint}", f"hub AS {endpoint}_hub"),
            endpoint,
            "left",
        )
    components = find_component_leaders(
        edges.filter("forward AND src_hub IS NULL AND dst_hub IS NULL")
    )
    # Each non-hub airport gets one row with a null hub, plus one row per adjacent hub.
    hub_adjacency = edges.selectExpr(
        "src AS id",
        "src_hub IS NULL AS ordinary",
        "if(src_hub IS NULL, NULL, dst_hub) AS other_hub",
        "explode(array(src_hub, dst_hub)) AS hub",
    ).distinct()
    return (
        hub_adjacency.join(components, "id", "left")
        .groupBy(coalesce("leader", "id"), "other_hub")
        .agg(
            sort_array(collect_set("hub")).alias("hubs"),
            expr("count_if(ordinary AND hub IS NULL) AS airports"),
        )
        .groupBy("hubs")
        .agg(
            expr("count_if(airports > 0) AS fragments"),
            F.sum("airports").alias("airports"),
            F.max("airports").alias("largest"),
        )
    )
