"""Weakly and strongly connected components, each labelled with its smallest airport code."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from skylattice.operators.graph.model import (
    FlightGraph,
    join_endpoint_attribute,
    with_reverse_edges,
    endpoints,
    neighbours,
)
from skylattice.operators.graph.spreading import BellmanFord
from skylattice.plans.lineage import MaterializedFrame, materialize

_CONTRACTION_RADIUS = 4


def weak_components(graph: FlightGraph) -> DataFrame:
    """Return each airport's weakly connected component as ``id, component, airports``."""
    return _label_components(
        endpoints(graph.routes), find_component_leaders(graph.routes)
    )


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Return ``id, leader`` for airports with a neighbour, with one arbitrary leader per component.

    Each pass assigns random priorities, merges every airport into the one with the minimum value
    within a few hops, and continues on the contracted graph (based on Boegeholz, Brand and Todor,
    2020). The graph shrinks by a constant factor per pass, so even long chains need few passes.
    """
    leader_mappings: list[MaterializedFrame] = []
    for seed in count():
        solver = BellmanFord(neighbours(edges))
        if not solver.link_count:
            break
        first_hop = solver.links.groupBy(col("src").alias("id")).agg(
            F.min(
                least(_random_priority("src", seed), _random_priority("dst", seed))
            ).alias("value")
        )
        local_minima = solver.after_hops(first_hop, _CONTRACTION_RADIUS - 1)
        leader_mappings.append(
            materialize(
                local_minima.selectExpr("id", "value.id AS leader"), as_parquet=True
            )
        )
        contracted = join_endpoint_attribute(
            solver.links, leader_mappings[-1], "leader"
        )
        edges = contracted.selectExpr("src_leader AS src", "dst_leader AS dst")
    return (
        reduce(_resolve_leaders, reversed(leader_mappings)).frame
        if leader_mappings
        else _empty_groups(edges)
    )


def strong_components(graph: FlightGraph, max_passes: int | None = None) -> DataFrame:
    """Return each airport's strongly connected component as ``id, component, airports``.

    Each pass finds the best-connected upstream and downstream pivot of every airport. If the two
    match, that pivot is the component's leader. The remaining airports can only share a component
    if they share both pivots, so the next pass keeps only the routes between such airports (based
    on Fleischer, Hendrickson and Pinar, 2000). The result is never partial: exceeding
    ``max_passes`` raises ``RuntimeError``.

    Every pass also trims airports with no arrivals or no departures. They cannot be on a cycle, so
    they are not used as pivots, and their routes are dropped along with cross-component routes.
    """
    edges = graph.routes.filter("src != dst")
    assignments = _empty_groups(edges)
    leaders = struct(
        expr("min(value) FILTER (WHERE forward) AS upstream"),
        expr("min(value) FILTER (WHERE NOT forward) AS downstream"),
    ).alias("leaders")
    for pass_number in count(1):
        solver = BellmanFord(with_reverse_edges(edges), by=["forward"])
        if not solver.link_count:
            break
        if max_passes is not None and pass_number > max_passes:
            raise RuntimeError(f"components are not complete after {max_passes} passes")
        pivots = _compute_pivot_priorities(solver.links).selectExpr(
            "explode(array(true, false)) AS forward", "*"
        )
        airport_leaders = materialize(
            solver.settled(pivots).groupBy("id").agg(leaders),
            as_parquet=True,
            undecided="count_if(leaders.upstream != leaders.downstream)",
        )
        resolved = airport_leaders.frame.filter("leaders.upstream = leaders.downstream")
        assignments = assignments.union(
            resolved.selectExpr("id", f"concat('{pass_number}:', leaders.upstream)")
        )
        if airport_leaders.metrics["undecided"] < 2:
            break
        edges = join_endpoint_attribute(
            solver.links.filter("forward"), airport_leaders, "leaders"
        ).filter(
            "src_leaders = dst_leaders AND src_leaders.upstream != src_leaders.downstream"
        )
    return _label_components(endpoints(graph.routes), assignments)


def component_links(graph: FlightGraph, components: DataFrame) -> DataFrame:
    """Aggregate the traffic between components, given ``id, component`` for every airport.

    Returns ``src_component, dst_component, flights, routes``.
    """
    return (
        join_endpoint_attribute(
            graph.routes, materialize(components.select("id", "component")), "component"
        )
        .filter("src_component != dst_component")
        .groupBy("src_component", "dst_component")
        .agg(F.sum("flights").alias("flights"), F.count("*").alias("routes"))
    )


def _empty_groups(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src AS id", "src AS leader").limit(0)


def _random_priority(airport_col: str, seed: int) -> Column:
    """Return a pseudorandom airport sort key that is deterministic across tasks and retries."""
    return struct(
        xxhash64(airport_col, lit(str(seed))).alias("lot"), col(airport_col).alias("id")
    )


def _compute_pivot_priorities(edges: DataFrame) -> DataFrame:
    """Assign a unique priority ``value`` to each ``id`` with both incoming and outgoing edges.

    Airports with a larger product of in-degree and out-degree get smaller values, since they are
    more likely to be in a large component (Slota, Rajamanickam and Madduri, 2014). Integers are
    cheaper to propagate than airport codes. The high byte encodes the log-scaled degree product and
    the rest a row position, which the sort makes pseudorandom but deterministic across retries.
    """
    magnitude = expr("shiftleft(127 - least(floor(8 * log2(ways_through)), 255), 56)")
    return (
        edges.groupBy(col("src").alias("id"))
        .agg(expr("double(count_if(forward)) * count_if(NOT forward) AS ways_through"))
        .filter("ways_through > 0")
        .sortWithinPartitions(xxhash64("id"), "id")
        .select("id", (magnitude + monotonically_increasing_id()).alias("value"))
    )


def _resolve_leaders(
    later: MaterializedFrame, earlier: MaterializedFrame
) -> MaterializedFrame:
    """Map the airports of an earlier pass to their final leaders by composing the two mappings."""
    final_leaders = later.for_join().selectExpr("id AS leader", "leader AS final")
    joined = earlier.frame.join(final_leaders, "leader", "left")
    return materialize(joined.selectExpr("id", "coalesce(final, leader) AS leader"))


def _label_components(airports: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add component labels and sizes from ``id, leader``; unassigned airports are singletons."""
    labels = materialize(
        assignments.groupBy("leader").agg(
            F.min("id").alias("name"), F.count("*").alias("members")
        )
    )
    return airports.join(
        assignments.join(labels.for_join(), "leader"), "id", "left"
    ).selectExpr(
        "id", "coalesce(name, id) AS component", "coalesce(members, 1) AS airports"
    )
