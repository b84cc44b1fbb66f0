"""Directed three-airport cycles and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    expr,
    struct,
    when,
)

from skylattice.operators.graph.model import (
    FlightGraph,
    join_endpoint_attribute,
    with_reverse_edges,
    neighbours,
)
from skylattice.plans.lineage import MaterializedFrame, materialize


def route_cycles(routes: MaterializedFrame) -> DataFrame:
    """Return every ``a, b, c`` with routes a -> b, b -> c and c -> a, where a != b and b != c.

    ``routes`` has one row per ``src, dst`` and a ``facts`` column, which is returned for each leg
    as ``ab``, ``bc`` and ``ca``. All rotations of a cycle are included, and c equals a when a
    return trip ends in a self-loop.
    """
    has_return_route = "array_contains(src_above.inbound, dst) OR array_contains(dst_above.outbound, src)"
    self_loop_expr = (
        f"if(src_above.has_loop AND ({has_return_route}), array(src), array())"
    )
    rotations = ", ".join(
        f"struct({x} AS a, {y} AS b, {z} AS c, {x}{y} AS ab, {y}{z} AS bc, {z}{x} AS ca)"
        for x, y, z in ("abc", "bca", "cab")
    )
    lookup = routes.for_join()
    return (
        _with_closing_airports(routes)
        .selectExpr(
            "src AS a",
            "dst AS b",
            "facts AS ab",
            f"explode(concat(thirds, {self_loop_expr})) AS c",
        )
        .join(lookup.selectExpr("src AS b", "dst AS c", "facts AS bc"), ["b", "c"])
        .join(lookup.selectExpr("src AS c", "dst AS a", "facts AS ca"), ["c", "a"])
        .selectExpr(f"inline(slice(array({rotations}), 1, if(c = a, 1, 3)))")
    )


def clustering_coefficients(graph: FlightGraph) -> DataFrame:
    """Compute each airport's local clustering coefficient on the undirected graph.

    Returns ``id, neighbours, linked_pairs, coefficient``. The coefficient is the fraction of
    neighbour pairs that are adjacent, or 0 for airports with fewer than two neighbours.
    """
    edges = materialize(neighbours(graph.routes))
    triangle_vertices = (
        _with_closing_airports(edges)
        .filter("src < dst")
        .selectExpr("src", "dst", "explode(thirds) AS third")
        .selectExpr(
            "explode(array(src, dst, third)) AS id", "0 AS neighbour", "1 AS corner"
        )
    )
    self_loop_airports = graph.routes.filter("src = dst").selectExpr("src", "0", "0")
    possible_pairs = "double(neighbours) * (neighbours - 1) / 2"
    return (
        triangle_vertices.union(edges.frame.selectExpr("src", "1", "0"))
        .union(self_loop_airports)
        .groupBy("id")
        .agg(
            F.sum("neighbour").alias("neighbours"),
            F.sum("corner").alias("linked_pairs"),
        )
        .selectExpr(
            "*",
            f"if(neighbours < 2, 0D, linked_pairs / ({possible_pairs})) AS coefficient",
        )
    )


def _with_closing_airports(routes: MaterializedFrame) -> DataFrame:
    """Add ``thirds`` to each route: the airports that close a cycle and rank above both endpoints.

    Each cycle is found once, from the route opposite its highest-degree airport, by intersecting
    two short adjacency lists. This avoids generating open two-leg paths (wedges), whose number is
    quadratic in a hub's degree.
    """
    non_loop_routes = routes.for_heavy_work("src", "dst").filter("src != dst")
    return join_endpoint_attribute(
        non_loop_routes, _higher_degree_neighbours(routes.frame), "above"
    ).withColumn("thirds", array_intersect("dst_above.outbound", "src_above.inbound"))


def _higher_degree_neighbours(routes: DataFrame) -> MaterializedFrame:
    """Collect each airport's higher-degree neighbours, breaking ties by the greater airport code.

    With m routes, no adjacency list is longer than sqrt(2m) (Schank and Wagner, 2005), and hubs
    have the shortest lists.
    """
    bidirectional_edges = with_reverse_edges(routes)
    airport = col("src").alias("id")
    degrees = materialize(
        bidirectional_edges.groupBy(airport).agg(count("*").alias("degree"))
    )
    higher_neighbour = when(
        struct("dst_degree", "dst") > struct("src_degree", "src"), col("dst")
    )
    adjacency = struct(
        collect_list(when(col("forward"), higher_neighbour)).alias("outbound"),
        collect_list(when(~col("forward"), higher_neighbour)).alias("inbound"),
        expr("bool_or(src = dst) AS has_loop"),
    ).alias("above")
    return materialize(
        join_endpoint_attribute(bidirectional_edges, degrees, "degree")
        .groupBy(airport)
        .agg(adjacency)
    )
