"""Estimate betweenness centrality from sampled shortest paths (Riondato and Kornaropoulos, 2016).

The sample size depends on the requested accuracy and the logarithm of the graph's size. Each path
is found by a balanced bidirectional BFS that expands the cheaper side (Borassi and Natale, 2019).
Before expanding, the search checks for a route between the two frontiers, probing from the
lower-degree endpoint. This lets two hubs connect without expanding either one's neighbors.
"""

from __future__ import annotations

import math
import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    least,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from skylattice.operators.graph.degrees import degrees
from skylattice.operators.graph.model import FlightGraph, join_endpoint_attribute
from skylattice.plans.lineage import (
    MaterializedFrame,
    materialize_as_parquet,
    checkpoint,
    materialize,
)
from skylattice.plans.skew import SaltedTable

# To save iterations, expand a side with at most this many routes even if the other is cheaper.
_MIN_SEARCH_BUDGET = 64

# Cap the sample size because tables with one or two rows per sample are broadcast.
_MAX_SAMPLES = 200_000

_SEARCH_SIDE_KEY = ["pair", "forward"]


def estimate_betweenness(
    graph: FlightGraph, error: float = 0.05, failure: float = 0.01, seed: int = 0
) -> DataFrame:
    """Estimate each airport's betweenness centrality and return ``id, betweenness``.

    Betweenness is the fraction of shortest paths through the airport, averaged over all pairs of
    other airports. With probability ``1 - failure``, all estimates are within ``error``. An airport
    on no shortest path scores exactly 0. The same ``seed`` gives the same result on any cluster.
    """
    if not (0 < error < 1 and 0 < failure < 1):
        raise ValueError("error and failure must lie strictly between 0 and 1")
    weighted_routes = graph.routes.selectExpr(
        "src", "dst", "int(src != dst) AS leads_on"
    )
    airports = materialize(degrees(weighted_routes, "leads_on").drop("degree_ratio"))
    if airports.rows < 3:
        return airports.frame.selectExpr("id", "0D AS betweenness")

    # Correct for sampled pairs that have the airport as an endpoint, which betweenness excludes.
    scale = airports.rows / (airports.rows - 2)
    num_samples = sample_size(airports.rows, error / scale, failure)
    if num_samples > _MAX_SAMPLES:
        raise ValueError(
            f"an error of {error} would take more than {_MAX_SAMPLES} samples"
        )
    layers, meeting_points = _bidirectional_search(
        graph, airports, _sample_endpoints(airports, num_samples, seed), seed
    )
    path_counts = (
        _trace_intermediate_airports(layers, meeting_points).groupBy("id").count()
    )
    score = least(zeroifnull("count") * (scale / num_samples), lit(1.0))
    return airports.frame.join(path_counts, "id", "left").select(
        "id", score.alias("betweenness")
    )


def sample_size(num_airports: int, error: float, failure: float) -> int:
    """Return the number of paths to sample, assuming a path may pass through every airport."""
    return math.ceil((num_airports.bit_length() - math.log(failure)) / (2 * error**2))


def _links(
    graph: FlightGraph, airports: MaterializedFrame
) -> tuple[SaltedTable, SaltedTable]:
    """Build the edge tables for expanding frontiers and for detecting where they meet.

    The first keys each route by both endpoints. The second keys it by the lower-degree endpoint
    only, and adds a self-loop with a ``gap`` of 0 for each airport.
    """
    routes = graph.routes.filter("src != dst")
    routes = join_endpoint_attribute(
        join_endpoint_attribute(routes, airports, "out_degree"), airports, "in_degree"
    )
    stack_expr = """stack(2, src, true, dst, dst_out_degree, src_out_degree <= dst_in_degree,
                       dst, false, src, src_in_degree, src_out_degree > dst_in_degree)
              AS (id, forward, dst, dst_routes, lesser)"""
    edges = SaltedTable(routes.selectExpr(stack_expr), ["id", "forward"])
    probe_edges = edges.frame.filter("lesser").selectExpr(
        "id", "forward", "dst", "1 AS gap"
    )
    probe_edges = probe_edges.union(airports.frame.selectExpr("id", "true", "id", "0"))
    return edges, SaltedTable(probe_edges, ["id", "forward"])


def _sample_endpoints(
    airports: MaterializedFrame, num_samples: int, seed: int
) -> DataFrame:
    """Sample airport pairs uniformly and independently, returning two initial frontier rows each.

    Airport indices are drawn first, then each distinct index is mapped to a randomly selected
    airport. This avoids assigning a row number to every airport.
    """
    rng = random.Random(seed)
    indices = [
        index
        for _ in range(num_samples)
        for index in rng.sample(range(airports.rows), 2)
    ]
    slot_by_index = {index: slot for slot, index in enumerate(dict.fromkeys(indices))}
    slots_csv = ",".join(str(slot_by_index[index]) for index in indices)
    return checkpoint(
        airports.frame.selectExpr(f"xxhash64(id, {seed:d}) AS lot", "*")
        .orderBy("lot", "id")
        .limit(len(slot_by_index))
        .selectExpr("sort_array(collect_list(struct(*))) AS picked")
        .selectExpr(
            f"posexplode(transform(split('{slots_csv}', ','), slot -> picked[int(slot)]))"
        )
        .selectExpr("pos div 2 AS pair", "pos % 2 = 0 AS forward", "col.*")
        .selectExpr(
            *_SEARCH_SIDE_KEY,
            "id",
            "0 AS depth",
            "string(NULL) AS parent",
            "1D AS paths",
            "if(forward, out_degree, in_degree) AS routes",
        )
    )


def _bidirectional_search(
    graph: FlightGraph, airports: MaterializedFrame, endpoints: DataFrame, seed: int
) -> tuple[list[DataFrame], DataFrame]:
    """Run a bidirectional BFS until each pair's frontiers meet or one is exhausted.

    Returns one layer of newly visited airports per iteration, and a ``pair, meeting`` DataFrame.
    Each layer row holds an airport, its ``depth`` from one endpoint of a pair, the number of
    shortest ``paths`` to it, its ``parent`` on a randomly chosen one, and its degree in the search
    direction (``routes``).
    """
    edges, probe_edges = _links(graph, airports)
    layers, meeting_points = [endpoints], []
    visited = frontier = endpoints
    while True:
        status = materialize(
            _compute_search_status(frontier, probe_edges, seed),
            searching="count_if(searching)",
        )
        meeting_points.append(
            status.frame.filter("meeting IS NOT NULL").select("pair", "meeting")
        )
        if not status.metrics["searching"]:
            return layers, reduce(DataFrame.union, meeting_points)
        sides = broadcast(
            status.frame.filter("searching").selectExpr("pair", "inline(sides)")
        )
        layers.append(
            materialize_as_parquet(
                _expand_frontier(
                    visited.join(sides, _SEARCH_SIDE_KEY).filter("moves"), edges, seed
                )
            )
        )
        visited = visited.unionByName(layers[-1])
        frontier = visited.join(sides, _SEARCH_SIDE_KEY).filter(
            "depth = reach + int(moves)"
        )


def _compute_search_status(
    frontier: DataFrame, probe_edges: SaltedTable, seed: int
) -> DataFrame:
    """Return each pair's sampled ``meeting`` point, ``searching`` flag and sides to expand.

    Every shortest path crosses from one frontier to the other exactly once.
    """
    opposite = frontier.selectExpr(
        "pair", "NOT forward AS forward", "id AS dst", "paths AS others"
    )
    sampling_key = _weighted_sampling_key(
        expr("paths * others"), seed, "pair", "id", "dst"
    )
    crossing_edges = (
        probe_edges.join(frontier)
        .join(opposite, [*_SEARCH_SIDE_KEY, "dst"])
        .select(
            "pair",
            expr("if(forward, array(id, dst), array(dst, id)) AS meeting"),
            struct("gap", sampling_key).alias("order"),
        )
    )

    def build_side_expr(forward: str, cost_col: str, other_cost_col: str) -> str:
        should_expand = (
            f"{cost_col} <= greatest({other_cost_col}, {_MIN_SEARCH_BUDGET})"
        )
        return f"struct({forward} AS forward, {cost_col}_reach AS reach, {should_expand} AS moves)"

    sides_expr = f"{build_side_expr('true', 'ahead', 'behind')}, {build_side_expr('false', 'behind', 'ahead')}"
    return (
        frontier.unionByName(crossing_edges, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            min_by("meeting", "order").alias("meeting"),
            expr("sum(if(forward, routes, 0)) AS ahead"),
            expr("sum(if(NOT forward, routes, 0)) AS behind"),
            expr("max(if(forward, depth, 0)) AS ahead_reach"),
            expr("max(if(NOT forward, depth, 0)) AS behind_reach"),
        )
        .selectExpr(
            "pair",
            "meeting",
            "meeting IS NULL AND least(ahead, behind) > 0 AS searching",
            f"array({sides_expr}) AS sides",
        )
    )


def _expand_frontier(visited: DataFrame, edges: SaltedTable, seed: int) -> DataFrame:
    """Return the next BFS layer, given the airports already ``visited`` by the expanding sides."""
    neighbors = (
        edges.join(visited.filter("depth = reach").drop("parent"))
        .withColumn(
            "race",
            _weighted_sampling_key(col("paths"), seed, *_SEARCH_SIDE_KEY, "id", "dst"),
        )
        .withColumnsRenamed({"id": "parent", "dst": "id"})
    )
    return (
        neighbors.unionByName(
            visited.select(*_SEARCH_SIDE_KEY, "id"), allowMissingColumns=True
        )
        .groupBy(*_SEARCH_SIDE_KEY, "id")
        .agg(
            expr("max(depth) + 1 AS depth"),
            min_by("parent", "race").alias("parent"),
            F.sum("paths").alias("paths"),
            F.max("dst_routes").alias("routes"),
            expr("bool_or(parent IS NULL) AS known"),
        )
        .filter("NOT known")
        .drop("known")
    )


def _trace_intermediate_airports(
    layers: list[DataFrame], meeting_points: DataFrame
) -> DataFrame:
    """Follow parent pointers to get ``pair, id`` for each sampled path's intermediate airports."""
    stack_expr = "stack(2, true, meeting[0], false, meeting[1]) AS (forward, id)"
    path_nodes = materialize(meeting_points.selectExpr("pair", stack_expr))
    for layer in reversed(layers[2:]):
        parents = layer.join(
            path_nodes.for_join(), [*_SEARCH_SIDE_KEY, "id"], "semi"
        ).select(*_SEARCH_SIDE_KEY, "parent")
        path_nodes = materialize(path_nodes.frame.union(parents).hint("rebalance"))
    intermediate_nodes = path_nodes.frame.join(
        broadcast(layers[0]), ["pair", "id"], "anti"
    )
    return intermediate_nodes.select("pair", "id").distinct()


def _weighted_sampling_key(weight: Column, seed: int, *key_cols: str) -> Column:
    """Return an exponentially distributed key for weighted random sampling.

    A row has the smallest key in its group with probability proportional to ``weight``.
    """
    uniform = (shiftrightunsigned(xxhash64(*key_cols, lit(seed)), 11) + 1) / 2**53
    return -log(uniform) / weight
