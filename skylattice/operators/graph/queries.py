"""Graph analytics over the ``flight_history`` and ``flight_network`` tables in a data directory.

Queries that write data take an ``output`` path, which defaults to a new one in shared storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from skylattice.operators.graph import (
    closures,
    communities,
    components,
    degrees,
    paths,
    triangles,
)
from skylattice.operators.graph import pagerank as ranks
from skylattice.operators.graph.betweenness import estimate_betweenness
from skylattice.operators.graph.converged_pagerank import converged_pagerank
from skylattice.operators.graph.cores import core_numbers
from skylattice.operators.graph.cycles import clustering_coefficients
from skylattice.operators.graph.model import (
    LONG_HAUL_MILES,
    FlightGraph,
    sort_by_metric,
)
from skylattice.operators.graph.profile import write_airport_profile
from skylattice.operators.graph.reach import estimate_reach
from skylattice.operators.graph.returns import next_returns
from skylattice.operators.graph.triangle_estimate import estimate_triangles
from skylattice.operators.graph.unserved import propose_routes
from skylattice.plans.folders import new_shared_path
from skylattice.sources.tables import read_table


def _load_history_graph(spark: SparkSession, data_dir: str) -> FlightGraph:
    return FlightGraph.from_flights(read_table(spark, data_dir, "flight_history"))


def _load_network_graph(spark: SparkSession, data_dir: str) -> FlightGraph:
    return FlightGraph.from_flights(read_table(spark, data_dir, "flight_network"))


def graph_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history graph as edge and vertex tables, and return the stored edges."""
    return (
        _load_history_graph(spark, data_dir)
        .save(output or new_shared_path(spark, "graph"))
        .edges
    )


def airport_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airports in the history graph."""
    return _load_history_graph(spark, data_dir).airport_count()


def flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical flights that have both endpoints."""
    return _load_history_graph(spark, data_dir).flight_count()


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct airports in the history graph."""
    return _load_history_graph(spark, data_dir).vertices


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival counts per airport in the history graph, in descending order."""
    return sort_by_metric(
        degrees.in_degrees(_load_history_graph(spark, data_dir)), "in_degree"
    )


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure counts per airport in the history graph, in descending order."""
    return sort_by_metric(
        degrees.out_degrees(_load_history_graph(spark, data_dir)), "out_degree"
    )


def degree_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival-to-departure ratios per airport in the history graph, in ascending order."""
    return sort_by_metric(
        degrees.degree_ratios(_load_history_graph(spark, data_dir)),
        "degree_ratio",
        ascending=True,
    )


def filter_edges(
    spark: SparkSession,
    data_dir: str,
    column: str = "distance",
    condition: Callable[[Column], Column] = lambda miles: miles > LONG_HAUL_MILES,
) -> DataFrame:
    """Filter the history graph's edges on one column; by default, keep flights over 500 miles."""
    return _load_history_graph(spark, data_dir).filter_edges(column, condition).edges


def monthly_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each calendar month of the flight history."""
    return ranks.monthly_pagerank(read_table(spark, data_dir, "flight_history"))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of three-flight round trips in the history graph to within 10%."""
    return estimate_triangles(_load_history_graph(spark, data_dir))


def temporal_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three-flight round trips in the network."""
    return triangles.temporal_triangles(_load_network_graph(spark, data_dir))


def shortest_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five shortest three-flight round trips in the network."""
    return triangles.shortest_triangles(_load_network_graph(spark, data_dir), 5)


def airport_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the three-flight round trips from each airport and report the shortest and quickest."""
    return triangles.airport_triangle_counts(_load_network_graph(spark, data_dir))


def next_return_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next return flight date for each route and flight date in the network."""
    return next_returns(_load_network_graph(spark, data_dir))


def airport_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering coefficient of each airport in the network."""
    return clustering_coefficients(_load_network_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's airports sorted by descending PageRank after ten iterations."""
    return sort_by_metric(
        ranks.pagerank(_load_network_graph(spark, data_dir)), "pagerank"
    )


def pagerank_converged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute PageRank to a 0.1% tolerance. Pass an interrupted run's ``output`` to resume it."""
    return converged_pagerank(
        _load_network_graph(spark, data_dir),
        output or new_shared_path(spark, "pagerank"),
    )


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank from the network's busiest hub."""
    return ranks.personalized_pagerank(_load_network_graph(spark, data_dir))


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community of each airport in the network, sorted by descending label."""
    return sort_by_metric(
        communities.label_propagation(_load_network_graph(spark, data_dir)), "label"
    )


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, main airport and traffic of each community in the network."""
    graph = _load_network_graph(spark, data_dir)
    return communities.community_summary(graph, communities.label_propagation(graph))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network airport's strongly connected component, in descending component order."""
    members = components.strong_components(_load_network_graph(spark, data_dir))
    return sort_by_metric(members.drop("airports"), "component")


def component_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the one-way traffic between the network's strongly connected components."""
    graph = _load_network_graph(spark, data_dir)
    return components.component_links(graph, components.strong_components(graph))


def long_haul_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's strongly connected components using only flights over 500 miles."""
    return components.strong_components(
        _load_network_graph(spark, data_dir).long_haul()
    )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's weakly connected components."""
    return components.weak_components(_load_network_graph(spark, data_dir))


def hub_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airports disconnected by closing each of the network's five busiest hubs."""
    return closures.hub_closure_impact(_load_network_graph(spark, data_dir), 5)


def hops_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum hop count from each of the network's five busiest hubs to each airport."""
    graph = _load_network_graph(spark, data_dir)
    return paths.fewest_hops(graph, graph.hubs(5))


def shortest_miles_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path in miles from the network's busiest hub to each airport."""
    graph = _load_network_graph(spark, data_dir)
    return paths.shortest_miles(graph, graph.hubs(1))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival date at each airport from the network's busiest hub."""
    graph = _load_network_graph(spark, data_dir)
    return paths.earliest_arrivals(graph, graph.hubs(1))


def airport_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core number of each airport in the network."""
    return core_numbers(_load_network_graph(spark, data_dir))


def airport_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each airport's degrees, PageRank, community and component."""
    return write_airport_profile(
        _load_network_graph(spark, data_dir),
        output or new_shared_path(spark, "profile"),
    )


def approx_airport_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many airports are within three flights of each airport in the network."""
    return estimate_reach(_load_network_graph(spark, data_dir), 3)


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness centrality of each airport in the network to within 0.05."""
    return estimate_betweenness(_load_network_graph(spark, data_dir))


def unserved_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's top three unserved destinations by number of transfer airports."""
    return propose_routes(_load_network_graph(spark, data_dir), 3)
