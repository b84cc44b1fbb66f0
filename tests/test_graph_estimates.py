import numpy as np
import pytest

from skylattice.operators.graph import queries
from skylattice.operators.graph.betweenness import estimate_betweenness
from skylattice.operators.graph.model import FlightGraph
from skylattice.operators.graph.reach import estimate_reach
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import make_graph, read_rows


def read_network_edges(data_dir):
    return brute_force.extract_edges(read_rows(data_dir, "flight_network"))


def test_reach_approximates_breadth_first_search(spark, sample_dir):
    exact = brute_force.count_reachable(read_network_edges(sample_dir), 3)
    estimates = dict(collect_rows(queries.approx_airport_reach(spark, sample_dir)))
    assert estimates == pytest.approx(exact, rel=0.1, abs=1)


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("hops", [1, 3, 6])
def test_reach_is_exact_for_small_sets(spark, odd_dir, hops):
    edges = read_network_edges(odd_dir)
    expected = brute_force.count_reachable(edges, hops).items()
    assert_rows(estimate_reach(make_graph(spark, edges), hops), expected)


def test_reach_is_independent_of_order_duplicates_and_join_strategy(
    spark, sample_dir, request
):
    edges = read_network_edges(sample_dir)
    expected = collect_rows(estimate_reach(make_graph(spark, edges)))
    request.getfixturevalue("large_data_plans")
    assert_rows(estimate_reach(make_graph(spark, edges[::-1] + edges[::7])), expected)


def check_betweenness(estimates_df, edges):
    exact = brute_force.betweenness(edges)
    estimates = dict(collect_rows(estimates_df))
    assert estimates == pytest.approx(exact, abs=0.05)
    assert all(0 <= estimates[airport] <= np.ceil(exact[airport]) for airport in exact)


def test_betweenness_approximates_all_pairs_search(spark, sample_dir):
    check_betweenness(
        queries.approx_betweenness(spark, sample_dir), read_network_edges(sample_dir)
    )


@pytest.mark.usefixtures("large_data_plans")
def test_betweenness_on_edge_case_tables(spark, odd_dir):
    check_betweenness(
        queries.approx_betweenness(spark, odd_dir), read_network_edges(odd_dir)
    )


def test_betweenness_weights_branches_by_path_count(spark):
    # Of the six shortest paths from a source to a sink, five go through WIDE and one through THIN.
    wide = [edge for n in range(5) for edge in (("IN", f"W{n}"), (f"W{n}", "WIDE"))]
    middle = [*wide, ("IN", "T"), ("T", "THIN"), ("WIDE", "OUT"), ("THIN", "OUT")]
    edges = [
        *middle,
        *(edge for n in range(60) for edge in ((f"S{n}", "IN"), ("OUT", f"D{n}"))),
    ]
    check_betweenness(estimate_betweenness(make_graph(spark, edges)), edges)


def test_betweenness_is_independent_of_partitioning(spark):
    star_edges = [edge for spoke in "ABCD" for edge in (("HUB", spoke), (spoke, "HUB"))]
    graph = make_graph(spark, [*star_edges, ("A", "B")])
    repartitioned = FlightGraph(graph.edges.repartition(5))
    assert_rows(
        estimate_betweenness(repartitioned), collect_rows(estimate_betweenness(graph))
    )


def test_betweenness_of_two_airports_is_zero(spark):
    assert_rows(
        estimate_betweenness(make_graph(spark, ["AB", "BA"])), [("A", 0.0), ("B", 0.0)]
    )
