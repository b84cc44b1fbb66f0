from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skylattice.operators.graph import paths, queries
from skylattice.operators.graph.closures import hub_closure_impact
from skylattice.operators.graph.components import strong_components, weak_components
from skylattice.operators.graph.cores import core_numbers
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import (
    SAMPLE_FLIGHTS,
    make_path_edges,
    day,
    make_flight,
    make_graph,
    read_rows,
)


def names(components_df):
    return dict(collect_rows(components_df.select("id", "component")))


def test_components_are_labeled_by_smallest_airport_code(spark):
    graph = make_graph(spark, SAMPLE_FLIGHTS)
    isolated_pair = [("XXX", "XXX", 2), ("YYY", "XXX", 2)]
    cycle = ("AAA", "BBB", "CCC")
    assert_rows(
        strong_components(graph),
        [
            *((airport, "AAA", 3) for airport in cycle),
            ("SNK", "SNK", 1),
            ("SRC", "SRC", 1),
            *isolated_pair,
        ],
    )
    assert_rows(
        weak_components(graph),
        [*((airport, "AAA", 5) for airport in (*cycle, "SNK", "SRC")), *isolated_pair],
    )


def test_strong_components_raise_when_max_passes_exceeded(spark):
    hub_edges = [edge for spoke in "ABC" for edge in (("HUB", spoke), (spoke, "HUB"))]
    graph = make_graph(
        spark, [*hub_edges, ("HUB", "X"), ("X", "Y"), ("Y", "Z"), ("Z", "X")]
    )
    with pytest.raises(RuntimeError, match="not complete"):
        strong_components(graph, max_passes=1)


@pytest.mark.parametrize("cycle", [[], ["AB", "BC", "CA"]])
def test_source_and_sink_hubs_need_no_extra_pass(spark, cycle):
    hub_edges = [
        edge
        for spoke in ("ABC" if cycle else "")
        for edge in (("SRC", spoke), (spoke, "SNK"))
    ]
    leaf_edges = [
        edge for n in range(9) for edge in (("SRC", f"IN{n}"), (f"OUT{n}", "SNK"))
    ]
    edges = [*hub_edges, *leaf_edges, *map(tuple, cycle)]
    components_df = strong_components(make_graph(spark, edges), max_passes=1)
    assert names(components_df) == brute_force.strong_components(edges)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from("ABCDEFGHIJKLMN")] * 2), min_size=18, max_size=26
    )
)
def test_strong_components_match_reference(spark, edges):
    assert names(
        strong_components(make_graph(spark, edges))
    ) == brute_force.strong_components(edges)


def test_hub_closure_impact_on_chain_of_hubs(spark):
    spokes = [(hub, f"{hub}-{n}") for hub in ("H1", "H2", "H3") for n in range(2)]
    edges = [
        *spokes,
        ("H1", "H2"),
        ("H2", "BRIDGE"),
        ("H3", "BRIDGE"),
        *[("LOOP", "LOOP")] * 2,
    ]
    assert_rows(
        hub_closure_impact(make_graph(spark, edges)),
        [
            ("H1", 9, 3, 7, 2),
            ("H2", 9, 4, 4, 5),
            ("H3", 9, 3, 7, 2),
            ("LOOP", 0, 0, 0, 0),
        ],
    )


def test_hub_closure_disconnects_adjacent_hubs(spark):
    graph = make_graph(
        spark, [("LEFT", "MIDDLE"), ("MIDDLE", "RIGHT"), ("RIGHT", "END")]
    )
    assert_rows(
        hub_closure_impact(graph),
        [("LEFT", 3, 1, 3, 0), ("MIDDLE", 3, 2, 2, 1), ("RIGHT", 3, 2, 2, 1)],
    )


def test_shortest_miles_breaks_ties_by_fewest_legs_then_smallest_predecessor(spark):
    miles = {"HA": 5, "HB": 2, "HC": 9, "HZ": 0, "AC": 4, "AD": 1, "BD": 4, "DH": 1}
    graph = make_graph(
        spark,
        [make_flight(*route, distance=distance) for route, distance in miles.items()],
    )
    assert_rows(
        paths.shortest_miles(graph, graph.hubs(1)),
        [
            ("H", 0, 0, None),
            ("A", 5, 1, "H"),
            ("B", 2, 1, "H"),
            ("C", 9, 1, "H"),
            ("D", 6, 2, "A"),
        ],
    )


def test_earlier_arrival_via_longer_path_enables_new_connections(spark):
    direct = [("H", "C", 9), ("H", "A", 1), ("H", "H", 1)]
    detour = [
        ("A", "B", 2),
        ("B", "C", 3),
        ("C", "D", 4),
        ("D", "SAME DAY", 4),
        ("D", "H", 5),
    ]
    graph = make_graph(spark, direct + detour)
    assert_rows(
        paths.earliest_arrivals(graph, graph.hubs(1)),
        zip("ABCD", map(day, range(1, 5))),
    )


def test_core_numbers_of_clique_with_attached_path(spark):
    edges = [
        *combinations("ABCD", 2),
        ("B", "A"),
        ("A", "N0000"),
        *make_path_edges(12),
        ("LOOP", "LOOP"),
    ]
    cores = dict(collect_rows(core_numbers(make_graph(spark, edges))))
    assert cores == brute_force.core_numbers(edges)
    assert (cores["A"], cores["N0000"], cores["LOOP"]) == (3, 1, 0)


def test_core_numbers_of_cycles_and_trees(spark):
    cycle_with_tail = ["AP", "PQ", "QR", "RA", "AS", "ST"]
    cycle = ["UV", "VW", "WX", "XU"]
    isolated_edge = ["YZ"]
    # K-core peeling shrinks a comb graph's main path by one vertex from each end per iteration.
    comb_edges = [
        *make_path_edges(40),
        *((airport, airport.lower()) for airport, _ in make_path_edges(40)),
    ]
    edges = [*map(tuple, [*cycle_with_tail, *cycle, *isolated_edge]), *comb_edges]
    assert_rows(
        core_numbers(make_graph(spark, edges)), brute_force.core_numbers(edges).items()
    )


def test_core_numbers_job_count_is_bounded_on_long_path(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "cores of a chain")
    try:
        assert_rows(
            core_numbers(make_graph(spark, make_path_edges(201))).select("core"),
            [(1,)] * 201,
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("cores of a chain"))
        < 60
    )


def check_core_numbers(spark, data_dir):
    edges = brute_force.extract_edges(read_rows(data_dir, "flight_network"))
    expected = brute_force.core_numbers(edges).items()
    assert_rows(queries.airport_core_numbers(spark, data_dir), expected)


def test_core_numbers_match_reference_on_sample_data(spark, sample_dir):
    check_core_numbers(spark, sample_dir)


@pytest.mark.usefixtures("large_data_plans")
def test_core_numbers_match_reference_on_edge_cases(spark, odd_dir):
    check_core_numbers(spark, odd_dir)
