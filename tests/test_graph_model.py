from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from skylattice.operators.graph.degrees import degree_ratios, in_degrees, out_degrees
from skylattice.operators.graph.model import FlightGraph, sort_by_metric
from skylattice.operators.graph.returns import next_returns
from tests.compare import assert_rows, collect_rows
from tests.tables import SAMPLE_FLIGHTS, day, make_flight, make_graph


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph(spark, SAMPLE_FLIGHTS)


def test_edges_require_both_endpoints_but_allow_null_date(spark):
    flights = [
        make_flight("A", "B", 365, distance=7),
        make_flight("A", "A", month=13),
        make_flight("C", None),
    ]
    assert_rows(
        make_graph(spark, flights).edges,
        [("A", "B", date(2004, 12, 31), 366, 7), ("A", "A", None, None, None)],
    )


def test_graph_counts_include_parallel_edges(graph):
    assert collect_rows(graph.airport_count()) == [(7,)]
    assert collect_rows(graph.flight_count()) == [(13,)]


def test_save_and_load_round_trip(spark, graph, tmp_path):
    graph.save(str(tmp_path))
    loaded = FlightGraph.load(spark, str(tmp_path))
    assert_rows(loaded.edges, collect_rows(graph.edges))
    airports = ["AAA", "BBB", "CCC", "SNK", "SRC", "XXX", "YYY"]
    assert_rows(loaded.vertices, zip(airports))


def test_cache_and_unpersist(graph):
    assert graph.cache().edges.is_cached
    assert not graph.unpersist().edges.is_cached


def test_degrees_exclude_zero_degree_airports(graph):
    arrivals = [("AAA", 4), ("BBB", 4), ("CCC", 2), ("SNK", 1), ("XXX", 1), ("YYY", 1)]
    departures = [
        ("AAA", 5),
        ("BBB", 3),
        ("CCC", 2),
        ("SRC", 1),
        ("XXX", 1),
        ("YYY", 1),
    ]
    ratios = [("AAA", 0.8), ("CCC", 1.0), ("XXX", 1.0), ("YYY", 1.0), ("BBB", 4 / 3)]
    assert collect_rows(sort_by_metric(in_degrees(graph), "in_degree")) == arrivals
    assert collect_rows(sort_by_metric(out_degrees(graph), "out_degree")) == departures
    assert (
        collect_rows(
            sort_by_metric(degree_ratios(graph), "degree_ratio", ascending=True)
        )
        == ratios
    )


def test_filter_edges_accepts_any_column_and_predicate(graph):
    @pandas_udf("boolean")
    def starts_with_s(codes: pd.Series) -> pd.Series:
        return codes.str.startswith("S")

    assert graph.long_haul().edges.count() == 6
    assert graph.filter_edges("day_of_year", lambda col: col > 300).edges.count() == 2
    assert collect_rows(
        graph.filter_edges("dst", starts_with_s).edges.select("dst")
    ) == [("SNK",)]


def test_hubs_break_ties_by_code(graph):
    assert collect_rows(graph.hubs(4)) == [("AAA",), ("BBB",), ("CCC",), ("SRC",)]


def test_next_returns_excludes_same_day_flights(spark):
    graph = make_graph(
        spark, [("A", "B", 0), ("A", "B", 0), ("B", "A", 0), ("B", "A", 400)]
    )
    assert_rows(
        next_returns(graph),
        [
            ("A", "B", day(0), 2, day(400), 400),
            ("B", "A", day(0), 1, None, None),
            ("B", "A", day(400), 1, None, None),
        ],
    )
