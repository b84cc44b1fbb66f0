import math
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from skylattice.operators.graph import queries, triangles
from skylattice.operators.graph.cycles import clustering_coefficients
from skylattice.operators.graph.model import FlightGraph
from skylattice.operators.graph.triangle_estimate import estimate_triangles
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.stages import collect_stage_metrics
from tests.tables import SAMPLE_FLIGHTS, make_graph, read_rows


def test_triangles_include_rotations_and_closing_self_loop(spark):
    triangles_df = triangles.temporal_triangles(make_graph(spark, SAMPLE_FLIGHTS))
    assert Counter(
        collect_rows(triangles_df.select("a", "b", "c", "total_distance"))
    ) == {
        ("AAA", "BBB", "AAA", 1210): 1,
        ("AAA", "BBB", "CCC", 1800): 2,
        ("BBB", "CCC", "AAA", 1800): 2,
        ("CCC", "AAA", "BBB", 1800): 2,
    }


@pytest.mark.parametrize(
    "plans", ["spark", "large_data_plans"], ids=["broadcast", "shuffled"]
)
def test_single_cycle_triangles_are_balanced_across_partitions(spark, request, plans):
    request.getfixturevalue(plans)
    graph = make_graph(
        spark, [(*route, n) for route in ("AB", "BC", "CA") for n in range(250)]
    )
    counts_df = (
        triangles.temporal_triangles(graph).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 3 * math.comb(250, 3)
    assert (
        max(partition_sizes)
        < 2 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_low_traffic_cycles_are_expanded_without_shuffle(spark):
    legs = [("A", "B", 0), ("B", "C", 1), ("C", "A", 2)]
    graph = make_graph(
        spark, [(f"{x}{n}", f"{y}{n}", day) for x, y, day in legs for n in range(50)]
    )
    triangles_df = triangles.temporal_triangles(graph).select("ab_distance")
    stages = collect_stage_metrics(
        spark, lambda: assert_rows(triangles_df, [(None,)] * 50)
    )
    assert not any(stage.rows_shuffled for stage in stages)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_triangle_total_matches_brute_force(spark, request, tables):
    flights = read_rows(request.getfixturevalue(tables), "flight_history")
    total_df = triangles.triangle_total(
        triangles.count_per_cycle(make_graph(spark, flights))
    )
    assert total_df.first().triangles == brute_force.triangle_count(flights)


def test_shortest_triangles_match_full_sort_for_large_limit(spark, odd_dir):
    graph = make_graph(spark, read_rows(odd_dir, "flight_history"))
    all_triangles = collect_rows(triangles.temporal_triangles(graph.long_haul(miles=0)))
    expected = sorted(all_triangles, key=lambda triangle: (triangle[-1], triangle))
    assert len(expected) > 60
    assert collect_rows(triangles.shortest_triangles(graph, 60)) == expected[:60]


def test_triangle_counts_scale_to_hub_with_billions_of_two_hop_paths(spark):
    num_spokes = 50_000
    legs = """stack(3, 'HUB', string(id), 1, string(id), 'HUB', 3, string(id), string(id + 1), 2)
              AS (origin, dest, dayofmonth)"""
    flights_df = spark.range(num_spokes).selectExpr(
        legs, "2004 AS year", "1 AS month", "10 AS distance"
    )
    counts_df = triangles.airport_triangle_counts(FlightGraph.from_flights(flights_df))
    assert collect_rows(counts_df.filter("triangles > 0")) == [
        ("HUB", num_spokes - 1, 30, 2)
    ]


def test_clustering_ignores_direction_duplicates_and_self_loops(spark):
    graph = make_graph(spark, ["AB", "AB", "BA", "AC", "BC", "AD", "AA", "EE"])
    triangle_vertices = [("A", 3, 1, 1 / 3), ("B", 2, 1, 1.0), ("C", 2, 1, 1.0)]
    assert_rows(
        clustering_coefficients(graph),
        [*triangle_vertices, ("D", 1, 0, 0.0), ("E", 0, 0, 0.0)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_estimate_is_within_ten_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    flights = read_rows(data_dir, "flight_history")
    ((num_edges, estimate),) = queries.approx_triangle_count(spark, data_dir).collect()
    assert num_edges == len(
        brute_force.extract_edges(filter(brute_force.real_date, flights))
    )
    assert estimate == pytest.approx(brute_force.triangle_count(flights), rel=0.1)


@pytest.mark.parametrize(
    ("days", "expected"), [((10, 11, 12), 1), ((12, 11, 10), 0), ((9, 9, 9), 0)]
)
def test_estimate_is_exact_for_legs_in_same_period(spark, days, expected):
    daily_flights = [("X", "Y", day_number) for day_number in range(400)]
    graph = make_graph(spark, [*daily_flights, *zip("ABC", "BCA", days)])
    assert collect_rows(estimate_triangles(graph, periods=4)) == [(403, expected)]


def test_estimate_supports_counts_beyond_64_bits(spark):
    legs = (
        "stack(3, 'A', 'B', 1, 'B', 'C', 2, 'C', 'A', 3) AS (origin, dest, dayofmonth)"
    )
    flights_df = spark.range(3_000_000).selectExpr(
        legs, "2004 AS year", "1 AS month", "1 AS distance"
    )
    assert_rows(
        estimate_triangles(FlightGraph.from_flights(flights_df)), [(9_000_000, 2.7e19)]
    )
