"""Report the airport graph's size, degrees, communities, components and triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.sections import (
    Section,
    combine_sections,
    print_rejects,
    print_sections,
    print_table,
)
from skylattice.operators.graph.communities import label_propagation
from skylattice.operators.graph.components import strong_components
from skylattice.operators.graph.degrees import degrees
from skylattice.operators.graph.model import (
    LONG_HAUL_MILES,
    FlightGraph,
    sort_by_metric,
)
from skylattice.operators.graph.triangles import (
    count_per_cycle,
    shortest_on_cycles,
    triangle_total,
)
from skylattice.plans.lineage import checkpoint
from skylattice.plans.parallel import run_concurrently
from skylattice.sources.flight_csv import scan_flight_csv, quarantine_rejects
from skylattice.sources.schemas import NETWORK_SCHEMA

COLUMNS = {"airport": "string", "label": "string", "value": "double"}


def run(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Print the report, with example flights and round trips, for the CSV files at ``path``.

    Returns the report as ``section, airport, label, value``, with nulls in the columns a section
    does not use. The files are parsed once, and the analyses run concurrently. Malformed lines are
    counted and quarantined, in the new directory ``rejects`` if specified.
    """
    parsed_df = scan_flight_csv(spark, path, NETWORK_SCHEMA, multiline=multiline)
    load_result = quarantine_rejects(parsed_df, NETWORK_SCHEMA.names, rejects)
    graph = FlightGraph.from_flights(load_result.flights)
    routes_df = graph.routes
    (
        degrees_df,
        communities_df,
        components_df,
        (triangle_count_df, example_triangles_df),
    ) = run_concurrently(
        spark,
        lambda: checkpoint(degrees(routes_df, "flights")),
        lambda: checkpoint(label_propagation(graph)),
        lambda: strong_components(graph),
        lambda: _summarize_triangles(graph),
    )
    sections = [
        *_build_size_sections(graph, degrees_df),
        *_build_ranking_sections(degrees_df, communities_df, components_df),
        Section(
            "long_flights",
            f"Flights of more than {LONG_HAUL_MILES} miles",
            graph.long_haul().flight_count(),
            {"value": "flights"},
        ),
        Section(
            "triangles",
            "Round trips of three flights on increasing dates",
            triangle_count_df,
            {"value": "triangles"},
        ),
    ]
    report_df = combine_sections(sections, COLUMNS)
    print_sections(report_df, sections)
    for caption, examples_df in (
        ("Two of the long flights", graph.long_haul().edges.limit(2)),
        ("Five of the round trips", example_triangles_df),
    ):
        print_table(caption, examples_df.columns, examples_df.collect())
    print_rejects(load_result)
    return report_df


def _summarize_triangles(graph: FlightGraph) -> tuple[DataFrame, DataFrame]:
    """Return the triangle count and up to five example triangles."""
    cycles_df = checkpoint(count_per_cycle(graph))
    return triangle_total(cycles_df), checkpoint(
        shortest_on_cycles(graph.edges, cycles_df.limit(5), 5)
    )


def _build_size_sections(graph: FlightGraph, degrees_df: DataFrame) -> list[Section]:
    airport_count_df = degrees_df.selectExpr("count(*) AS airports")
    return [
        Section(
            "airport_count",
            "Number of airports",
            airport_count_df,
            {"value": "airports"},
        ),
        Section(
            "flight_count",
            "Number of flights",
            graph.flight_count(),
            {"value": "flights"},
        ),
        Section("airports", "Airports", degrees_df, {"airport": "id"}),
    ]


def _build_ranking_sections(
    degrees_df: DataFrame, communities_df: DataFrame, components_df: DataFrame
) -> list[Section]:
    with_ratio_df = degrees_df.filter("degree_ratio IS NOT NULL")
    return [
        Section(
            "in_degree",
            "The five airports with the most arrivals",
            sort_by_metric(degrees_df.filter("in_degree > 0"), "in_degree").limit(5),
            {"airport": "id", "value": "in_degree"},
            falling="value",
        ),
        Section(
            "out_degree",
            "The five airports with the most departures",
            sort_by_metric(degrees_df.filter("out_degree > 0"), "out_degree").limit(5),
            {"airport": "id", "value": "out_degree"},
            falling="value",
        ),
        Section(
            "degree_ratio",
            "The ten airports with the fewest arrivals per departure",
            sort_by_metric(with_ratio_df, "degree_ratio", ascending=True).limit(10),
            {"airport": "id", "value": "degree_ratio"},
            rising="value",
        ),
        Section(
            "communities",
            "Communities: the five airports with the greatest label",
            sort_by_metric(communities_df, "label").limit(5),
            {"airport": "id", "label": "label"},
            falling="label",
        ),
        Section(
            "components",
            "Strongly connected components: the five airports with the greatest component",
            sort_by_metric(components_df, "component").limit(5),
            {"airport": "id", "label": "component"},
            falling="label",
        ),
    ]
