"""Build a profile table with the main graph metrics for every airport."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skylattice.operators.graph.communities import label_propagation
from skylattice.operators.graph.components import strong_components
from skylattice.operators.graph.degrees import degrees
from skylattice.operators.graph.model import FlightGraph
from skylattice.operators.graph.pagerank import pagerank
from skylattice.plans.lineage import materialize_as_parquet, checkpoint
from skylattice.plans.parallel import run_concurrently


def write_airport_profile(graph: FlightGraph, path: str) -> DataFrame:
    """Write and return the new table ``id, in_degree, out_degree, pagerank, label, component``.

    The flights are scanned once, and the three iterative algorithms run concurrently on the routes.
    """
    profile = degrees(graph.routes, "flights").drop("degree_ratio")
    metrics = run_concurrently(
        profile.sparkSession,
        lambda: pagerank(graph),
        lambda: checkpoint(label_propagation(graph)),
        lambda: strong_components(graph).drop("airports"),
    )
    for metric in metrics:
        profile = profile.join(metric, "id")
    return materialize_as_parquet(profile, path)
