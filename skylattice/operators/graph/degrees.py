"""In-degree (arrivals) and out-degree (departures) per airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skylattice.operators.graph.model import FlightGraph


def in_degrees(graph: FlightGraph) -> DataFrame:
    """Return ``id, in_degree`` for airports with at least one arrival."""
    return (
        graph.edges.selectExpr("dst AS id")
        .groupBy("id")
        .agg(count("*").alias("in_degree"))
    )


def out_degrees(graph: FlightGraph) -> DataFrame:
    """Return ``id, out_degree`` for airports with at least one departure."""
    return (
        graph.edges.selectExpr("src AS id")
        .groupBy("id")
        .agg(count("*").alias("out_degree"))
    )


def degree_ratios(graph: FlightGraph) -> DataFrame:
    """Return arrivals per departure as ``id, degree_ratio`` for airports that have both."""
    return (
        degrees(graph.edges)
        .filter("degree_ratio IS NOT NULL")
        .select("id", "degree_ratio")
    )


def degrees(edges: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute ``id, in_degree, out_degree, degree_ratio`` per endpoint in one scan, with no join.

    ``edges`` may be a streaming DataFrame. Each edge counts once unless weighted by ``weight_col``.
    The ratio is null if either degree is 0.
    """
    weight_expr = "1L" if weight_col is None else f"bigint(`{weight_col}`)"
    return (
        edges.selectExpr(
            f"stack(2, dst, {weight_expr}, 0L, src, 0L, {weight_expr}) AS (id, arrives, departs)"
        )
        .groupBy("id")
        .agg(F.sum("arrives").alias("in_degree"), F.sum("departs").alias("out_degree"))
        .selectExpr("*", "nullif(in_degree, 0) / nullif(out_degree, 0) AS degree_ratio")
    )
