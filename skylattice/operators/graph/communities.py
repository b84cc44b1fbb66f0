"""Detect airport communities using label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skylattice.operators.graph.model import (
    FlightGraph,
    join_endpoint_attribute,
    with_reverse_edges,
)
from skylattice.plans.lineage import checkpoint, materialize
from skylattice.plans.skew import SaltedTable

ITERATIONS = 5

_ITERATIONS_PER_CHECKPOINT = 5


def label_propagation(graph: FlightGraph, iterations: int = ITERATIONS) -> DataFrame:
    """Run synchronous label propagation for a fixed number of iterations and return ``id, label``.

    Each airport starts with its own code as its label, then adopts the most common label among its
    neighbors, weighted by flights in either direction. Ties go to the smallest label. Labels can
    oscillate indefinitely, so there is no convergence check.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    edges = SaltedTable(
        with_reverse_edges(graph.routes, "flights")
        .groupBy(col("src").alias("id"), "dst")
        .agg(F.sum("flights").alias("votes")),
        ["id"],
    )
    dst_id = col("dst").alias("id")
    votes = F.sum("votes").alias("votes")
    top_label = expr("min(struct(-votes, label)).label AS label")
    # Initial labels are unique, so the first iteration can skip summing votes per label.
    labels = edges.frame.withColumnRenamed("id", "label").groupBy(dst_id).agg(top_label)
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            labels = checkpoint(labels)
        labels = (
            edges.join(labels)
            .groupBy("dst", "label")
            .agg(votes)
            .groupBy(dst_id)
            .agg(top_label)
        )
    return labels


def community_summary(graph: FlightGraph, labels: DataFrame) -> DataFrame:
    """Summarize each community's size, main airport and traffic, given ``id, label`` per airport.

    Returns ``label, airports, main_airport, internal_flights, outgoing_flights,
    incoming_flights``. The main airport is the member with the most arrivals plus departures,
    counted over the whole graph.
    """
    airport_traffic = (
        join_endpoint_attribute(
            with_reverse_edges(graph.routes, "flights"), materialize(labels), "label"
        )
        .selectExpr("*", "src_label AS label", "src_label = dst_label AS inside")
        .groupBy("src", "label")
        .agg(
            F.sum("flights").alias("degree"),
            expr("sum(if(forward AND inside, flights, 0)) AS internal"),
            expr("sum(if(forward AND NOT inside, flights, 0)) AS outgoing"),
            expr("sum(if(NOT forward AND NOT inside, flights, 0)) AS incoming"),
        )
    )
    return airport_traffic.groupBy("label").agg(
        count("*").alias("airports"),
        expr("min(struct(-degree, src)).src AS main_airport"),
        F.sum("internal").alias("internal_flights"),
        F.sum("outgoing").alias("outgoing_flights"),
        F.sum("incoming").alias("incoming_flights"),
    )
