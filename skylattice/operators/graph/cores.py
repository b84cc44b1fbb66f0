"""K-core decomposition of the airport graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, least

from skylattice.operators.graph.model import (
    FlightGraph,
    join_endpoint_attribute,
    endpoints,
    neighbours,
)
from skylattice.plans.lineage import (
    MaterializedFrame,
    materialize_as_parquet,
    checkpoint,
    materialize,
)

_DOUBLINGS_PER_CHECKPOINT = 4
_STEPS_PER_COMPACTION = 16


def core_numbers(graph: FlightGraph) -> DataFrame:
    """Return ``id, core``, where ``core`` is the largest k whose k-core contains the airport.

    All airports in a chain of degree at most two share a core number, so each chain is first
    contracted to a single node. A chain with no external edges is an isolated cycle or path.
    """
    edges = checkpoint(neighbours(graph.routes))
    degrees = materialize(_degrees(edges))
    chain_edges = join_endpoint_attribute(edges, degrees, "degree").filter(
        "src_degree <= 2 AND dst_degree <= 2"
    )
    nodes = materialize(
        degrees.frame.join(_find_chain_leaders(chain_edges), "id", "left").selectExpr(
            "id", "degree", "coalesce(leader, id) AS node"
        )
    )
    # Keep parallel edges, since both ends of a chain may connect to the same airport.
    contracted = join_endpoint_attribute(edges, nodes, "node").filter(
        "src_node != dst_node"
    )
    cores = _converge_core_numbers(
        materialize(contracted.selectExpr("src_node AS src", "dst_node AS dst"))
    )
    node_cores = materialize(
        nodes.frame.unionByName(
            cores.selectExpr("id AS node", "core"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(expr("coalesce(min(core), min(degree)) AS core"))
    )
    return (
        endpoints(graph.routes)
        .join(nodes.frame.join(node_cores.for_join(), "node"), "id", "left")
        .selectExpr("id", "int(coalesce(core, 0)) AS core")
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("src").alias("id")).agg(F.count("*").alias("degree"))


def _find_chain_leaders(edges: DataFrame) -> DataFrame:
    """Return ``id, leader``, where the leader is the smallest airport code in each chain or cycle.

    Uses pointer doubling: each airport sends its current leader to its two ``partners`` and points
    them at each other, doubling the pointer distance at every step.
    """
    messages_expr = """stack(3, id, NULL, true, get(partners, 0), get(partners, 1), false,
                       get(partners, 1), get(partners, 0), false) AS (id, partner, own)"""
    state = edges.groupBy(col("src").alias("id")).agg(
        collect_list("dst").alias("partners")
    )
    state = state.withColumn("leader", col("id"))
    while True:
        for _ in range(_DOUBLINGS_PER_CHECKPOINT):
            state = (
                state.selectExpr(messages_expr, "leader")
                .filter("id IS NOT NULL")
                .groupBy("id")
                .agg(
                    collect_list("partner").alias("partners"),
                    expr("min(leader) < min(if(own, leader, NULL)) AS changed"),
                    F.min("leader").alias("leader"),
                )
            )
        materialized = materialize(state, changes="count_if(changed)")
        state = materialized.frame
        if not materialized.metrics["changes"]:
            return state.select("id", "leader")


def _converge_core_numbers(edges: MaterializedFrame) -> DataFrame:
    """Return ``id, core`` for the nodes of ``edges``, which must include both directions.

    Estimates start at the degree and decrease to the h-index of the neighbours' estimates
    (Montresor, De Pellegrini and Miorandi, 2013). Each node keeps a histogram of its neighbours'
    estimates. When an estimate decreases, deltas are appended to the neighbours' histograms and
    only those neighbours are recomputed. Shuffle and write volume per step therefore scales with
    the number of changes rather than the graph size.
    """
    degrees = materialize_as_parquet(_degrees(edges.frame))
    upper_bound = f"{edges.rows + 1}L"
    histograms = degrees.selectExpr(
        "id", f"{upper_bound} AS estimate", "degree AS neighbours"
    )
    changed = materialize(
        degrees.selectExpr("id", f"{upper_bound} AS previous", "degree AS core")
    )
    for step in count(1):
        if not changed.rows:
            break
        deltas = materialize(
            edges.frame.join(changed.for_join(), expr("src = id"))
            .selectExpr(
                "dst AS id", "stack(2, previous, -1, core, 1) AS (estimate, change)"
            )
            .groupBy("id", "estimate")
            .agg(F.sum("change").alias("neighbours")),
            as_parquet=True,
        )
        affected = histograms.join(deltas.for_join(), "id", "semi")
        changed = materialize(
            _update_core_estimates(affected, deltas.frame).filter("core < previous")
        )
        histograms = histograms.union(deltas.frame)
        if step % _STEPS_PER_COMPACTION == 0:
            compacted = histograms.groupBy("id", "estimate").agg(
                F.sum("neighbours").alias("neighbours")
            )
            histograms = materialize_as_parquet(compacted.filter("neighbours > 0"))
    return _update_core_estimates(histograms, histograms.limit(0))


def _update_core_estimates(histograms: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each node's h-index before and after applying the deltas as ``id, previous, core``.

    A hub's window partition scales with its neighbours' distinct estimates, not with its degree.
    """

    def h_index_candidate(count_col: str) -> Column:
        cumulative_count = F.sum(count_col).over(
            Window.partitionBy("id").orderBy(desc("estimate"))
        )
        return least("estimate", cumulative_count)

    return (
        histograms.selectExpr("*", "neighbours AS before")
        .union(deltas.selectExpr("*", "0"))
        .select(
            "id",
            h_index_candidate("before").alias("previous"),
            h_index_candidate("neighbours").alias("core"),
        )
        .groupBy("id")
        .agg(F.max("previous").alias("previous"), F.max("core").alias("core"))
    )
