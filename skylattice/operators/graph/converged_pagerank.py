"""Resumable, checkpointed PageRank that runs until a guaranteed error bound is met."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skylattice.operators.graph.model import FlightGraph
from skylattice.operators.graph.pagerank import (
    RESET_PROBABILITY,
    RankFlow,
    rescale_ranks,
)
from skylattice.plans.lineage import MaterializedFrame, materialize
from skylattice.sources.batch_table import BatchTable

ITERATIONS_PER_CHECKPOINT = 8

_CHECKPOINT_SCHEMA = "id string, departures bigint, rank double"
_STEPS = range(ITERATIONS_PER_CHECKPOINT)

# Summation order can change a rank by up to this fraction, which matters for very large hubs.
_FLOATING_POINT_NOISE = 1e-12


class NotConverged(RuntimeError):
    """Raised at the iteration limit. Checkpoints are kept, so the next call resumes from them."""


def converged_pagerank(
    graph: FlightGraph,
    state_dir: str,
    *,
    tolerance: float = 0.001,
    reset_probability: float = RESET_PROBABILITY,
    max_iterations: int | None = None,
) -> DataFrame:
    """Return ``id, pagerank``, with each rank within relative ``tolerance`` of the fixed point.

    Ranks are checkpointed under ``state_dir`` by cumulative iteration count, and each call resumes
    from the last complete checkpoint. The fixed point is unique, so ranks from an earlier version
    of the graph are also a valid starting point. ``max_iterations`` applies to this call only and
    is checked at each checkpoint.

    If an iteration changes no rank by more than ``e * reset_probability``, every rank has a
    relative error of at most ``e``; the final rescaling can double that error.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    convergence_threshold = reset_probability * tolerance / (2 + tolerance)
    flow = RankFlow(graph.routes, reset_probability)
    checkpoints = BatchTable(graph.edges.sparkSession, state_dir, _CHECKPOINT_SCHEMA)
    start_iteration = iteration = max(checkpoints.last_batch(), 0)
    saved_ranks = checkpoints.read_batch(iteration).select("id", "rank")
    ranks = flow.airports.join(saved_ranks, "id", "left").fillna({"rank": 1.0})
    residual_threshold = math.inf
    while True:
        iterates = _iterate_to_checkpoint(flow, ranks, reset_probability)
        converged = iterates.metrics["largest_change"] <= convergence_threshold
        iteration += ITERATIONS_PER_CHECKPOINT
        rank_expr = "rank"
        if not converged:
            extrapolation_expr, residual = _build_extrapolation(iterates)
            # Plain iteration always converges; extrapolations do if each halves the best residual.
            if residual < residual_threshold:
                rank_expr = extrapolation_expr
                residual_threshold = residual / 2
        checkpoints.append(
            iterates.frame.selectExpr("id", "departures", f"{rank_expr} AS rank"),
            iteration,
        )
        if converged:
            return rescale_ranks(iterates, iterates.rows, "pagerank")
        if max_iterations is not None and iteration - start_iteration >= max_iterations:
            raise NotConverged(f"PageRank is still moving after {iteration} iterations")
        ranks = checkpoints.read_batch(iteration)


def _rank_column_name(step: int) -> str:
    return "rank" if step == ITERATIONS_PER_CHECKPOINT else f"rank_{step}"


def _iterate_to_checkpoint(
    flow: RankFlow, ranks: DataFrame, reset_probability: float
) -> MaterializedFrame:
    """Iterate to the next checkpoint, keeping every iterate and collecting delta metrics."""
    reset = lit(reset_probability)
    history_cols: list[str] = []
    for step in _STEPS:
        history_cols.append(_rank_column_name(step))
        ranks = flow.iterate(
            ranks.selectExpr("*", f"rank AS {history_cols[-1]}"), reset, 1, history_cols
        )
    deltas = [
        f"({_rank_column_name(step + 1)} - {_rank_column_name(step)})"
        for step in _STEPS
    ]
    inner_products = {
        f"product_{i}_{j}": f"sum({deltas[i]} * {deltas[j]})"
        for i in _STEPS
        for j in _STEPS[i:]
    }
    largest_change = (
        f"coalesce(max(abs{deltas[-1]} - {_FLOATING_POINT_NOISE} * rank), 0)"
    )
    return materialize(
        ranks, total="sum(rank)", largest_change=largest_change, **inner_products
    )


def _build_extrapolation(iterates: MaterializedFrame) -> tuple[str, float]:
    """Return SQL for the minimum-residual combination of the iterates, and its squared residual.

    This is reduced rank extrapolation (Sidi, 2008). It roughly halves the number of iterations.
    """
    gram_matrix = np.array(
        [
            [iterates.metrics[f"product_{min(i, j)}_{max(i, j)}"] for j in _STEPS]
            for i in _STEPS
        ]
    )
    ridge = 1e-14 * np.trace(gram_matrix) * np.eye(ITERATIONS_PER_CHECKPOINT)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(ITERATIONS_PER_CHECKPOINT))
    weights /= weights.sum()
    extrapolation_expr = " + ".join(
        f"{weights[step]:.17e} * {_rank_column_name(step + 1)}" for step in _STEPS
    )
    return extrapolation_expr, weights @ gram_matrix @ weights
