"""Propagate trust and distrust scores from seed hosts over the host link graph.

Trust is personalised PageRank from the trusted seeds (Gyongyi, Garcia-Molina and Pedersen, 2004).
Distrust is personalised PageRank from the blocked seeds on the reversed graph, since a host is
responsible for its outgoing links but not its incoming ones (Krishnan and Raj, 2006).

Distrust is divided by a host's in-degree, so it is diluted around popular hosts. Exposure is not:
it is the share of a host's own personalised PageRank that falls on blocked seeds, and depends only
on where its outgoing links lead. All three scores are computed in the same loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from skylattice.llm.hot_keys import GroupTable
from skylattice.plans.lineage import materialize_as_parquet, materialize
from skylattice.plans.skew import SaltedTable

_STEPS_PER_CHECKPOINT = 5


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int = 20,
    with_exposure: bool = False,
) -> DataFrame:
    """Return ``host, trust, distrust`` for each host within ``steps`` hops of a seed.

    ``links`` has columns ``src, dst`` and ``seeds`` has ``host, trusted``. Both are deduplicated;
    rows containing nulls and self-loops are ignored. Every seed starts with one unit of mass, so
    scores do not shrink as the crawl grows: a seed scores at least ``1 - damping``.
    ``with_exposure`` adds the ``exposure`` column.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    reverse_flows = ["distrust", "exposure"] if with_exposure else ["distrust"]
    flows = ["trust", *reverse_flows]
    transitions = _build_transitions(links, flows)
    seed_flow = explode(
        when(col("trusted"), lit(["trust"])).otherwise(lit(reverse_flows))
    )
    initial_state = seeds.select("trusted", "host").dropna().distinct()
    initial_state = initial_state.select(seed_flow.alias("flow"), "host")
    # ``moving`` is the mass received in the latest step, and ``visits`` is the cumulative mass.
    state = initial_state.withColumns({"moving": lit(1.0), "visits": lit(1.0)})
    for step in range(1, steps + 1):
        state = _propagate_step(state, transitions, damping)
        if step % _STEPS_PER_CHECKPOINT == 1:
            checkpoint = materialize(state, as_parquet=True, moving="sum(moving)")
            state = checkpoint.frame
            if not checkpoint.metrics["moving"]:
                break
    score = col("visits") * (1 - damping)
    return state.groupBy("host").agg(
        *(
            F.sum(when(col("flow") == flow, score).otherwise(0.0)).alias(flow)
            for flow in flows
        )
    )


def _build_transitions(links: DataFrame, flows: list[str]) -> SaltedTable:
    """Build the ``flow, host, target, choices`` transition table, where ``choices`` is the degree.

    Trust follows the direction of a link; distrust and exposure follow it in reverse.
    """
    bidirectional_edges = materialize_as_parquet(
        links.select("src", "dst").filter("src != dst").distinct()
    ).selectExpr("stack(2, true, src, dst, false, dst, src) AS (trusted, host, target)")
    degrees = bidirectional_edges.groupBy("trusted", "host").agg(
        count("*").alias("choices")
    )
    transitions = GroupTable(degrees, ["trusted", "host"], "choices").join(
        bidirectional_edges, col("target")
    )
    # Exposure is divided by the receiving host's out-degree, so it transposes trust's transitions.
    transitions = transitions.selectExpr(
        """stack(2, if(trusted, 'trust', 'distrust'), host, target,
                    if(trusted, 'exposure', NULL), target, host) AS (flow, host, target)""",
        "choices",
    )
    return SaltedTable(transitions.filter(col("flow").isin(flows)), ["flow", "host"])


def _propagate_step(
    state: DataFrame, transitions: SaltedTable, damping: float
) -> DataFrame:
    """Propagate mass by one hop, carrying totals through the join so ``state`` is read once."""
    contribution_sql = f"target, moving * {damping!r}D / choices, 0D"
    return (
        transitions.join(state, "left")
        .selectExpr(
            "flow",
            f"stack(2, host, 0D, visits, {contribution_sql}) AS (host, moving, visits)",
        )
        .filter("host IS NOT NULL")
        .groupBy("flow", "host")
        .agg(
            F.sum("moving").alias("moving"), expr("max(visits) + sum(moving) AS visits")
        )
    )
