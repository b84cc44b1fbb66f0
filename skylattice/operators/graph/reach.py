"""Estimate how many airports lie within a few flights of each airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hll_sketch_agg, hll_union_agg, xxhash64

from skylattice.operators.graph.model import FlightGraph
from skylattice.plans.lineage import checkpoint
from skylattice.plans.skew import SaltedTable

_HOPS_PER_CHECKPOINT = 5


def estimate_reach(graph: FlightGraph, hops: int = 3, precision: int = 11) -> DataFrame:
    """Estimate the number of airports reachable from each airport in at most ``hops`` flights.

    Returns ``id, reach``, where ``reach`` includes the airport itself.

    Near a hub the exact sets cover most of the network, so enumerating them is quadratic. Instead,
    each airport keeps a HyperLogLog sketch and merges its destinations' sketches once per hop
    (Boldi, Rosa and Vigna, 2011). With ``2 ** precision`` registers the standard error is
    ``1.04 / sqrt(2 ** precision)``, 2.3% by default, and small sets are practically exact.
    """
    if hops < 1:
        raise ValueError(f"hops must be at least 1, not {hops}")
    reverse_edges_sql = "stack(3, dst, src, src, src, dst, dst) AS (id, feeder)"
    edges = SaltedTable(graph.routes.selectExpr(reverse_edges_sql).distinct(), ["id"])
    predecessor = col("feeder").alias("id")
    sketches = edges.frame.groupBy(predecessor).agg(
        hll_sketch_agg(xxhash64("id"), precision).alias("sketch")
    )
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    for hop in range(1, hops):
        if hop % _HOPS_PER_CHECKPOINT == 0:
            sketches = checkpoint(sketches)
        sketches = edges.join(sketches).groupBy(predecessor).agg(merged_sketch)
    # Merging a sketch with itself discards its running estimate, which depends on the input order.
    return sketches.selectExpr(
        "id", "hll_sketch_estimate(hll_union(sketch, sketch)) AS reach"
    )
