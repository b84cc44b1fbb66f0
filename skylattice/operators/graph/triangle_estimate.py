"""Estimate the number of triangles in a dense graph, with a guaranteed error bound."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile, when

from skylattice.operators.graph.cycles import route_cycles
from skylattice.operators.graph.model import FlightGraph
from skylattice.operators.graph.triangles import count_per_cycle, triangle_total
from skylattice.plans.lineage import materialize


def estimate_triangles(
    graph: FlightGraph, relative_error: float = 0.1, periods: int = 64
) -> DataFrame:
    """Estimate the triangle count to within ``relative_error``.

    Returns one row with ``edges``, the exact number of dated edges, and ``triangles``.

    Dates are split into about ``periods`` buckets of equal traffic. Edge triples in strictly
    increasing buckets give a lower bound, and those in non-decreasing buckets an upper bound. The
    estimate is the midpoint; for steady traffic the bounds lie ``3 / periods`` to either side.
    Falls back to an exact count if the bounds are too wide to guarantee ``relative_error``.
    """
    dated_edges = graph.edges.filter("date IS NOT NULL").selectExpr(
        "src", "dst", "unix_date(date) AS day"
    )
    edge_count, boundaries = _equal_traffic_boundaries(dated_edges, periods)
    lower, upper = (
        _triangle_bounds(dated_edges, boundaries) if edge_count else (0.0, 0.0)
    )
    if (upper - lower) / 2 <= relative_error * lower:
        total = dated_edges.sparkSession.range(1).select(
            lit((lower + upper) / 2).alias("triangles")
        )
    else:
        total = triangle_total(count_per_cycle(graph))
    return total.selectExpr(f"{edge_count}L AS edges", "triangles")


def _equal_traffic_boundaries(
    dated_edges: DataFrame, periods: int
) -> tuple[int, list[int]]:
    """Return the edge count and boundaries: each bucket's first day, then the exclusive end day."""
    fractions = [i / periods for i in range(periods + 1)]
    edge_count, quantiles = (
        dated_edges.groupBy("day")
        .count()
        .agg(
            expr("coalesce(sum(count), 0)"), percentile("day", fractions, col("count"))
        )
        .first()
    )
    if not edge_count:
        return 0, []
    starts = Counter(math.floor(day) for day in quantiles)
    # Give a day that spans several quantiles its own bucket, since no two legs can share a day.
    ends = {day + 1 for day, count in starts.items() if count > 1} | {max(starts) + 1}
    return edge_count, sorted(starts.keys() | ends)


def _triangle_bounds(
    dated_edges: DataFrame, boundaries: list[int]
) -> tuple[float, float]:
    """Compute lower and upper bounds on the triangle count from flights per route and bucket."""
    running_totals_sql = ", ".join(
        f"double(count_if(day < {boundary}))" for boundary in boundaries
    )
    routes = materialize(
        dated_edges.groupBy("src", "dst").agg(
            expr(f"array({running_totals_sql}) AS facts")
        )
    )
    ab, bc, ca, bucket = map(col, ("ab", "bc", "ca", "span"))
    middle_leg_count = bc[bucket + 1] - bc[bucket]
    last_leg_total = ca[len(boundaries) - 1]
    min_count = ab[bucket] * middle_leg_count * (last_leg_total - ca[bucket + 1])
    max_count = ab[bucket + 1] * middle_leg_count * (last_leg_total - ca[bucket])
    bucket_widths_sql = ", ".join(
        str(end - start) for start, end in pairwise(boundaries)
    )
    lower, upper = (
        route_cycles(routes)
        .selectExpr("*", f"posexplode(array({bucket_widths_sql})) AS (span, days)")
        .agg(
            F.sum(min_count),
            F.sum(when(col("days") == 1, min_count).otherwise(max_count)),
        )
        .first()
    )
    return lower or 0.0, upper or 0.0
