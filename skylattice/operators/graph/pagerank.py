"""PageRank (Brin and Page, 1998) weighted by flight count.

An airport's rank is distributed evenly across its departing flights; dangling nodes (airports with
no departures) contribute nothing. Ranks are rescaled once, after the last iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from skylattice.operators.graph.model import FlightGraph, with_endpoints
from skylattice.plans.lineage import MaterializedFrame, checkpoint, materialize
from skylattice.plans.skew import SaltedTable

RESET_PROBABILITY = 0.15
ITERATIONS = 10

# Iterations in one plan share a single shuffle or broadcast of the routes.
_ITERATIONS_PER_CHECKPOINT = 10


class RankFlow:
    """Runs PageRank iterations over the routes of one graph, or one graph per ``by`` group.

    Each airport gets a zero-weight self-loop that stores its departure count. This keeps airports
    with no arrivals in the result and supplies the out-degree to divide by, so each iteration
    needs only one join and one aggregation.
    """

    def __init__(
        self, routes: DataFrame, reset_probability: float, by: Sequence[str] = ()
    ) -> None:
        if not 0 < reset_probability <= 1:
            raise ValueError(
                f"reset_probability must be in (0, 1], not {reset_probability}"
            )
        self._by = list(by)
        self._damping = 1 - reset_probability
        airports = (
            routes.selectExpr(*by, "stack(2, src, flights, dst, 0L) AS (id, flights)")
            .groupBy(*by, "id")
            .agg(F.sum("flights").alias("departures"))
        )
        route_edges = routes.selectExpr(
            *by, "src AS id", "dst", "flights", "NULL AS own_departures"
        )
        self_loops = airports.selectExpr(*by, "id", "id AS dst", "0L", "departures")
        self._links = SaltedTable(route_edges.union(self_loops), [*by, "id"])

    @property
    def airports(self) -> DataFrame:
        """The departure count of every airport, as ``id, departures``."""
        self_loops = self._links.frame.filter("own_departures IS NOT NULL")
        return self_loops.selectExpr(*self._by, "id", "own_departures AS departures")

    def iterate(
        self,
        ranks: DataFrame,
        reset: Column,
        iterations: int,
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Lazily iterate on ``id, departures, rank``, preserving each airport's ``extra_cols``."""
        contribution_sum = expr(
            "coalesce(sum(rank * flights / nullif(departures, 0)), 0)"
        )
        airport = col("dst").alias("id")
        aggregations = [
            contribution_sum.alias("rank"),
            F.max("own_departures").alias("departures"),
            *(
                expr(f"max(if(own_departures IS NULL, NULL, {name})) AS {name}")
                for name in extra_cols
            ),
        ]
        new_rank = reset + self._damping * col("rank")
        for _ in range(iterations):
            contributions = (
                self._links.join(ranks).groupBy(*self._by, airport).agg(*aggregations)
            )
            ranks = contributions.withColumn("rank", new_rank)
        return ranks

    def run(
        self, initial_rank: Column, reset: Column, iterations: int
    ) -> MaterializedFrame:
        """Iterate from ``initial_rank`` and return materialized ranks with a ``total`` metric."""
        if iterations < 1:
            raise ValueError(f"iterations must be at least 1, not {iterations}")
        ranks = self.airports.withColumn("rank", initial_rank)
        for completed in range(0, iterations, _ITERATIONS_PER_CHECKPOINT):
            batch_iterations = min(_ITERATIONS_PER_CHECKPOINT, iterations - completed)
            materialized = materialize(
                self.iterate(ranks, reset, batch_iterations), total="sum(rank)"
            )
            ranks = materialized.frame
        return materialized


def rescale_ranks(
    ranks: MaterializedFrame, target_total: float, output_col: str
) -> DataFrame:
    """Scale the ranks to sum to ``target_total`` and return ``id`` and ``output_col``."""
    factor = target_total / (ranks.metrics["total"] or 1)
    return ranks.frame.select("id", (col("rank") * factor).alias(output_col))


def pagerank(
    graph: FlightGraph,
    reset_probability: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``id, pagerank`` after a fixed number of iterations, with all ranks starting at 1."""
    flow = RankFlow(graph.routes, reset_probability)
    ranks = flow.run(lit(1.0), lit(reset_probability), iterations)
    return rescale_ranks(ranks, ranks.rows, "pagerank")


def personalized_pagerank(
    graph: FlightGraph,
    source: str | None = None,
    reset_probability: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return personalized PageRank from ``source`` (default: the busiest hub) as ``id, score``.

    Only the source has a nonzero initial score and receives the reset term. Scores sum to 1, or are
    all 0 if the source is not in the graph.
    """
    if source is None:
        source = graph.hubs(1).selectExpr("min(hub)").first()[0]
    flow = RankFlow(graph.routes, reset_probability)
    is_source = col("id").eqNullSafe(source).cast("double")
    return rescale_ranks(
        flow.run(is_source, is_source * reset_probability, iterations), 1, "score"
    )


def monthly_pagerank(
    flights: DataFrame,
    reset_probability: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute PageRank separately for each calendar month as ``year, month, id, pagerank``.

    All months are processed together, so the Spark job count is independent of the month count.
    """
    month_cols = ["year", "month"]
    routes = checkpoint(
        with_endpoints(flights.filter("year IS NOT NULL AND month BETWEEN 1 AND 12"))
        .groupBy(*month_cols, "src", "dst")
        .agg(count("*").alias("flights"))
    )
    flow = RankFlow(routes, reset_probability, by=month_cols)
    ranks = flow.run(lit(1.0), lit(reset_probability), iterations).frame
    means = materialize(
        ranks.groupBy(*month_cols).agg(avg("rank").alias("mean"))
    ).for_join()
    return ranks.join(means, month_cols).selectExpr(
        *month_cols, "id", "rank / mean AS pagerank"
    )
