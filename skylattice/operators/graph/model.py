"""Build, store and filter the airport graph."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from skylattice.functions.dates import flight_date
from skylattice.plans.lineage import (
    MaterializedFrame,
    materialize_as_parquet,
    checkpoint,
)

LONG_HAUL_MILES = 500


@dataclass(frozen=True)
class FlightGraph:
    """A directed multigraph with flights as ``edges``: ``src, dst, date, day_of_year, distance``.

    Parallel edges and self-loops are kept. The vertices are the endpoints, so none is isolated.
    """

    edges: DataFrame
    stored_vertices: DataFrame | None = None

    @classmethod
    def from_flights(cls, flights: DataFrame) -> FlightGraph:
        """Build a graph with one edge per flight with both endpoints; invalid dates become null."""
        dated_flights = with_endpoints(flights).withColumn("date", flight_date())
        day_of_year = "dayofyear(date) AS day_of_year"
        return cls(
            dated_flights.selectExpr("src", "dst", "date", day_of_year, "distance")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FlightGraph:
        """Load a graph written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/edges"), spark.read.parquet(f"{path}/vertices")
        )

    def save(self, path: str) -> FlightGraph:
        """Write new tables ``edges`` and ``vertices`` under ``path``; return the stored graph."""
        edges = materialize_as_parquet(self.edges, f"{path}/edges")
        return FlightGraph(
            edges, materialize_as_parquet(endpoints(edges), f"{path}/vertices")
        )

    def cache(self) -> FlightGraph:
        """Cache the edges in executor memory for reuse across queries."""
        self.edges.cache()
        return self

    def unpersist(self) -> FlightGraph:
        """Remove the edges from the cache."""
        self.edges.unpersist()
        return self

    @property
    def vertices(self) -> DataFrame:
        """The distinct airports, in a single ``id`` column."""
        return (
            endpoints(self.edges)
            if self.stored_vertices is None
            else self.stored_vertices
        )

    @cached_property
    def routes(self) -> DataFrame:
        """Parallel edges aggregated to ``src, dst, flights``; checkpointed on first access."""
        return checkpoint(
            self.edges.groupBy("src", "dst").agg(F.count("*").alias("flights"))
        )

    def airport_count(self) -> DataFrame:
        """Return a single row with the vertex count as ``airports``."""
        return self.vertices.selectExpr("count(*) AS airports")

    def flight_count(self) -> DataFrame:
        """Return a single row with the edge count as ``flights``."""
        return self.edges.selectExpr("count(*) AS flights")

    def filter_edges(
        self, column: str, condition: Callable[[Column], Column]
    ) -> FlightGraph:
        """Return the subgraph of edges whose ``column`` satisfies ``condition``.

        A predicate built from Spark functions is pushed down to the scan. A Boolean pandas UDF
        also works, for predicates that can only be expressed in Python.
        """
        return FlightGraph(self.edges.where(condition(col(column))))

    def long_haul(self, miles: int = LONG_HAUL_MILES) -> FlightGraph:
        """Return the subgraph of flights strictly longer than ``miles``."""
        return self.filter_edges("distance", lambda distance: distance > miles)

    def hubs(self, count: int) -> DataFrame:
        """Return the top ``count`` airports by departures as ``hub``."""
        departures = self.routes.groupBy("src").agg(
            F.sum("flights").alias("departures")
        )
        return (
            departures.orderBy(desc("departures"), "src")
            .limit(count)
            .selectExpr("src AS hub")
        )


def with_endpoints(flights: DataFrame) -> DataFrame:
    """Drop flights with a null endpoint and rename ``origin, dest`` to ``src, dst``."""
    valid_flights = flights.where("origin IS NOT NULL AND dest IS NOT NULL")
    return valid_flights.withColumnsRenamed({"origin": "src", "dest": "dst"})


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct values of ``src`` and ``dst`` as ``id``."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def with_reverse_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return every edge and its reverse as ``src, dst, forward``, plus ``extra_cols``."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)", *extra_cols
    )


def neighbours(edges: DataFrame) -> DataFrame:
    """Return deduplicated ``src, dst`` edges in both directions, excluding self-loops."""
    return with_reverse_edges(edges.where("src != dst")).drop("forward").distinct()


def join_endpoint_attribute(
    edges: DataFrame, airports: MaterializedFrame, column: str
) -> DataFrame:
    """Join an airport ``column`` onto the edges as ``src_<column>`` and ``dst_<column>``."""
    lookup = airports.for_join()
    for endpoint in ("src", "dst"):
        edges = edges.join(
            lookup.selectExpr(f"id AS {endpoint}", f"{column} AS {endpoint}_{column}"),
            endpoint,
        )
    return edges


def sort_by_metric(
    airports: DataFrame, column: str, *, ascending: bool = False
) -> DataFrame:
    """Sort a per-airport result by ``column``, breaking ties by ``id``."""
    return airports.orderBy(asc(column) if ascending else desc(column), "id")
