"""Propagate minimum values along edges to compute shortest paths and connected components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from skylattice.plans.lineage import materialize
from skylattice.plans.skew import SaltedTable

# Hops in the same query plan reuse a single shuffle or broadcast of the edges.
_HOPS_PER_PASS = 4

# Route networks converge within this many passes unless they contain a long chain.
_PASSES_BEFORE_SHORTCUTS = 5

# A vertex on a bidirectional chain has two incoming and two outgoing edges.
_MAX_PATHS_THROUGH_VERTEX = 4


class BellmanFord:
    """Bellman-Ford relaxation over ``edges``, which have ``src``, ``dst`` and any other columns.

    The state is ``id, value`` plus the ``by`` columns, which identify independent searches. If the
    edges also have a ``by`` column, each search uses only the matching edges. Each vertex keeps the
    minimum value it has received and propagates it only in the hop after it changed.

    ``offer`` is a SQL expression for the message an edge sends to its ``dst``, given the ``value``
    at its source ``id``; null sends no message. ``chained`` holds SQL expressions for the other
    columns of a shortcut edge that combines a ``first`` edge with a ``second``; a null result means
    the two edges do not connect.
    """

    def __init__(
        self,
        edges: DataFrame,
        offer: str = "value",
        chained: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> None:
        self._offer = offer
        self._chained = list(chained)
        self._by = list(by)
        self._link_by = [name for name in by if name in edges.columns]
        self._table = self._prepared(edges)
        self.link_count = self._table.rows

    @property
    def links(self) -> DataFrame:
        """The materialized edges."""
        return self._table.frame.withColumnRenamed("id", "src").drop("travels")

    def after_hops(self, initial_state: DataFrame, hops: int) -> DataFrame:
        """Return the lazily evaluated state after ``hops`` relaxation steps."""
        state = initial_state.selectExpr("*", "true AS changed")
        return self._hop(state, self._table, hops).drop("changed")

    def settled(self, initial_state: DataFrame) -> DataFrame:
        """Iterate until convergence, with no hop limit, and return the materialized state."""
        state = initial_state.selectExpr("*", "true AS changed")
        for table in self._tables():
            result = materialize(
                self._hop(state, table, _HOPS_PER_PASS), changes="count_if(changed)"
            )
            state = result.frame
            if not result.metrics["changes"]:
                break
        return state.drop("changed")

    def _prepared(self, edges: DataFrame) -> SaltedTable:
        keyed_edges = edges.withColumnRenamed("src", "id").selectExpr(
            "*", "true AS travels"
        )
        return SaltedTable(keyed_edges, ["id", "travels", *self._link_by])

    def _hop(self, state: DataFrame, table: SaltedTable, hops: int) -> DataFrame:
        # One copy of each row matches no edge and preserves the current value; changed rows get a
        # second copy that joins to the edges. The state is thus read once per hop, and the query
        # plan grows linearly instead of exponentially.
        copies_sql = "explode(if(changed, array(false, true), array(false))) AS travels"
        current_value = expr("min(if(travels, NULL, value)) AS held")
        min_message = expr(f"min(if(dst IS NULL, NULL, {self._offer})) AS offered")
        receiver = coalesce("dst", "id").alias("receiver")
        for _ in range(hops):
            state = (
                table.join(
                    state.selectExpr(*self._by, "id", "value", copies_sql), "left"
                )
                .groupBy(receiver, *self._by)
                .agg(current_value, min_message)
                .selectExpr(
                    *self._by,
                    "receiver AS id",
                    "least(held, offered) AS value",
                    "coalesce(offered < held, offered IS NOT NULL) AS changed",
                )
            )
        return state.filter("value IS NOT NULL")

    def _tables(self) -> Iterator[SaltedTable]:
        """Yield the edge table for each pass. Later passes add shortcuts that double in length."""
        edges = shortcuts = self.links
        table = self._table
        yield from repeat(table, _PASSES_BEFORE_SHORTCUTS)
        for _ in range(self.link_count.bit_length()):
            new_shortcuts = materialize(self._doubled(shortcuts), as_parquet=True)
            if not new_shortcuts.rows:
                break
            shortcuts = new_shortcuts.frame
            edges = edges.unionByName(new_shortcuts.frame)
            table = self._prepared(edges)
            yield table
        yield from repeat(table)

    def _doubled(self, edges: DataFrame) -> DataFrame:
        """Build a shortcut for each two-edge path on a chain, excluding hubs to limit fan-out."""
        join_keys = ["via", *self._link_by]
        chain_vertices = (
            edges.selectExpr(
                *self._link_by, "stack(2, dst, true, src, false) AS (via, inbound)"
            )
            .groupBy(*join_keys)
            .agg(
                expr(
                    "double(count_if(inbound)) * count_if(NOT inbound) AS ways_through"
                )
            )
            .filter(col("ways_through").between(1, _MAX_PATHS_THROUGH_VERTEX))
        )
        chain_lookup = materialize(chain_vertices).for_join()
        first_edges = edges.selectExpr(
            *self._link_by, "dst AS via", "struct(*) AS first"
        )
        second_edges = edges.selectExpr(
            *self._link_by, "src AS via", "struct(*) AS second"
        )
        return (
            first_edges.join(chain_lookup, join_keys, "semi")
            .join(second_edges.join(chain_lookup, join_keys, "semi"), join_keys)
            .selectExpr(*self._link_by, "first.src", "second.dst", *self._chained)
            .filter("src != dst")
            .dropna()
            .distinct()
        )
