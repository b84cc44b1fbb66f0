"""Compute the number of days until the next direct return flight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, unix_date, when

from skylattice.operators.graph.model import FlightGraph


def next_returns(graph: FlightGraph) -> DataFrame:
    """For each route and flight date, find the first later date with a flight on the reverse route.

    Returns ``src, dst, date, flights, return_date, wait_days``; the last two are null if there is
    no such date. Both directions of a route share a window partition with at most two rows per day.
    Scanning it once in descending date order avoids an inequality self-join.
    """
    later_days_window = (
        Window.partitionBy("low", "high")
        .orderBy(desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def next_date(direction: Column) -> Column:
        return F.min(when(direction, col("date"))).over(later_days_window)

    is_forward = col("src") < col("dst")
    return (
        graph.edges.filter("src != dst AND date IS NOT NULL")
        .groupBy("src", "dst", "date")
        .agg(count("*").alias("flights"))
        .selectExpr("*", "least(src, dst) AS low", "greatest(src, dst) AS high")
        .withColumn("day", unix_date("date"))
        .withColumn(
            "return_date",
            when(is_forward, next_date(~is_forward)).otherwise(next_date(is_forward)),
        )
        .withColumn("wait_days", datediff("return_date", "date"))
        .drop("low", "high", "day")
    )
