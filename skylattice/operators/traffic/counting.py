"""Shared aggregations for the traffic statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, expr, weekofyear, year

from skylattice.functions.dates import flight_date

ROLLUP_COLUMNS = (
    "origin",
    "dest",
    "year",
    "month",
    "dayofmonth",
    "flights",
    "distance",
)


def count_flights(weight: str | None = None) -> Column:
    """Build the ``flights`` aggregate: the row count, or the sum of the ``weight`` column."""
    return expr(
        "count(*) AS flights" if weight is None else f"sum(`{weight}`) AS flights"
    )


def movements(flights: DataFrame) -> DataFrame:
    """Explode each flight into two rows, with ``airport`` set to its origin and its destination."""
    return flights.selectExpr("*", "explode(array(origin, dest)) AS airport")


def weekly_rollup(
    flights: DataFrame, *, by_year: bool = True, apart: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``flights`` and total ``distance`` by route, month and ISO week.

    Each group is represented by its earliest date, so route, month and week statistics give the
    same result on this smaller table (with ``weight="flights"``) as on the raw flights.

    With ``by_year=False`` the rollup is only valid for statistics that aggregate across years, and
    its size does not grow with the number of years. ``apart`` lists additional grouping columns,
    which are included in the output.
    """
    period_cols = ["year", "month"] if by_year else ["month"]
    return (
        flights.withColumn("date", flight_date())
        .groupBy("origin", "dest", *period_cols, weekofyear("date"), *apart)
        .agg(
            F.min("date").alias("date"),
            count_flights(),
            F.sum("distance").alias("distance"),
        )
        .withColumn("year", col("year") if by_year else year("date"))
        .withColumn("dayofmonth", dayofmonth("date"))
        .select(*ROLLUP_COLUMNS, *apart)
    )
