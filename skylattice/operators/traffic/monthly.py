"""Monthly airport traffic statistics.

Flights are pre-aggregated to one row per month and airport, so hubs do not skew window partitions
or collected lists. Months are aggregated across years unless ``by_year`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, min_by, struct

from skylattice.operators.traffic.counting import count_flights, movements
from skylattice.plans.ranking import (
    Extreme,
    order_by_extreme,
    top_n_per_group,
    nulls_last,
)
from skylattice.sources.schemas import FIRST_YEAR, LAST_YEAR

Role = Literal["origin", "dest"]
Metric = Literal["inverse_share", "share"]


def _period_columns(by_year: bool) -> list[str]:
    return ["year", "month"] if by_year else ["month"]


def sort_by_month(df: DataFrame) -> DataFrame:
    """Sort a monthly result by year (if present) and month."""
    return df.orderBy(*nulls_last(*_period_columns("year" in df.columns)))


def flights_by_month(
    flights: DataFrame, *, by_year: bool = False, weight: str | None = None
) -> DataFrame:
    """Count flights per month, returning ``month, flights``."""
    return flights.groupBy(*_period_columns(by_year)).agg(count_flights(weight))


def airport_shares(
    flights: DataFrame,
    roles: Sequence[Role] = ("origin", "dest"),
    *,
    by_year: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Compute each airport's share of monthly departures (role ``origin``) or arrivals (``dest``).

    Returns ``role, month, airport, flights, share, inverse_share``. The inverse share is the N in
    "one in N flights": the monthly total divided by the airport's flights, rounded down.
    """
    period_cols = _period_columns(by_year)
    endpoints = [
        struct(lit(role).alias("role"), col(role).alias("airport")) for role in roles
    ]
    return (
        flights.select("*", inline(array(*endpoints)))
        .groupBy("role", *period_cols, "airport")
        .agg(count_flights(weight))
        .withColumn(
            "total", F.sum("flights").over(Window.partitionBy(*period_cols, "role"))
        )
        .selectExpr(
            "*",
            "flights / total AS share",
            "double(total div flights) AS inverse_share",
        )
        .drop("total")
    )


def extreme_airports(
    flights: DataFrame,
    role: Role,
    extreme: Extreme,
    *,
    metric: Metric = "inverse_share",
    by_year: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Find the airport with the highest or lowest ``metric`` in each month.

    Returns ``month, airport, score``. The least busy airport has the highest inverse share, and the
    busiest has the highest share. Ties are broken by airport code, ascending.
    """
    period_cols = _period_columns(by_year)
    shares = airport_shares(flights, [role], by_year=by_year, weight=weight)
    order_by = [order_by_extreme(metric, extreme), *nulls_last("airport")]
    top_airports = top_n_per_group(shares, [*period_cols, "role"], order_by)
    return top_airports.selectExpr(*period_cols, "airport", f"{metric} AS score")


def share_extremes(flights: DataFrame) -> DataFrame:
    """Find the busiest and least busy origin and destination per year and month, in one scan.

    Returns ``year, month, role, extreme, airport, flights, share``. Ties are broken by airport
    code, ascending.
    """

    def top_airport(extreme: Extreme, sort_key: Column) -> Column:
        row = struct(lit(extreme).alias("extreme"), "airport", "flights", "share")
        return min_by(row, struct(sort_key, isnull("airport"), "airport"))

    count = col("flights")
    return (
        airport_shares(flights, by_year=True)
        .groupBy("year", "month", "role")
        .agg(
            array(top_airport("max", -count), top_airport("min", count)).alias(
                "winners"
            )
        )
        .select("year", "month", "role", inline("winners"))
    )


def min_distance_airports(flights: DataFrame, *, by_year: bool = False) -> DataFrame:
    """Find the airport with the fewest total inbound and outbound miles in each month.

    Returns ``month, airport, total_distance``. Null distances count as 0. Ties are broken by
    airport code, ascending.
    """
    period_cols = _period_columns(by_year)
    distance_totals = (
        movements(flights)
        .groupBy(*period_cols, "airport")
        .agg(expr("coalesce(sum(distance), 0) AS total_distance"))
    )
    return top_n_per_group(
        distance_totals, period_cols, nulls_last("total_distance", "airport")
    )


def monthly_progression(flights: DataFrame, *, weight: str | None = None) -> DataFrame:
    """Collect each airport's arrivals plus departures into an array of ``(month, flights)``.

    Returns ``airport, progression``. The array is sorted by month with nulls last, and omits months
    without traffic.
    """
    entries = (
        "sort_array(collect_list(struct(month IS NULL AS unknown, month, flights)))"
    )
    return (
        movements(flights)
        .groupBy("airport", "month")
        .agg(count_flights(weight))
        .groupBy("airport")
        .agg(
            expr(
                f"transform({entries}, e -> struct(e.month, e.flights)) AS progression"
            )
        )
    )


def monthly_movements(flights: DataFrame) -> DataFrame:
    """Count movements per non-null airport and month, returning ``airport, period, movements``.

    ``period`` is a sequential month index, ``year * 12 + month - 1``.
    """
    return (
        movements(flights.filter("year IS NOT NULL AND month BETWEEN 1 AND 12"))
        .filter("airport IS NOT NULL")
        .groupBy("airport", expr("year * 12L + month - 1 AS period"))
        .agg(F.count("*").alias("movements"))
    )


def monthly_growth(flights: DataFrame) -> DataFrame:
    """Compute each airport's month-over-month change and year-over-year ratio in movements.

    Returns ``airport, year, month, movements, monthly_change, yearly_ratio`` for every month from
    the airport's first to its last, with gaps filled with 0. The change and ratio are null when
    there is no baseline. Only years from ``FIRST_YEAR`` to ``LAST_YEAR`` are included, which bounds
    the length of each series.
    """
    series = (
        monthly_movements(flights.filter(f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"))
        .groupBy("airport")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(period, movements))) AS traffic"
            ),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
    months = series.selectExpr(
        "*", "explode(sequence(first_period, last_period)) AS period"
    )
    return months.withColumn(
        "movements", expr("coalesce(traffic[period], 0)")
    ).selectExpr(
        "airport",
        "int(period div 12) AS year",
        "int(period % 12 + 1) AS month",
        "movements",
        """CASE WHEN period > first_period THEN movements - coalesce(traffic[period - 1], 0) END
           AS monthly_change""",
        "movements / traffic[period - 12] AS yearly_ratio",
    )
