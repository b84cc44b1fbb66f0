"""Overall and weekly flight counts for directed routes."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from skylattice.functions.dates import flight_date
from skylattice.operators.traffic.counting import count_flights
from skylattice.plans.ranking import Extreme, order_by_extreme, nulls_last

ROUTE = ("origin", "dest")


def top_routes(flights: DataFrame, n: int, *, weight: str | None = None) -> DataFrame:
    """Find the top ``n`` routes by flight count.

    Returns ``origin, dest, flights``. Ties are broken by airport code, ascending.
    """
    totals = flights.groupBy(*ROUTE).agg(count_flights(weight))
    return totals.orderBy(desc("flights"), *nulls_last(*ROUTE)).limit(n)


def weekly_route_counts(
    flights: DataFrame,
    frequency: int,
    *,
    by_year: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Count the ISO weeks in which each route had exactly ``frequency`` flights.

    Returns ``origin, dest, weeks``. Weeks with the same number are aggregated across years unless
    ``by_year`` is set. Flights without a valid date and routes with no matching week are excluded.
    """
    week_exprs = ["weekofyear(date) AS week"]
    if by_year:
        week_exprs.append("extract(YEAROFWEEK FROM date) AS week_year")
    return (
        flights.withColumn("date", flight_date())
        .groupBy(*ROUTE, *map(expr, week_exprs))
        .agg(count_flights(weight))
        .filter(f"week IS NOT NULL AND flights = {frequency:d}")
        .groupBy(*ROUTE)
        .agg(count("*").alias("weeks"))
    )


def weekly_extreme_route(
    flights: DataFrame,
    frequency: int,
    extreme: Extreme,
    *,
    rank_by: Literal["route", "weeks"] = "route",
    by_year: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return the top-ranked row of ``weekly_route_counts``, or no rows if no route qualifies.

    ``rank_by="route"`` selects the last or first route by airport code. ``rank_by="weeks"`` selects
    the route with the most or fewest matching weeks, breaking ties by airport code, ascending.
    """
    if rank_by == "route":
        order_by = [order_by_extreme(col_name, extreme) for col_name in ROUTE]
    elif rank_by == "weeks":
        order_by = [order_by_extreme("weeks", extreme), *nulls_last(*ROUTE)]
    else:
        raise ValueError(f"rank_by must be 'route' or 'weeks', not {rank_by!r}")
    counts = weekly_route_counts(flights, frequency, by_year=by_year, weight=weight)
    return counts.orderBy(*order_by).limit(1)
