"""Traffic queries over the ``flight_history`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.traffic import forecast, monthly, routes, seasons
from skylattice.operators.traffic.monthly import Metric, Role, sort_by_month
from skylattice.plans.ranking import Extreme
from skylattice.sources.tables import read_table


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_history")


def _monthly_extreme(
    flights: DataFrame, role: Role, extreme: Extreme, metric: Metric
) -> DataFrame:
    return sort_by_month(
        monthly.extreme_airports(flights, role, extreme, metric=metric)
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five routes by flight count."""
    return routes.top_routes(_read_flights(spark, data_dir), 5)


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights in each month of the year."""
    return sort_by_month(monthly.flights_by_month(_read_flights(spark, data_dir)))


def monthly_airport_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's share of monthly departures and arrivals."""
    return monthly.airport_shares(_read_flights(spark, data_dir))


def monthly_max_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's origin with the highest inverse share (roughly, fewest departures)."""
    return _monthly_extreme(
        _read_flights(spark, data_dir), "origin", "max", "inverse_share"
    )


def monthly_min_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's origin with the lowest inverse share (roughly, most departures)."""
    return _monthly_extreme(
        _read_flights(spark, data_dir), "origin", "min", "inverse_share"
    )


def monthly_max_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's destination with the highest inverse share (roughly, fewest arrivals)."""
    return _monthly_extreme(
        _read_flights(spark, data_dir), "dest", "max", "inverse_share"
    )


def monthly_min_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's destination with the lowest inverse share (roughly, most arrivals)."""
    return _monthly_extreme(
        _read_flights(spark, data_dir), "dest", "min", "inverse_share"
    )


def monthly_max_origin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's origin with the highest share of departures."""
    return _monthly_extreme(_read_flights(spark, data_dir), "origin", "max", "share")


def monthly_min_origin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's origin with the lowest share of departures."""
    return _monthly_extreme(_read_flights(spark, data_dir), "origin", "min", "share")


def monthly_max_dest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's destination with the highest share of arrivals."""
    return _monthly_extreme(_read_flights(spark, data_dir), "dest", "max", "share")


def monthly_min_dest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's destination with the lowest share of arrivals."""
    return _monthly_extreme(_read_flights(spark, data_dir), "dest", "min", "share")


def monthly_share_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest and least busy origin and destination per year and month."""
    return monthly.share_extremes(_read_flights(spark, data_dir))


def monthly_min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's airport with the fewest total inbound and outbound miles."""
    return sort_by_month(monthly.min_distance_airports(_read_flights(spark, data_dir)))


def monthly_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's monthly arrivals plus departures as an array."""
    return monthly.monthly_progression(_read_flights(spark, data_dir))


def airport_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's month-over-month and year-over-year growth in movements."""
    return monthly.monthly_growth(_read_flights(spark, data_dir))


def weekly_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the week numbers in which each route had exactly three flights."""
    return routes.weekly_route_counts(_read_flights(spark, data_dir), 3)


def weekly_max_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last route by airport code that has a week number with exactly three flights."""
    return routes.weekly_extreme_route(_read_flights(spark, data_dir), 3, "max")


def weekly_min_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first route by airport code that has a week number with exactly two flights."""
    return routes.weekly_extreme_route(_read_flights(spark, data_dir), 2, "min")


def weekly_max_route_by_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route with the most calendar weeks of exactly three flights."""
    flights = _read_flights(spark, data_dir)
    return routes.weekly_extreme_route(flights, 3, "max", rank_by="weeks", by_year=True)


def weekly_min_route_by_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route with the fewest calendar weeks (at least one) of exactly two flights."""
    flights = _read_flights(spark, data_dir)
    return routes.weekly_extreme_route(flights, 2, "min", rank_by="weeks", by_year=True)


def airport_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual movements per airport for Q4 2004."""
    return forecast.forecast_traffic(_read_flights(spark, data_dir), 2004, 10).drop(
        "year"
    )


def airport_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports with at least 100 movements into four groups by seasonal profile."""
    return seasons.cluster_by_seasonality(_read_flights(spark, data_dir))
