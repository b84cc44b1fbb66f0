"""Forecast each airport's monthly movements with a multiplicative seasonal model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)

from skylattice.operators.traffic.monthly import monthly_movements
from skylattice.plans.lineage import checkpoint


def forecast_traffic(
    flights: DataFrame,
    year: int,
    month: int,
    horizon: int = 3,
    *,
    memory: float = 0.5,
    prior_movements: float = 30.0,
) -> DataFrame:
    """Forecast ``horizon`` months starting at ``year``-``month``, training only on earlier flights.

    Returns ``airport, year, month, actual, forecast`` for each airport with earlier traffic, where
    ``actual`` is the number of movements recorded in the forecast month.

    An airport's seasonal factor is the network-wide factor, scaled by the airport's ratio of
    observed to expected traffic in that calendar month. ``prior_movements`` is added to the
    numerator and denominator, which shrinks small airports towards the network's seasonality. The
    level is the airport's deseasonalized traffic, exponentially weighted with a monthly decay
    factor of ``memory``. The defaults were tuned on forecasts for January to September 2004 of the
    sample history.
    """
    if (
        not 1 <= month <= 12
        or horizon < 1
        or not 0 < memory <= 1
        or prior_movements <= 0
    ):
        raise ValueError(
            "need a month of 1-12, memory in (0, 1] and a positive horizon and prior"
        )
    start = year * 12 + month - 1
    period = col("period")
    traffic = checkpoint(monthly_movements(flights))
    training = traffic.filter(period < start).withColumns(
        {
            "season": pmod(period, 12),
            "recency": F.pow(float(memory), start - 1 - period),
        }
    )
    return (
        _fit_seasonal_model(_build_seasonal_features(training), prior_movements)
        .withColumn("period", explode(sequence(lit(start), lit(start + horizon - 1))))
        .filter("pmod(period, 12) = season")
        .join(traffic.filter(period >= start), ["airport", "period"], "left")
        .selectExpr(
            "airport",
            "int(period div 12) AS year",
            "int(season + 1) AS month",
            "coalesce(movements, 0) AS actual",
            "forecast",
        )
    )


def _build_seasonal_features(training: DataFrame) -> DataFrame:
    """Return airport and network traffic per calendar month, with twelve rows per airport."""
    network_traffic = (
        training.groupBy("period", "season", "recency")
        .agg(F.sum("movements").alias("movements"))
        .groupBy("season")
        .agg(
            F.sum("movements").alias("network_total"),
            # Weight by traffic so that an outlier record with a wrong year does not skew the mean.
            expr("sum(pow(movements, 2)) / sum(movements) AS network_mean"),
            F.sum("recency").alias("recency"),
        )
    )
    airport_traffic = training.groupBy("airport", "season").agg(
        F.sum("movements").alias("total"), expr("sum(movements * recency) AS recent")
    )
    return (
        training.select("airport")
        .distinct()
        .selectExpr("airport", "explode(sequence(0L, 11L)) AS season")
        .join(airport_traffic, ["airport", "season"], "left")
        .fillna({"total": 0, "recent": 0.0})
        # Safe to broadcast: one row per calendar month, so twelve at most.
        .join(broadcast(network_traffic), "season", "left")
    )


def _fit_seasonal_model(features: DataFrame, prior: float) -> DataFrame:
    """Fit the level and seasonal factors, and return ``airport, season, forecast``."""
    airport_window = Window.partitionBy("airport")

    def airport_sum(column: Column | str) -> Column:
        return F.sum(column).over(airport_window)

    expected = (
        airport_sum("total") / airport_sum("network_total") * col("network_total")
    )
    correction = (col("total") + prior) / (expected + prior)
    factor = col("factor")
    level = zeroifnull(
        try_divide(airport_sum("recent"), airport_sum(factor * col("recency")))
    )
    # Fall back to the airport's average factor for calendar months missing from the history.
    forecast = level * coalesce(factor, avg(factor).over(airport_window))
    return features.withColumn("factor", col("network_mean") * correction).select(
        "airport", "season", forecast.alias("forecast")
    )
