"""Validate traffic forecasts on held-out months and seasonal clusters against recomputed metrics."""

from collections import defaultdict

import numpy as np
import pytest

from skylattice.operators.traffic import queries
from skylattice.operators.traffic.forecast import forecast_traffic
from skylattice.operators.traffic.seasons import cluster_by_seasonality
from tests.compare import assert_rows, connect_duckdb, collect_rows
from tests.tables import make_flight, frame


def movements(data_dir):
    """Return ``(airport, year, month, movements)`` rows for non-null airports and valid months."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(
            """SELECT airport, year, month, count(*)
               FROM (SELECT unnest([origin, dest]) AS airport, year, month FROM flight_history)
               WHERE airport IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL"""
        ).fetchall()


def make_departures(airport, monthly_counts, year=2003):
    return [
        make_flight(airport, None, year=year, month=month)
        for month, count in enumerate(monthly_counts, start=1)
        for _ in range(count)
    ]


def forecast_errors(spark, data_dir):
    """Return total absolute errors of the forecast and the last-month and yearly-mean baselines."""
    counts = defaultdict(int)
    for airport, year, month, count in movements(data_dir):
        if year is not None:
            counts[airport, (year - 2004) * 12 + month] = count
    training_airports = {airport for airport, month in counts if month < 10}
    result = queries.airport_traffic_forecast(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in result],
        [
            (airport, month, counts[airport, month])
            for airport in training_airports
            for month in (10, 11, 12)
        ],
    )
    assert all(0 <= row.forecast < np.inf for row in result)
    trailing_counts = {
        code: [counts[code, month] for month in range(-2, 10)]
        for code in training_airports
    }
    return (
        sum(abs(row.actual - row.forecast) for row in result),
        sum(abs(row.actual - trailing_counts[row.airport][-1]) for row in result),
        sum(abs(row.actual - np.mean(trailing_counts[row.airport])) for row in result),
    )


def test_forecast_beats_both_baselines_on_held_out_months(spark, large_sample_dir):
    error, last_month_error, yearly_mean_error = forecast_errors(
        spark, large_sample_dir
    )
    assert error < 0.9 * min(last_month_error, yearly_mean_error)


def test_forecast_beats_last_month_baseline_on_small_sample(spark, sample_dir):
    error, last_month_error, _ = forecast_errors(spark, sample_dir)
    assert error < last_month_error


def test_forecast_covers_all_airports_in_edge_case_data(spark, odd_dir):
    assert np.isfinite(forecast_errors(spark, odd_dir)).all()


def test_forecast_reproduces_seasonality_without_data_leakage(spark):
    seasonal_counts = list(range(1, 13))
    training_rows = make_departures("A", seasonal_counts) + make_departures(
        "A", seasonal_counts[:10], 2004
    )
    holdout_rows = make_departures("A", [0] * 10 + [50], 2004) + make_departures(
        "NEW", [9], 2005
    )
    assert_rows(
        forecast_traffic(frame(spark, training_rows + holdout_rows), 2004, 11),
        [("A", 2004, 11, 50, 11.0), ("A", 2004, 12, 0, 12.0), ("A", 2005, 1, 0, 1.0)],
    )


def test_outlier_year_does_not_distort_seasonality(spark):
    flights = make_departures("A", [200] * 12) + make_departures(
        "STRAY", [1], year=1903
    )
    january_forecast = forecast_traffic(frame(spark, flights), 2004, 1, horizon=1)
    forecasts = dict(collect_rows(january_forecast.select("airport", "forecast")))
    assert forecasts == pytest.approx({"A": 200, "STRAY": 0}, abs=5)


def test_forecast_falls_back_to_level_for_unseen_month(spark):
    flights = frame(spark, make_departures("A", [4, 4]))
    assert_rows(forecast_traffic(flights, 2003, 3, horizon=1), [("A", 2003, 3, 0, 4.0)])


def squared_distances(profiles, labels):
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    return ((profiles - [centroids[label] for label in labels]) ** 2).sum(axis=1)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_clusters_have_lower_inertia_than_peak_quarter_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    monthly_counts = defaultdict(lambda: np.zeros(12))
    for airport, _, month, count in movements(data_dir):
        monthly_counts[airport][month - 1] += count
    result = queries.airport_season_clusters(spark, data_dir).collect()
    totals = {
        airport: counts.sum()
        for airport, counts in monthly_counts.items()
        if counts.sum() >= 100
    }
    assert {row.airport: row.movements for row in result} == totals

    counts = np.array([monthly_counts[row.airport] for row in result])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in result])
    peak_quarters = counts.reshape(-1, 4, 3).sum(axis=2).argmax(axis=1)
    distances = squared_distances(profiles, clusters)
    assert set(clusters) == {0, 1, 2, 3}
    assert [row.squared_distance for row in result] == pytest.approx(distances)
    assert distances.sum() < squared_distances(profiles, peak_quarters).sum()


def test_four_distinct_profiles_in_one_quarter_populate_all_clusters(spark):
    monthly_counts = {"A": [3], "B": [0, 3], "C": [0, 0, 3], "D": [1, 1, 1], "E": [6]}
    rows = [
        row
        for airport, counts in monthly_counts.items()
        for row in make_departures(airport, counts)
    ]
    clusters = dict(
        collect_rows(
            cluster_by_seasonality(frame(spark, rows), 1).select("airport", "cluster")
        )
    )
    assert {clusters[airport] for airport in "ABCD"} == {0, 1, 2, 3}
    assert clusters["E"] == clusters["A"]


def test_equal_profiles_share_one_cluster(spark):
    rows = [row for airport in "ABCDEFG" for row in make_departures(airport, [1, 2, 7])]
    result = cluster_by_seasonality(frame(spark, rows), 1).select(
        "cluster", "squared_distance"
    )
    assert_rows(result, [(0, 0.0)] * 7)
