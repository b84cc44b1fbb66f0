"""Tests for flight history upserts, the late-arrival model and route proposals."""

from datetime import datetime

import pytest

from skylattice.operators.graph import queries as graph_queries
from skylattice.operators.graph.model import FlightGraph
from skylattice.operators.graph.unserved import propose_routes
from skylattice.operators.operations import late_model, queries
from skylattice.operators.operations.history import merge_reports, write_merged_history
from skylattice.sources.schemas import REPORT_SCHEMA
from skylattice.sources.tables import read_table
from skylattice.sql_files import load_reference_sql
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import make_flight, frame


def test_merge_upserts_valid_reports_and_quarantines_invalid_ones(spark, tmp_path):
    def report(report_id, kind, flight_num, **overrides):
        reported_at = datetime(2004, 1, 1, report_id)
        metadata = {"report_id": report_id, "kind": kind, "reported_at": reported_at}
        return (
            make_flight("A", None, uniquecarrier="X", flightnum=flight_num)
            | metadata
            | overrides
        )

    existing = make_flight("A", "B", uniquecarrier="X", flightnum=1, distance=5)
    flights = frame(
        spark,
        [
            existing,
            existing,
            existing | {"flightnum": 2},
            existing | {"flightnum": None},
        ],
    )
    updates = [
        report(1, "correction", 1, dest="C"),
        report(2, "arrival", 1, dest="B", arrdelay=9),
    ]
    other_reports = [report(3, "arrival", 2, dest="B"), report(4, "departure", 3)]
    reports = frame(
        spark, [*updates, *other_reports, report(5, "arrival", None)] * 2, REPORT_SCHEMA
    )
    merged = write_merged_history(flights, reports, str(tmp_path))
    assert_rows(
        merged.select("flightnum", "dest", "distance", "arrdelay", "change"),
        [
            *[(1, "C", 5, 9, "updated")] * 2,
            (2, "B", 5, None, "unchanged"),
            (None, "B", 5, None, "unchanged"),
            (3, None, None, None, "inserted"),
        ],
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("report_id")
    ) == [(5,)]
    history = read_table(spark, str(tmp_path), "flight_history")
    assert_rows(
        merge_reports(history, reports),
        [(*row, "unchanged") for row in collect_rows(history)],
    )


@pytest.mark.parametrize(
    ("tables", "limit"), [("sample_dir", 1.0), ("large_sample_dir", 0.99)]
)
def test_model_beats_carrier_late_rate_baseline_on_holdout(
    spark, request, tables, limit
):
    data_dir = request.getfixturevalue(tables)
    flights = late_model.completed_flights(
        read_table(spark, data_dir, "flight_history")
    )
    flights = flights.select("date", "uniquecarrier", "late").toArrow().to_pandas()
    train_flights = flights[flights.date < queries.FIRST_SCORED_DAY]
    predictions = queries.late_arrival_model(spark, data_dir).toArrow().to_pandas()
    carrier_late_rates = train_flights.groupby("uniquecarrier").late.mean()
    baseline = predictions.uniquecarrier.map(carrier_late_rates).fillna(
        train_flights.late.mean()
    )
    assert len(predictions) == len(flights) - len(train_flights)
    brier_score = ((predictions.probability - predictions.late) ** 2).mean()
    assert brier_score < limit * ((baseline - predictions.late) ** 2).mean()


def test_model_scores_edge_case_flights_without_target_leakage(
    spark, odd_dir, tmp_path
):
    flights = late_model.completed_flights(read_table(spark, odd_dir, "flight_history"))
    late_model.train(flights, f"{tmp_path}/model")
    unseen = [
        make_flight("NEW", None, crsdeptime=-5, arrdelay=n, depdelay=n) for n in (0, 99)
    ]
    unseen = late_model.completed_flights(frame(spark, unseen))
    predictions = late_model.score(unseen, f"{tmp_path}/model")
    on_time_flight_score, late_flight_score = (
        row.probability for row in predictions.collect()
    )
    assert 0 < on_time_flight_score == late_flight_score < 1


@pytest.mark.parametrize("hub_routes", [0, 3, 8])
def test_proposed_routes_are_independent_of_hub_threshold(
    spark, sample_dir, hub_routes
):
    graph = FlightGraph.from_flights(read_table(spark, sample_dir, "flight_network"))
    sql = load_reference_sql(graph_queries.unserved_routes)
    assert_matches_sql(propose_routes(graph, 3, hub_routes), sql, sample_dir)


def test_propose_routes_scales_to_two_hubs_with_billions_of_two_hop_paths(spark):
    spokes = spark.range(40_000).selectExpr("format_string('S%05d', id) AS spoke")
    edges_expr = (
        "stack(4, 'G', spoke, spoke, 'G', 'H', spoke, spoke, 'H') AS (src, dst)"
    )
    proposed = propose_routes(FlightGraph(spokes.selectExpr(edges_expr)), 1)
    assert_rows(
        proposed.groupBy("dst", "transfer_airports", "via").count(),
        [
            ("S00000", 2, "G", 39_999),
            ("S00001", 2, "G", 1),
            ("G", 40_000, "S00000", 1),
            ("H", 40_000, "S00000", 1),
        ],
    )
