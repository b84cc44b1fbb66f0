import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from skylattice.operators.operations import queries
from skylattice.operators.operations.connections import (
    _movements_per_minute,
    count_connections,
)
from skylattice.operators.operations.itineraries import fastest_itineraries
from skylattice.operators.operations.punctuality import (
    carrier_scorecard,
    delay_carryover,
    delay_causes,
)
from skylattice.operators.operations.status import get_latest_status
from skylattice.plans.partitions import ROWS_PER_TASK_SETTING
from skylattice.plans.skew import ROWS_PER_SLICE_SETTING
from skylattice.sources.schemas import REPORT_SCHEMA
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.conftest import settings_applied
from tests.stages import collect_stage_metrics
from tests.tables import day, make_flight, frame, read_rows


def leg(origin, dest, dep_time, arr_time, day_number=0, minutes=60, carrier="X"):
    schedule = {
        "crsdeptime": dep_time,
        "crsarrtime": arr_time,
        "crselapsedtime": minutes,
    }
    return make_flight(
        origin, dest, day_number, uniquecarrier=carrier, flightnum=dep_time, **schedule
    )


def test_scorecard_measures_only_completed_flights(spark):
    completed = [make_flight("A", "B", arrdelay=delay) for delay in range(6, 16)]
    disrupted = [
        make_flight("A", "B", arrdelay=900, cancelled=1),
        make_flight("A", "B", diverted=1),
    ]
    assert_rows(
        carrier_scorecard(
            frame(spark, [*completed, *disrupted, make_flight("A", "B", month=2)])
        ),
        [
            (None, 2004, 1, 12, 1, 1, 10, 0.9, 10.5, 14),
            (None, 2004, 2, 1, 0, 0, 0, None, None, None),
        ],
    )


def test_delay_causes_are_attributed_only_when_they_sum_to_arrival_delay(spark):
    def delayed_flight(minutes, carrier, weather):
        other_causes = {"nasdelay": 0, "securitydelay": 0, "lateaircraftdelay": 0}
        return {
            "arrdelay": minutes,
            "carrierdelay": carrier,
            "weatherdelay": weather,
            **other_causes,
        }

    unexplained = [
        delayed_flight(20, 5, 5),
        delayed_flight(20, 25, -5),
        delayed_flight(20, 20, None),
    ]
    flights = [delayed_flight(40, 30, 10), delayed_flight(14, 14, 0), *unexplained]
    assert_rows(
        delay_causes(frame(spark, flights)).drop("uniquecarrier"),
        [("carrier", 1, 30, 0.3), ("weather", 1, 10, 0.1), ("unexplained", 3, 60, 0.6)],
    )


@pytest.mark.parametrize(
    ("correction_id", "minute"), [(9, 31), (9, 30), (1, 30), (1, 29)]
)
def test_correction_overrides_arrival_values_regardless_of_order(
    spark, correction_id, minute
):
    def report(report_id, kind, report_minute, dest, **overrides):
        reported_at = datetime(2004, 1, 1, 7, report_minute)
        metadata = {"report_id": report_id, "kind": kind, "reported_at": reported_at}
        return leg("A", dest, 600, 700) | metadata | overrides

    reports = [
        report(3, "departure", 0, "B", depdelay=5),
        report(4, "correction", 1, "D", depdelay=6),
        report(5, "arrival", 30, "B", depdelay=5, arrdelay=7),
        report(correction_id, "correction", minute, "C"),
    ]
    status = get_latest_status(frame(spark, reports, REPORT_SCHEMA))
    result = status.select("status", "corrected", "dest", "depdelay", "arrdelay")
    assert collect_rows(result) == [("arrival", True, "C", 6, 7)]


def test_turnarounds_require_same_aircraft_day_and_airport(spark):
    def completed_leg(origin, dest, dep_time, depdelay, arrdelay, day_number=0):
        actuals = {"tailnum": "T", "depdelay": depdelay, "arrdelay": arrdelay}
        return leg(origin, dest, dep_time, 0, day_number) | actuals

    legs = [
        *[completed_leg("A", "B", 600, 0, 40)] * 2,
        completed_leg("B", "C", 900, 25, 14),
        completed_leg("C", "D", 1200, 30, 30),
        completed_leg("ELSEWHERE", "E", 1500, 30, 30),
        completed_leg("E", "A", 600, 30, 30, day_number=1),
    ]
    turnarounds = delay_carryover(frame(spark, legs))
    assert_rows(turnarounds, [("X", "B", 1, 1, 1, 15), ("X", "C", 1, 0, 0, 0)])


@pytest.mark.usefixtures("large_data_plans")
def test_turnarounds_for_placeholder_tail_number_span_block_boundaries(spark):
    rng = random.Random(1)
    legs = [
        (rng.randrange(300), *rng.choices("AB", k=2), n % 40, n % 31)
        for n in range(900)
    ]
    flights = [
        leg(origin, dest, dep_time, 0)
        | {"tailnum": "N/A", "depdelay": depdelay, "arrdelay": arrdelay}
        for dep_time, origin, dest, depdelay, arrdelay in legs
    ]
    turnarounds = [
        (a[2], a[4], b[3]) for a, b in pairwise(sorted(set(legs))) if a[2] == b[1]
    ]
    expected = []
    for airport in "AB":
        delays = [
            turnaround[1:] for turnaround in turnarounds if turnaround[0] == airport
        ]
        late = [(arr, dep) for arr, dep in delays if arr >= 15]
        propagated = sum(dep >= 15 for _, dep in late)
        recovered = sum(arr - dep for arr, dep in late)
        expected.append(("X", airport, len(delays), len(late), propagated, recovered))
    assert_rows(delay_carryover(frame(spark, flights)), expected)


def test_connection_window_is_inclusive_and_spans_midnight(spark):
    inbound = leg("A", "HUB", 2100, 2300)
    valid = [
        leg("HUB", "B", 2345, 100),
        leg("HUB", "B", 2400, 100),
        leg("HUB", "B", 200, 300, 1),
    ]
    invalid = [
        leg("HUB", "B", 2344, 100),
        leg("HUB", "B", 201, 300, 1),
        leg("HUB", "A", 2345, 100),
    ]
    flights = frame(
        spark, [inbound, inbound | {"uniquecarrier": None}, *valid, *invalid]
    )
    assert collect_rows(count_connections(flights)) == [("HUB", 6, 3)]
    assert collect_rows(count_connections(flights, 0, 3000)) == [("HUB", 10, 5)]


def test_connections_are_counted_without_materializing_pairs(spark):
    two_flights = frame(spark, [leg("A", "HUB", 800, 900), leg("HUB", "B", 1000, 1100)])
    flights = two_flights.selectExpr("*", "explode(sequence(1, 200000))")
    assert collect_rows(count_connections(flights)) == [("HUB", 200_000**2, 200_000**2)]


@pytest.mark.parametrize("days", [100, 200])
def test_connection_task_count_scales_with_input_size(spark, days):
    schedule = [("A", "HUB", 800, 900), ("HUB", "B", 1000, 1100)]
    flights = frame(
        spark, [leg(*args, offset) for args in schedule for offset in range(days)]
    )
    with settings_applied(spark, {ROWS_PER_TASK_SETTING: "8"}):
        result = count_connections(flights)
    stages = collect_stage_metrics(
        spark, lambda: assert_rows(result, [("HUB", days, days)])
    )
    assert max(stage.tasks for stage in stages) >= 4 * days / 8


def test_daytime_flight_is_shuffled_once_for_both_departure_and_arrival(spark):
    schedule = [("A", "HUB", 800, 900), ("HUB", "B", 1000, 1100)]
    flights = frame(
        spark, [leg(*args, offset) for args in schedule for offset in range(200)]
    )
    result = count_connections(flights)
    stages = collect_stage_metrics(
        spark, lambda: assert_rows(result, [("HUB", 200, 200)])
    )
    assert 400 <= sum(stage.rows_shuffled for stage in stages) < 500


@pytest.mark.parametrize("slice_rows", ["1", "4", "100000"])
def test_edge_case_connection_counts_are_independent_of_slice_size(spark, slice_rows):
    inbound = leg("A", "HUB", 2300, 10, -1)
    outbound = leg("HUB", "B", 100, 200)
    null_carrier = [flight | {"uniquecarrier": None} for flight in (inbound, outbound)]
    incomplete = [
        outbound | {column: None}
        for column in ("origin", "dest", "month", "crsarrtime")
    ]
    invalid = [
        outbound | {"dest": "HUB"},
        outbound | {"dest": "A"},
        outbound | {"dayofmonth": 32},
    ]
    extreme_dates = [inbound | {"year": year - 1} for year in (2, 9999)]
    extreme_dates += [outbound | {"year": year} for year in (2, 9999)]
    flights = frame(
        spark,
        [
            inbound,
            inbound,
            outbound,
            *null_carrier,
            *incomplete,
            *invalid,
            *extreme_dates,
        ],
    )
    with settings_applied(spark, {ROWS_PER_SLICE_SETTING: slice_rows}):
        assert_rows(count_connections(flights), [("HUB", 8, 4)])
        assert_rows(count_connections(flights.limit(0)), [])


def test_skewed_day_is_distributed_across_connection_tasks(spark):
    flights = frame(spark, [leg(f"A{n}", f"B{n}", 800, 900) for n in range(400)])
    with settings_applied(spark, {ROWS_PER_SLICE_SETTING: "10"}):
        movements = _movements_per_minute(flights, 45, 180)
    partition_sizes = [
        count for _, count in movements.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800
    assert max(partition_sizes) < 3 * 800 / spark.sparkContext.defaultParallelism


def test_fastest_itinerary_need_not_be_direct_or_depart_first(spark):
    flights = [
        leg("HUB", "B", 500, 1100, minutes=360),
        leg("HUB", "A", 600, 700),
        leg("HUB", "A", 1000, 1000),
        leg("A", "B", 1044, 1144),
        leg("A", "B", 1045, 1245),
        leg("B", "TOMORROW", 600, 700, day_number=1),
    ]
    itineraries = fastest_itineraries(frame(spark, flights)).filter("dest != 'A'")
    expected_times = (datetime(2004, 1, 1, 10), datetime(2004, 1, 1, 12, 45))
    assert collect_rows(itineraries) == [
        (
            day(0),
            "HUB",
            "B",
            *expected_times,
            165,
            2,
            ("HUB", "A", "B"),
            ("X 1000", "X 1045"),
        )
    ]


def test_itineraries_have_no_leg_limit(spark):
    legs = [leg(f"S{n}", f"S{n + 1}", 200 * n, 200 * n + 100) for n in range(9)]
    itineraries = fastest_itineraries(frame(spark, legs), "S0").select(
        "dest", "legs", "minutes"
    )
    assert_rows(itineraries, [(f"S{n}", n, 120 * n - 60) for n in range(1, 10)])


@pytest.mark.usefixtures("large_data_plans")
def test_itineraries_avoid_join_explosion_at_skewed_transfer_airport(spark):
    def to_hhmm(minute):
        return minute // 60 * 100 + minute % 60

    inbound = [leg("A", "HUB", to_hhmm(n), to_hhmm(n + 60)) for n in range(1200)]
    outbound = frame(
        spark, [leg("HUB", "B", to_hhmm(n), to_hhmm(n + 60)) for n in range(200, 1200)]
    )
    skewed_outbound = outbound.withColumn(
        "flightnum", expr("explode(sequence(1000, 1999))")
    )
    itineraries = fastest_itineraries(
        frame(spark, inbound).unionByName(skewed_outbound), "A"
    )
    assert_rows(
        itineraries.select("dest", "minutes", "flights"),
        [("HUB", 60, ["X 0"]), ("B", 165, ["X 135", "X 1000"])],
    )


def check_itineraries(spark, data_dir):
    flights = read_rows(data_dir, "flight_history")
    ((hub, _),) = Counter(
        origin for origin, _ in brute_force.extract_edges(flights)
    ).most_common(1)
    timetable = brute_force.build_timetable(flights)
    itineraries = queries.fastest_itineraries(spark, data_dir).collect()
    assert_rows(
        [((row.date, row.dest), (row.minutes, row.arrival)) for row in itineraries],
        brute_force.quickest_journeys(timetable, hub).items(),
    )
    for row in itineraries:
        assert (row.origin, row.stops[0], row.stops[-1]) == (hub, hub, row.dest)
        assert row.legs == len(row.flights) == len(row.stops) - 1
        assert (row.arrival, row.minutes) in find_feasible_arrivals(row, timetable)


def find_feasible_arrivals(itinerary, timetable):
    """Return all ``(arrival, minutes)`` pairs the timetable allows for the itinerary's flights."""
    candidates = None
    for origin, dest, flight_code in zip(
        itinerary.stops, itinerary.stops[1:], itinerary.flights
    ):
        legs = [
            leg[1:4]
            for leg in timetable[itinerary.date, origin]
            if leg[::4] == (dest, flight_code)
        ]
        if candidates is None:
            candidates = {
                (arrival, minutes)
                for departure, arrival, minutes in legs
                if departure == itinerary.departure
            }
            continue
        candidates = {
            (
                arrival,
                elapsed + (departure - prev_arrival) // timedelta(minutes=1) + minutes,
            )
            for prev_arrival, elapsed in candidates
            for departure, arrival, minutes in legs
            if departure - prev_arrival >= timedelta(minutes=45)
        }
    return candidates


def test_itineraries_match_exhaustive_search(spark, sample_dir):
    check_itineraries(spark, sample_dir)


@pytest.mark.usefixtures("large_data_plans")
def test_itineraries_match_exhaustive_search_on_edge_case_tables(spark, odd_dir):
    check_itineraries(spark, odd_dir)
