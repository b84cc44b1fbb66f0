"""Tests for data quality checks. All corrupt lines and records are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from skylattice.operators.quality.audit import audit_flights
from skylattice.operators.quality.conflicts import (
    find_distance_conflicts,
    count_duplicate_flights,
)
from skylattice.operators.quality.csv_lines import (
    infer_column_types,
    get_rejected_lines,
)
from skylattice.plans.partitions import ROWS_PER_TASK_SETTING
from skylattice.sources.schemas import CSV_LINE_SCHEMA
from tests.compare import assert_rows, collect_rows
from tests.conftest import settings_applied
from tests.stages import collect_stage_metrics
from tests.tables import make_flight, frame

VALID_FLIGHT = make_flight(
    "AAA", "BBB", dayofweek=4, deptime=2400, distance=1, cancelled=0, diverted=0
)


def make_csv_lines_df(spark, *lines, first_line_no=1):
    rows = (
        {"file_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=first_line_no)
    )
    return frame(spark, rows, CSV_LINE_SCHEMA)


def test_rejected_lines_report_first_failure_reason(spark):
    header = "DISTANCE,Origin,Year,year,Remark"
    accepted = [
        "",
        header,
        "+07,x,-2147483648,x,x",
        "NA,,,,",
        "000000000002147483647,1.5,0,,",
    ]
    rejected = {
        "x,y": ("too_few_fields", None),
        "1,x,1,1,1,": ("too_many_fields", None),
        "12.0,x,na,,": ("bad_integer", "distance"),
        "1,x, 12,,": ("bad_integer", "year"),
        "1,x,2147483648,,": ("bad_integer", "year"),
        "1,x,12\u2028,,": ("bad_integer", "year"),
        "NAN,x,1,,": ("bad_integer", "distance"),
        "-,x,1,,": ("bad_integer", "distance"),
    }
    result_df = get_rejected_lines(
        make_csv_lines_df(spark, header, *accepted, *rejected)
    )
    assert {
        row.line: (row.reason, row.bad_column) for row in result_df.collect()
    } == rejected


@pytest.mark.parametrize("width", [200, 201, 3000])
def test_line_validation_is_independent_of_column_count(spark, width):
    header = "".join(f"c{n}," for n in range(width - 1)) + "Year"
    prefix = "x," * (width - 1)
    lines_df = make_csv_lines_df(
        spark, header, prefix + "2003", prefix + "3.5", prefix + "1,2", prefix[:-1]
    )
    assert_rows(
        get_rejected_lines(lines_df).select("line_no", "reason", "bad_column"),
        [
            (3, "bad_integer", "year"),
            (4, "too_many_fields", None),
            (5, "too_few_fields", None),
        ],
    )


def test_lines_are_rejected_when_header_is_missing(spark):
    lines_df = make_csv_lines_df(spark, "Year", "", first_line_no=2)
    assert collect_rows(get_rejected_lines(lines_df)) == [
        (1, 2, "Year", "no_header", None)
    ]
    assert collect_rows(infer_column_types(lines_df)) == []


def test_infers_narrowest_type_that_fits_all_values(spark):
    lines_df = make_csv_lines_df(
        spark,
        "a,b,c,d,e,f",
        "1,1,1,1,1,NA",
        f"-{2**31},{2**31},{2**63},-.5e-3,1e,",
        "wrong,width",
    )
    assert_rows(
        infer_column_types(lines_df).select("position", "inferred_type", "null_values"),
        zip(
            range(1, 7),
            ["int", "bigint", "double", "double", "string", "string"],
            [0] * 5 + [2],
        ),
    )


def test_audit_writes_each_record_once_with_violated_rules(spark, tmp_path):
    violations = {
        ("bad_date",): {"month": 2, "dayofmonth": 30},
        ("bad_weekday",): {"dayofweek": None},
        ("bad_clock", "bad_distance"): {"arrtime": 1275, "distance": 0},
        ("bad_airport",): {"dest": "BBB\n"},
        ("bad_flag", "bad_cancellation_code"): {"cancelled": 1, "diverted": 2},
    }
    flights_df = frame(
        spark,
        [
            VALID_FLIGHT,
            VALID_FLIGHT,
            *(VALID_FLIGHT | overrides for overrides in violations.values()),
        ],
    )
    summary_df = audit_flights(flights_df, f"{tmp_path}/audit")

    assert_rows(
        summary_df,
        [("any", 5, 7), *((rule, 1, 7) for rules in violations for rule in rules)],
    )
    expected = [
        (*record, rules)
        for record, rules in zip(collect_rows(flights_df), [(), (), *violations])
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/audit/verdict=sound"), expected[:2])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/audit/verdict=quarantine"), expected[2:]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        audit_flights(flights_df, f"{tmp_path}/audit")


def test_audit_writes_records_without_buffering_in_memory(spark, tmp_path):
    flights_df = frame(
        spark, [VALID_FLIGHT, VALID_FLIGHT | {"distance": 0}, VALID_FLIGHT] * 50
    )
    stages = collect_stage_metrics(
        spark, lambda: audit_flights(flights_df, f"{tmp_path}/audit")
    )
    assert stages and not any(stage.execution_memory for stage in stages)
    counts_df = spark.read.parquet(f"{tmp_path}/audit").groupBy("verdict").count()
    assert_rows(counts_df, [("sound", 100), ("quarantine", 50)])


def test_duplicate_counts_distinguish_exact_duplicates_from_revisions(spark):
    original = VALID_FLIGHT | {"uniquecarrier": "X", "flightnum": 1}
    revisions = [original | {"arrdelay": 5}, original | {"depdelay": 5}]
    records = [
        original,
        original,
        original,
        *revisions,
        original | {"flightnum": 2},
        VALID_FLIGHT,
    ]
    assert collect_rows(count_duplicate_flights(frame(spark, records))) == [
        ("X", 2004, 1, 6, 2, 2, 2)
    ]


@pytest.mark.parametrize("count", [200, 400])
def test_duplicate_detection_task_count_scales_with_input_size(spark, count):
    records = [
        VALID_FLIGHT | {"uniquecarrier": "X", "flightnum": n} for n in range(count)
    ] * 2
    with settings_applied(spark, {ROWS_PER_TASK_SETTING: "8"}):
        result_df = count_duplicate_flights(frame(spark, records))
    expected = [("X", 2004, 1, 2 * count, count, count, 0)]
    stages = collect_stage_metrics(spark, lambda: assert_rows(result_df, expected))
    assert max(stage.tasks for stage in stages) >= len(records) / 8


def test_distance_conflicts_use_mode_across_both_directions(spark):
    distances = [
        ("AB", 9),
        ("BA", 9),
        ("AB", 5),
        *[("AB", 0)] * 3,
        ("AC", None),
        ("AD", 7),
        ("AA", 0),
    ]
    flights_df = frame(
        spark, [make_flight(*route, distance=miles) for route, miles in distances]
    )
    assert_rows(
        find_distance_conflicts(flights_df),
        [("A", "B", 6, 9, 1, 3), ("A", "C", 1, None, 0, 1)],
    )
