"""Report flight statistics by route, month, airport and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, monotonically_increasing_id, when

from skylattice.jobs.sections import (
    Section,
    combine_sections,
    print_rejects,
    print_sections,
)
from skylattice.operators.traffic import monthly, routes
from skylattice.operators.traffic.counting import (
    ROLLUP_COLUMNS,
    count_flights,
    weekly_rollup,
)
from skylattice.plans.ranking import nulls_last
from skylattice.sources.flight_csv import scan_flight_csv, quarantine_rejects

COLUMNS = {"month": "int", "airport": "string", "dest": "string", "value": "bigint"}


def run(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Print the report for the flight CSV files at ``path``.

    Returns the report as ``section, month, airport, dest, value``, with nulls in the columns a
    section does not use. The files are parsed once, directly into a weekly rollup shared by all
    eight sections. Malformed lines are counted and quarantined, in the new directory ``rejects``
    if specified.
    """
    parsed_df = scan_flight_csv(spark, path, multiline=multiline)
    # Give each malformed line a unique id so that the rollup does not merge identical rejects.
    reject_id = when(isnotnull("reject"), monotonically_increasing_id())
    with_reject_ids_df = parsed_df.withColumn("reject_number", reject_id)
    rollup_df = weekly_rollup(
        with_reject_ids_df, by_year=False, apart=["reject", "reject_number"]
    )
    load_result = quarantine_rejects(rollup_df, ROLLUP_COLUMNS, rejects)
    sections = _build_sections(load_result.flights)
    report_df = combine_sections(sections, COLUMNS)
    print_sections(report_df, sections)
    print_rejects(load_result)
    return report_df


def _build_sections(rollup_df: DataFrame) -> list[Section]:
    weight_col = "flights"
    score_columns = {"month": "month", "airport": "airport", "value": "score"}
    weekly_columns = {"airport": "origin", "dest": "dest", "value": "weeks"}
    # Spark computes this once for the three sections that use it.
    departures_df = rollup_df.groupBy("origin", "month").agg(count_flights(weight_col))
    progression_df = monthly.monthly_progression(rollup_df, weight=weight_col)
    first_airports_df = progression_df.orderBy(*nulls_last("airport")).limit(5)
    return [
        Section(
            "top_routes",
            "The five most flown routes",
            routes.top_routes(rollup_df, 5, weight=weight_col),
            {"airport": "origin", "dest": "dest", "value": "flights"},
            falling="value",
        ),
        Section(
            "max_origin",
            "Each month's quietest origin (it has one departure in so many)",
            monthly.extreme_airports(departures_df, "origin", "max", weight=weight_col),
            score_columns,
        ),
        Section(
            "min_origin",
            "Each month's busiest origin (it has one departure in so many)",
            monthly.extreme_airports(departures_df, "origin", "min", weight=weight_col),
            score_columns,
        ),
        Section(
            "min_distance",
            "Each month's airport with the fewest miles flown in and out",
            monthly.min_distance_airports(rollup_df),
            {"month": "month", "airport": "airport", "value": "total_distance"},
        ),
        Section(
            "by_month",
            "Flights per month",
            monthly.flights_by_month(departures_df, weight=weight_col),
            {"month": "month", "value": "flights"},
        ),
        Section(
            "progression",
            "Monthly arrivals plus departures of the first five airports",
            first_airports_df.selectExpr("airport", "inline(progression)"),
            {"airport": "airport", "month": "month", "value": "flights"},
        ),
        Section(
            "weekly_max",
            "The last route in code order with a week of exactly three flights",
            routes.weekly_extreme_route(rollup_df, 3, "max", weight=weight_col),
            weekly_columns,
        ),
        Section(
            "weekly_min",
            "The first route in code order with a week of exactly two flights",
            routes.weekly_extreme_route(rollup_df, 2, "min", weight=weight_col),
            weekly_columns,
        ),
    ]
