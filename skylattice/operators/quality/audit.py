"""Validate flight records against data quality rules and quarantine those that fail."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    weekday,
    when,
)

from skylattice.functions.dates import flight_date, is_valid_hhmm
from skylattice.sources.files import create_file, resolve_hadoop_path
from skylattice.sources.schemas import FIRST_YEAR, LAST_YEAR

ANY_RULE = "any"

_TIME_COLUMNS = ("deptime", "crsdeptime", "arrtime", "crsarrtime")
_AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
# Cancellation reasons: carrier, weather, air system, security.
_CANCELLATION_CODES = ("A", "B", "C", "D")


def build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to a non-null condition that is true when a record violates the rule."""

    def is_true(condition: Column) -> Column:
        return condition.eqNullSafe(True)

    date = flight_date()
    valid_date = is_true(date.isNotNull() & col("year").between(FIRST_YEAR, LAST_YEAR))
    valid_airports = col("origin").rlike(_AIRPORT_CODE_PATTERN) & col("dest").rlike(
        _AIRPORT_CODE_PATTERN
    )
    valid_cancellation_code = is_true(
        col("cancellationcode").isin(*_CANCELLATION_CODES)
    )
    return {
        "bad_date": ~valid_date,
        "bad_weekday": valid_date & ~is_true(col("dayofweek") == weekday(date) + 1),
        "bad_clock": is_true(
            reduce(or_, (~is_valid_hhmm(name) for name in _TIME_COLUMNS))
        ),
        "bad_airport": ~is_true(valid_airports),
        "bad_distance": ~is_true(col("distance") >= 1),
        "bad_flag": ~is_true(expr("cancelled IN (0, 1) AND diverted IN (0, 1)")),
        "bad_cancellation_code": is_true(col("cancelled") == 1)
        & ~valid_cancellation_code,
    }


def audit_flights(flights: DataFrame, output: str) -> DataFrame:
    """Validate flights and write them to the new directory ``output``, partitioned by ``verdict``.

    The verdict is ``sound`` or ``quarantine``, and each record lists its violations in
    ``broken_rules``. Returns ``rule, failed, checked`` for every rule and for ``any``, using
    metrics observed during the writes.

    Each partition is written from a separate scan, so ``flights`` must return the same rows both
    times. A ``partitionBy`` write would first sort all of a task's records in memory.
    """
    file_system, path = resolve_hadoop_path(flights.sparkSession, output)
    if file_system.exists(path):
        raise AnalysisException(f"Path {output} already exists.")
    rules = build_violation_conditions()
    violations = array_compact(array(*(when(col(name), name) for name in rules)))
    flagged = flights.withColumns(rules).withColumn(
        ANY_RULE, reduce(or_, map(col, rules))
    )

    def write_partition(
        verdict: str, condition: Column, *metrics: Column
    ) -> dict[str, int]:
        observation = Observation()
        (
            # Observing before filtering also stops Spark from inlining every rule into the filter.
            flagged.observe(observation, *metrics)
            .filter(condition)
            .select(*flights.columns, violations.alias("broken_rules"))
            .write.parquet(f"{output}/verdict={verdict}")
        )
        return observation.get

    failure_metrics = (count_if(name).alias(name) for name in (*rules, ANY_RULE))
    counts = {
        **write_partition("sound", ~col(ANY_RULE), count("*").alias("checked")),
        **write_partition("quarantine", col(ANY_RULE), *failure_metrics),
    }
    create_file(flights.sparkSession, f"{output}/_SUCCESS", b"")
    rows = (
        f"('{name}', {counts[name]}L, {counts['checked']}L)"
        for name in (*rules, ANY_RULE)
    )
    return flights.sparkSession.sql(
        f"VALUES {', '.join(rows)} AS audit(rule, failed, checked)"
    )
