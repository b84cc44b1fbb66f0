"""Flight delay metrics by carrier and cause, and delay propagation between consecutive legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from skylattice.functions.dates import flight_date
from skylattice.plans.lineage import materialize
from skylattice.plans.skew import get_rows_per_slice
from skylattice.sources.schemas import DELAY_THRESHOLD_MINUTES, UNKNOWN_AIRCRAFT

# Maps each delay cause to the column that holds its delay in minutes.
DELAY_CAUSES = {
    "carrier": "carrierdelay",
    "weather": "weatherdelay",
    "air_system": "nasdelay",
    "security": "securitydelay",
    "late_aircraft": "lateaircraftdelay",
}

_DELAY_IF_COMPLETED = "if(cancelled <=> 1 OR diverted <=> 1, NULL, arrdelay) AS delay"
_AIRCRAFT_DAY_KEY = ("tailnum", "date", "uniquecarrier")
_LEG_COLUMNS = ("crsdeptime", "origin", "dest", "depdelay", "arrdelay")


def carrier_scorecard(flights: DataFrame) -> DataFrame:
    """Aggregate cancellations, diversions and arrival delay by ``uniquecarrier, year, month``.

    A flight is ``completed`` if it has an arrival delay and was neither cancelled nor diverted.
    ``on_time_share``, ``mean_delay`` and ``p90_delay`` cover completed flights only. The percentile
    is exact and is computed from a histogram with one-minute bins, to avoid sorting the flights.
    """
    group_keys = ["uniquecarrier", "year", "month"]
    delay = col("delay")
    running_window = Window.partitionBy(*group_keys).orderBy(delay)
    month_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * col("completed")), F.sum("completed"))

    histogram = (
        flights.selectExpr("*", _DELAY_IF_COMPLETED)
        .groupBy(*group_keys, delay)
        .agg(
            count("*").alias("flights"),
            expr("count_if(cancelled = 1) AS cancellations"),
            expr("count_if(diverted = 1) AS diversions"),
            count(delay).alias("completed"),
        )
    )
    count_columns = ("flights", "cancellations", "diversions", "completed")
    return (
        histogram.withColumn("no_later", F.sum("completed").over(running_window))
        .withColumn("total", F.sum("completed").over(month_window))
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            weighted_mean((delay < DELAY_THRESHOLD_MINUTES).cast("int")).alias(
                "on_time_share"
            ),
            weighted_mean(delay).alias("mean_delay"),
            expr("min(delay) FILTER (WHERE 10 * no_later >= 9 * total) AS p90_delay"),
        )
    )


def delay_causes(flights: DataFrame) -> DataFrame:
    """Break down the arrival delay of late, completed flights by carrier and cause.

    Returns ``uniquecarrier, cause, flights, minutes, share``, where ``share`` is the fraction of
    the carrier's delay minutes. A flight's entire delay is attributed to ``unexplained`` if its
    cause values are missing, negative or do not sum to the arrival delay.
    """
    delay = col("delay")
    causes = {cause: col(name).cast("bigint") for cause, name in DELAY_CAUSES.items()}
    is_explained = (sum(causes.values()) == delay) & (least(*causes.values()) >= 0)
    cause_map = map_from_arrays(lit(list(causes)), array(*causes.values()))
    by_cause = when(is_explained, cause_map).otherwise(
        create_map(lit("unexplained"), delay)
    )
    carrier_minutes = F.sum("minutes").over(Window.partitionBy("uniquecarrier"))
    return (
        flights.selectExpr("*", _DELAY_IF_COMPLETED)
        .filter(delay >= DELAY_THRESHOLD_MINUTES)
        .select("uniquecarrier", explode(by_cause).alias("cause", "minutes"))
        .filter("minutes > 0")
        .groupBy("uniquecarrier", "cause")
        .agg(count("*").alias("flights"), F.sum("minutes").alias("minutes"))
        .withColumn("share", col("minutes") / carrier_minutes)
    )


def delay_carryover(flights: DataFrame) -> DataFrame:
    """Count how often an arrival delay propagates to the same aircraft's next departure.

    A *turn* is two consecutive distinct legs with the same aircraft, carrier and date that connect
    at an airport. Returns ``uniquecarrier, airport, turns, late_inbound, carried_over,
    minutes_recovered``. Flights with the tail number ``UNKNOWN`` are excluded.
    """
    inbound_delay = col("inbound.arrdelay")
    outbound_delay = col("depdelay")
    is_late = inbound_delay >= DELAY_THRESHOLD_MINUTES
    minutes_recovered = when(
        is_late, inbound_delay.cast("bigint") - outbound_delay
    ).otherwise(0)
    return (
        _with_inbound_legs(flights.filter(col("tailnum") != UNKNOWN_AIRCRAFT))
        .filter("inbound.dest = origin")
        .withColumnRenamed("origin", "airport")
        .groupBy("uniquecarrier", "airport")
        .agg(
            count("*").alias("turns"),
            count_if(is_late).alias("late_inbound"),
            count_if(is_late & (outbound_delay >= DELAY_THRESHOLD_MINUTES)).alias(
                "carried_over"
            ),
            F.sum(minutes_recovered).alias("minutes_recovered"),
        )
    )


def _with_inbound_legs(flights: DataFrame) -> DataFrame:
    """Deduplicate legs and add the aircraft's previous leg of the same day as ``inbound``.

    A tail number with more monthly flights than a real aircraft can fly is a placeholder shared by
    many aircraft. To handle the skew, its daily window partitions are split into one block per
    departure time. The first leg of each block gets its inbound leg from a second window over
    only the block boundary rows.
    """
    counts = flights.groupBy("tailnum", "year", "month").count()
    hot_keys = materialize(
        counts.filter(col("count") > get_rows_per_slice(flights.sparkSession))
    )
    block_window = Window.partitionBy(*_AIRCRAFT_DAY_KEY, "block").orderBy(
        *_LEG_COLUMNS
    )
    day_window = Window.partitionBy(*_AIRCRAFT_DAY_KEY).orderBy(*_LEG_COLUMNS)
    previous_leg = lag(struct("dest", "arrdelay"))
    legs = (
        flights.join(hot_keys.for_join(), ["tailnum", "year", "month"], "left")
        .withColumn("date", flight_date())
        .selectExpr(
            *_AIRCRAFT_DAY_KEY,
            *_LEG_COLUMNS,
            "if(count IS NULL, NULL, crsdeptime) AS block",
        )
        .dropna(subset=[*_AIRCRAFT_DAY_KEY, *_LEG_COLUMNS])
        .distinct()
        .withColumn("inbound", previous_leg.over(block_window))
    )
    if not hot_keys.rows:
        return legs
    block_first_legs = (
        legs.withColumn("closes", lead("origin").over(block_window).isNull())
        .withColumn("opens", isnull("inbound"))
        .filter("block IS NOT NULL AND (opens OR closes)")
        .withColumn("inbound", previous_leg.over(day_window))
        .filter("opens")
    )
    return legs.filter("inbound IS NOT NULL").union(
        block_first_legs.select(*legs.columns)
    )
