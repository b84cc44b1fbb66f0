"""Convert scheduled flight times to minutes since the epoch in local time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_date

from skylattice.functions.dates import (
    MINUTES_PER_DAY,
    hhmm_to_minutes,
    flight_date,
    is_valid_hhmm,
)

MIN_LAYOVER_MINUTES = 45
MAX_LAYOVER_MINUTES = 180

# Westbound, local arrival can precede departure by this much; a larger gap means next-day arrival.
_MAX_CLOCK_GAIN_MINUTES = 180


def get_scheduled_legs(flights: DataFrame) -> DataFrame:
    """Return flights between two different airports with a valid date and valid scheduled times.

    Adds ``date``, plus ``departs`` and ``arrives`` as minutes since the epoch in each airport's
    local time. Times are comparable only within the same airport.
    """
    midnight = unix_date("date").cast("bigint") * MINUTES_PER_DAY
    overnight_offset = (
        f"if(departs - arrives > {_MAX_CLOCK_GAIN_MINUTES}, {MINUTES_PER_DAY}, 0)"
    )
    return (
        flights.filter(is_valid_hhmm("crsdeptime") & is_valid_hhmm("crsarrtime"))
        .withColumn("date", flight_date())
        .filter("origin != dest AND date IS NOT NULL")
        .withColumns(
            {
                "departs": midnight + hhmm_to_minutes("crsdeptime"),
                "arrives": midnight + hhmm_to_minutes("crsarrtime"),
            }
        )
        .withColumn("arrives", expr(f"arrives + {overnight_offset}"))
    )
