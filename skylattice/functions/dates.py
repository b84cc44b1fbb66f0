"""Column expressions for the dates and ``hhmm`` times in flight records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTES_PER_DAY = 1440


def flight_date() -> Column:
    """Build a date from ``year``, ``month`` and ``dayofmonth``, or null if the date is invalid.

    Years outside Spark's supported range of 1 to 9999 are also invalid. The components are
    validated first because in ANSI mode ``make_date`` fails the job on dates like 30 February.
    """
    return expr("""
        CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND dayofmonth >= 1
              AND dayofmonth <= CASE
                  WHEN month IN (4, 6, 9, 11) THEN 30
                  WHEN month != 2 THEN 31
                  WHEN year % 4 = 0 AND (year % 100 != 0 OR year % 400 = 0) THEN 29
                  ELSE 28 END
        THEN make_date(year, month, dayofmonth) END
        """)


def is_valid_hhmm(col_name: str) -> Column:
    """Return whether the column holds an ``hhmm`` time from 0 to 2400, or null for null input."""
    return expr(f"`{col_name}` BETWEEN 0 AND 2400 AND `{col_name}` % 100 < 60")


def hhmm_to_minutes(col_name: str) -> Column:
    """Convert an ``hhmm`` column to minutes since midnight; 2400 is the end of the day."""
    return expr(f"`{col_name}` div 100 * 60 + `{col_name}` % 100")


def minutes_to_timestamp_ntz(col_name: str) -> Column:
    """Convert a column of minutes since 1970-01-01 00:00 to a timestamp without time zone."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + `{col_name}` * INTERVAL '1' MINUTE"
    )
