"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The header of an airline on-time CSV file, in file order. Tables use these names in lower case.
FLIGHT_CSV_HEADER = (
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "DepTime",
    "CRSDepTime",
    "ArrTime",
    "CRSArrTime",
    "UniqueCarrier",
    "FlightNum",
    "TailNum",
    "ActualElapsedTime",
    "CRSElapsedTime",
    "AirTime",
    "ArrDelay",
    "DepDelay",
    "Origin",
    "Dest",
    "Distance",
    "TaxiIn",
    "TaxiOut",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)
FLIGHT_COLUMNS = tuple(name.lower() for name in FLIGHT_CSV_HEADER)
TEXT_COLUMNS = ("uniquecarrier", "tailnum", "origin", "dest", "cancellationcode")
INTEGER_COLUMNS = tuple(name for name in FLIGHT_COLUMNS if name not in TEXT_COLUMNS)
NETWORK_COLUMNS = (
    "year",
    "month",
    "dayofmonth",
    "dayofweek",
    "origin",
    "dest",
    "distance",
)

# The natural key that identifies a flight across its reports and filings.
FLIGHT_KEY = ("year", "month", "dayofmonth", "uniquecarrier", "flightnum", "origin")

# Flight dataset conventions: the missing-value marker, the placeholder for an unidentified
# aircraft, the years covered, and the minimum delay at which a flight counts as late.
MISSING_VALUE = "NA"
UNKNOWN_AIRCRAFT = "UNKNOWN"
FIRST_YEAR, LAST_YEAR = 1987, 2008
DELAY_THRESHOLD_MINUTES = 15


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


FLIGHT_SCHEMA = _schema(
    **{
        name: StringType() if name in TEXT_COLUMNS else IntegerType()
        for name in FLIGHT_COLUMNS
    }
)
NETWORK_SCHEMA = StructType([FLIGHT_SCHEMA[name] for name in NETWORK_COLUMNS])
REPORT_ENVELOPE_SCHEMA = _schema(
    report_id=LongType(),
    kind=StringType(),
    reported_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)
REPORT_SCHEMA = StructType([*REPORT_ENVELOPE_SCHEMA, *FLIGHT_SCHEMA])
CSV_LINE_SCHEMA = _schema(file_id=LongType(), line_no=LongType(), line=StringType())
BOOK_LINE_SCHEMA = _schema(book_id=LongType(), line_no=LongType(), line=StringType())
SEARCH_WORD_SCHEMA = _schema(word_id=LongType(), word=StringType())

TABLE_SCHEMAS = {
    "flight_history": FLIGHT_SCHEMA,
    "flight_network": NETWORK_SCHEMA,
    "flight_reports": REPORT_SCHEMA,
    "flight_csv_lines": CSV_LINE_SCHEMA,
    "book_lines": BOOK_LINE_SCHEMA,
    "search_words": SEARCH_WORD_SCHEMA,
}
