"""Read and write flight records as plain or compressed CSV files with a header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    explode,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from skylattice.plans.folders import new_shared_path
from skylattice.plans.lineage import materialize
from skylattice.sources.schemas import (
    FLIGHT_CSV_HEADER,
    FLIGHT_SCHEMA,
    INTEGER_COLUMNS,
    MISSING_VALUE,
)

_CORRUPT_RECORD_COLUMN = "_malformed_line"
_CSV_OPTIONS = {
    "header": True,
    "nullValue": MISSING_VALUE,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvLoadResult:
    """The materialized valid ``flights`` of a scan, plus the count and path of rejected lines."""

    flights: DataFrame
    rejected: int
    rejects_path: str | None


def scan_flight_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = FLIGHT_SCHEMA,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Parse CSV files that share a header into the ``schema`` columns plus a ``reject`` column.

    Columns are matched by header name, ignoring order and case. Missing columns, ``NA`` and empty
    fields become null. Blank lines and exact duplicates of the header are skipped.

    ``reject`` is null for valid lines, otherwise a struct of ``file, line, reason, bad_column``.
    The reason is ``wrong_field_count``, ``stray_header`` (the header with different casing) or
    ``bad_integer``.

    A file with a mismatched header fails the job instead of misaligning columns. Load files with
    mixed headers using ``skylattice.jobs.csv_load`` or ``skylattice.streaming.flight_load``.
    ``multiline`` allows newlines in quoted fields, but limits parallelism to one task per file.
    """
    lines, header = _parse_csv_lines(spark, path, schema, multiline)
    reject = when(isnotnull("line"), _diagnose_reject(header, schema))
    return (
        # The explode blocks predicate pushdown, which would evaluate the reject expression twice.
        lines.select(*schema.names, "line", explode(array(reject)).alias("reject"))
        .filter("line IS NULL OR reject IS NOT NULL")
        .drop("line")
    )


def read_flight_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = FLIGHT_SCHEMA,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read valid flight records, dropping the lines that ``scan_flight_csv`` would reject."""
    lines, _ = _parse_csv_lines(spark, path, schema, multiline)
    return lines.filter("line IS NULL").select(*schema.names)


def quarantine_rejects(
    scanned: DataFrame, columns: Sequence[str], rejects_path: str | None = None
) -> CsvLoadResult:
    """Materialize a ``scan_flight_csv`` result once, keeping flight ``columns`` and all rejects.

    Any rejects are written to the new directory ``rejects_path``, by default under the shared one.
    The flights may have been aggregated since the scan, as long as each reject is still one row.
    """
    materialized = materialize(
        scanned.select(*columns, "reject"), as_parquet=True, rejected="count(reject)"
    )
    flights = materialized.frame.filter("reject.reason IS NULL").drop("reject")
    if not materialized.metrics["rejected"]:
        return CsvLoadResult(flights, 0, None)
    rejects_path = rejects_path or new_shared_path(scanned.sparkSession, "rejects")
    materialized.frame.filter("reject.reason IS NOT NULL").select(
        "reject.*"
    ).write.parquet(rejects_path)
    return CsvLoadResult(flights, materialized.metrics["rejected"], rejects_path)


def write_flight_csv(
    flights: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write flights to a new directory of CSV files in the format ``read_flight_csv`` expects."""
    header_by_column = {name.lower(): name for name in FLIGHT_CSV_HEADER}
    header = [header_by_column.get(name, name) for name in flights.columns]
    flights.toDF(*header).write.csv(path, compression=compression, **_CSV_OPTIONS)


def _parse_csv_lines(
    spark: SparkSession, path: str, schema: StructType, multiline: bool
) -> tuple[DataFrame, list[str]]:
    """Return the typed rows with ``file`` and ``line`` (null for valid rows), and the header."""
    # Disable column pruning so the parser detects missing or extra fields.
    reader = spark.read.options(
        enforceSchema=False,
        multiLine=multiline,
        columnPruning=False,
        emptyValue=MISSING_VALUE,
        **_CSV_OPTIONS,
    )
    header = reader.csv(path).columns
    fields = _field_names(header)
    field_by_column = _map_columns_to_fields(header, schema)
    if header and not field_by_column:
        raise ValueError(
            f"{path} has no header line naming any of {', '.join(schema.names)}"
        )
    integer_fields = {
        field for name, field in field_by_column.items() if name in INTEGER_COLUMNS
    }
    types = [
        IntegerType() if field in integer_fields else StringType() for field in fields
    ]
    read_schema = StructType(
        [
            *map(StructField, header, types),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    raw_df = reader.csv(
        path,
        read_schema,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN if header else None,
    )

    # The parser accepts a repeated header when there are no integer columns, so check for it here.
    # This references every field, so all integers are parsed whichever columns the caller selects.
    name, field = next(iter(field_by_column.items()), ("", "NULL"))
    header_candidate = when(expr(f"lower({field}) = '{name}'"), concat_ws(",", *fields))
    line = coalesce(
        _CORRUPT_RECORD_COLUMN,
        when(lower(header_candidate) == ",".join(header).lower(), header_candidate),
    )
    typed_columns = (
        expr(field_by_column.get(column.name, "NULL"))
        .try_cast(column.dataType)
        .alias(column.name)
        for column in schema
    )
    renamed_df = raw_df.select("*", "_metadata.file_path").toDF(
        *fields, _CORRUPT_RECORD_COLUMN, "file"
    )
    return renamed_df.select(*typed_columns, "file", line.alias("line")), header


def _diagnose_reject(header: Sequence[str], schema: StructType) -> Column:
    """Reparse ``line`` as strings to build its reject struct; null for an exact header match."""
    fields = _field_names(header)
    string_schema = ", ".join(
        f"{field} string" for field in (*fields, _CORRUPT_RECORD_COLUMN)
    )
    options = {option: str(value) for option, value in _CSV_OPTIONS.items()}
    parsed = from_csv(
        "line",
        string_schema,
        options | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    def is_invalid_integer(text: Column) -> Column:
        return (text != "") & (text.rlike("[^0-9+-]") | isnull(text.try_cast("int")))

    def build_reject(row: Column) -> Column:
        row_text = concat_ws(",", *(row[field] for field in fields))
        line_error = when(
            isnotnull(row[_CORRUPT_RECORD_COLUMN]), "wrong_field_count"
        ).when(lower(row_text) == ",".join(header).lower(), "stray_header")
        bad_columns = (
            when(is_invalid_integer(row[field]), name)
            for name, field in _map_columns_to_fields(header, schema).items()
            if name in INTEGER_COLUMNS
        )
        first_bad_column = coalesce(*bad_columns, lit(None).cast("string"))
        reject = struct(
            "file",
            "line",
            coalesce(line_error, lit("bad_integer")).alias("reason"),
            when(isnull(line_error), first_bad_column).alias("bad_column"),
        )
        return when(
            isnotnull(row[_CORRUPT_RECORD_COLUMN]) | (row_text != ",".join(header)),
            reject,
        )

    return transform(array(parsed), build_reject)[0]


def _field_names(header: Sequence[str]) -> list[str]:
    return [f"field_{index}" for index in range(len(header))]


def _map_columns_to_fields(header: Sequence[str], schema: StructType) -> dict[str, str]:
    """Map each ``schema`` column in the header to its positional field name, in header order."""
    column_field_pairs = zip(map(str.lower, header), _field_names(header))
    return {name: field for name, field in column_field_pairs if name in schema.names}
