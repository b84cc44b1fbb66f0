"""Validate and parse raw flight CSV lines using each file's own header.

Lines are split on every comma, without quoting or trimming; ``NA`` and empty fields are null. Empty
lines and repeated headers are skipped. Columns are matched by name, case-insensitively, using the
first occurrence of a duplicate name. Headers are joined to the lines, so a large file is never
collected into a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    col,
    count_if,
    element_at,
    expr,
    format_string,
    get,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_instr,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from skylattice.plans.lineage import materialize
from skylattice.sources.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    INTEGER_COLUMNS,
    MISSING_VALUE,
)

# Ordered from narrowest to widest: each type can hold all values of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_FAST_PATH_INTEGER_PATTERN = f"(?:[+-]?[0-9]{{1,9}}|{MISSING_VALUE})?+"
_ANY_FIELD_PATTERN = "[^,]*+"

# JVM regex matching is recursive, so very wide files skip the fast path and are checked per field.
_MAX_PATTERN_FIELDS = 200


def extract_headers_by_line_no(lines: DataFrame) -> DataFrame:
    """Return ``file_id, header`` from lines numbered from 1 within each file."""
    return lines.filter("line_no = 1").selectExpr("file_id", "line AS header")


def extract_headers_from_splits(lines: DataFrame) -> DataFrame:
    """Return ``file, header`` from ``file, split_start, line`` rows in their original scan order.

    A task reads a split sequentially, so monotonically increasing IDs follow line order.
    """
    return (
        lines.filter("split_start = 0")
        .withColumn("position", monotonically_increasing_id())
        .groupBy("file")
        .agg(expr("min_by(line, position) AS header"))
    )


def validate_lines(
    lines: DataFrame, headers: DataFrame, file_key: str = "file_id"
) -> DataFrame:
    """Validate data lines, adding ``reason`` and ``bad_column`` to describe any failure.

    ``reason`` is the first of ``no_header``, ``too_few_fields``, ``too_many_fields`` and
    ``bad_integer`` that applies, or null for a valid line. A valid integer is an optional sign
    followed by ASCII digits and fits in 32 bits; ``bad_column`` names the leftmost invalid one.
    ``places`` holds the field index of each flight column.
    """

    def build_error(reason: str, column: Column | None = None) -> Column:
        return struct(lit(reason).alias("reason"), lit(column).alias("bad_column"))

    def is_invalid(field: Column, requires_integer: Column) -> Column:
        return requires_integer & ~_is_missing(field) & ~_is_valid_integer(field, "int")

    fields = split("line", ",")
    error_position = array_position(
        zip_with(fields, "integers", is_invalid), True
    ).cast("int")
    first_error = (
        when(regexp_instr("line", "usual_line") == 1, None)
        .when(isnull("header"), build_error("no_header"))
        .when(size(fields) < size("names"), build_error("too_few_fields"))
        .when(size(fields) > size("names"), build_error("too_many_fields"))
        .when(
            error_position > 0,
            build_error("bad_integer", element_at("names", error_position)),
        )
    )
    return (
        lines.join(materialize(_parse_headers(headers)).for_join(), file_key, "left")
        .filter("line != '' AND NOT line <=> header")
        .select(*lines.columns, "places", inline(array(first_error)))
    )


def with_flight_columns(validated_lines: DataFrame) -> DataFrame:
    """Add the typed flight columns to validated lines, with nulls for rejected lines."""
    cast_exprs = (
        f"cast(ordered[{index}] AS {column.dataType.simpleString()}) AS {column.name}"
        for index, column in enumerate(FLIGHT_SCHEMA)
    )
    return (
        validated_lines.withColumn("fields", when(isnull("reason"), split("line", ",")))
        .withColumn("ordered", extract_field_values("fields", "places"))
        .selectExpr("* EXCEPT (places, fields, ordered)", *cast_exprs)
    )


def extract_field_values(fields: str, indices: str) -> Column:
    """Return an array of ``fields`` at ``indices``, with null for a missing value or index -1."""

    def get_value(index: Column) -> Column:
        field = get(fields, index)
        return when(~_is_missing(field), field)

    return transform(indices, get_value)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_id, line_no, line, reason, bad_column`` for lines that fail validation."""
    return (
        validate_lines(lines, extract_headers_by_line_no(lines))
        .filter("reason IS NOT NULL")
        .drop("places")
    )


def infer_type_rank(field: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of a field's narrowest type, or null if it is missing."""
    get_rank = INFERRED_TYPES.index
    return (
        when(field.isNull() | _is_missing(field), None)
        .when(_is_valid_integer(field, "int"), get_rank("int"))
        .when(_is_valid_integer(field, "bigint"), get_rank("bigint"))
        .when(field.rlike(_DECIMAL_PATTERN), get_rank("double"))
        .otherwise(get_rank("string"))
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Returns ``file_id, position, column_name, inferred_type, null_values``. Lines whose field count
    differs from the header's are ignored, and a column with no values defaults to ``string``.
    """
    field = col("field")
    headers = materialize(
        extract_headers_by_line_no(lines).withColumn("names", split("header", ","))
    )
    column_stats = (
        lines.join(headers.for_join(), "file_id")
        .filter("line NOT IN ('', header)")
        .withColumn("fields", split("line", ","))
        .selectExpr(
            "file_id",
            "posexplode(if(size(fields) = size(names), fields, NULL)) AS (place, field)",
        )
        .groupBy("file_id", "place")
        .agg(
            F.max(infer_type_rank(field)).alias("rank"),
            count_if(_is_missing(field)).alias("null_values"),
        )
    )
    return (
        headers.frame.selectExpr("file_id", "posexplode(names) AS (place, column_name)")
        .join(column_stats, ["file_id", "place"], "left")
        .fillna({"rank": INFERRED_TYPES.index("string"), "null_values": 0})
        .withColumn("inferred_type", get(_string_array_literal(INFERRED_TYPES), "rank"))
        .withColumn("position", col("place") + 1)
        .select("file_id", "position", "column_name", "inferred_type", "null_values")
    )


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Derive parsing metadata from each header, once per file.

    ``integers`` flags which of the header's ``names`` require an integer. ``usual_line`` is a
    fast-path regex that accepts nearly every valid line in one match, so few need per-field checks.
    """

    def get_index(name: Column) -> Column:
        return array_position("names", name).cast("int") - 1

    def requires_integer(name: Column, index: Column) -> Column:
        return array_contains(_string_array_literal(INTEGER_COLUMNS), name) & (
            get_index(name) == index
        )

    def get_field_pattern(is_integer: Column) -> Column:
        return when(is_integer, _FAST_PATH_INTEGER_PATTERN).otherwise(
            _ANY_FIELD_PATTERN
        )

    pattern = format_string(
        r"\A%s\z", array_join(transform("integers", get_field_pattern), ",")
    )
    return (
        headers.withColumn("names", split(lower("header"), ","))
        .withColumn(
            "places", transform(_string_array_literal(FLIGHT_COLUMNS), get_index)
        )
        .withColumn("integers", transform("names", requires_integer))
        .withColumn("usual_line", when(size("names") <= _MAX_PATTERN_FIELDS, pattern))
    )


def _string_array_literal(values: tuple[str, ...]) -> Column:
    return split(lit(",".join(values)), ",")


def _is_missing(field: Column) -> Column:
    return field.isin("", MISSING_VALUE)


def _is_valid_integer(field: Column, integer_type: str) -> Column:
    return field.rlike(_INTEGER_PATTERN) & field.try_cast(integer_type).isNotNull()
