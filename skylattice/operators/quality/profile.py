"""Profile any table of numeric and string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name, data_type, null_values, distinct_values, total`` for each column.

    ``total`` is null for string columns. The input is scanned once and value counts are
    pre-aggregated before the shuffle. All counts are exact.
    """

    def build_value_struct(index: int, data_type: str) -> Column:
        target_type = "bigint" if data_type == "int" else data_type
        typed_values = (
            expr(f"{dtype}({f'c{index}' if dtype == target_type else 'NULL'})").alias(
                f"as_{dtype}"
            )
            for dtype in ("bigint", "double", "string")
        )
        return struct(lit(index).alias("place"), *typed_values)

    types = [data_type for _, data_type in df.dtypes]
    is_not_null = (
        "as_bigint IS NOT NULL OR as_double IS NOT NULL OR as_string IS NOT NULL"
    )
    exact_sum = "double(sum(CAST(as_bigint AS decimal(19, 0)) * count))"
    column_stats = (
        df.toDF(*(f"c{index}" for index in range(len(types))))
        .select(inline(array(*map(build_value_struct, range(len(types)), types))))
        .groupBy("place", "as_bigint", "as_double", "as_string")
        .count()
        .groupBy("place")
        .agg(
            expr(f"sum(if({is_not_null}, 0, count)) AS null_values"),
            expr(f"count_if({is_not_null}) AS distinct_values"),
            expr(f"coalesce({exact_sum}, sum(as_double * count)) AS total"),
        )
    )
    column_metadata = df.sparkSession.range(len(types)).select(
        col("id").cast("int").alias("place"),
        lit(df.columns)[col("id")].alias("column_name"),
        lit(types)[col("id")].alias("data_type"),
    )
    profile = (
        column_metadata.join(column_stats, "place", "left")
        .orderBy("place")
        .drop("place")
    )
    return profile.fillna(0, ["null_values", "distinct_values"])
