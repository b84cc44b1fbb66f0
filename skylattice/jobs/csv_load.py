"""Load CSV files with different headers into one table, inferring column types from all values.

See ``operators.quality.csv_lines`` for the field, header and type inference rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    lower,
    split,
    transform,
)

from skylattice.operators.quality.csv_lines import (
    INFERRED_TYPES,
    extract_headers_from_splits,
    infer_type_rank,
    extract_field_values,
)
from skylattice.operators.quality.profile import profile_columns
from skylattice.plans.lineage import materialize_as_parquet, materialize
from skylattice.sources.text_files import with_file_metadata


def run(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Create ``table`` and ``quarantine`` under ``output_dir`` and return a column profile.

    The table's columns are the union of the headers at ``path``, lowercased and sorted by name.
    A line whose field count differs from its header's is quarantined as ``file, line, reason``.
    Nothing is written if no headers are found.
    """
    lines_df = with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    headers = materialize(
        extract_headers_from_splits(lines_df).withColumn(
            "names", split(lower("header"), ",")
        )
    )
    col_names = (
        headers.frame.selectExpr("explode(names)")
        .selectExpr("collect_set(col)")
        .first()[0]
    )
    if not col_names:
        return profile_columns(lines_df).limit(0)
    col_names.sort()
    field_indices = transform(
        lit(col_names), lambda name: array_position("names", name).cast("int") - 1
    )
    file_layouts = materialize(headers.frame.withColumn("places", field_indices))
    reason_expr = """CASE WHEN size(fields) < size(names) THEN 'too_few_fields'
                     WHEN size(fields) > size(names) THEN 'too_many_fields' END"""
    parsed_df = (
        lines_df.join(file_layouts.for_join(), "file")
        .filter("line NOT IN ('', header)")
        .withColumn("fields", split("line", ","))
        .withColumn("reason", expr(reason_expr))
    )
    quarantine_df = parsed_df.filter("reason IS NOT NULL").select(
        "file", "line", "reason"
    )
    quarantine_df.write.parquet(f"{output_dir}/quarantine")
    valid_df = parsed_df.filter("reason IS NULL").select(
        extract_field_values("fields", "places").alias("values")
    )
    col_types = _infer_column_types(valid_df)
    typed_cols = (
        col("values")[index].cast(col_types.get(index, "string"))
        for index in range(len(col_names))
    )
    return profile_columns(
        materialize_as_parquet(
            valid_df.select(*typed_cols).toDF(*col_names), f"{output_dir}/table"
        )
    )


def _infer_column_types(df: DataFrame) -> dict[int, str]:
    """Infer the narrowest type for each column index that has a non-null value."""
    type_ranks_df = (
        df.selectExpr("posexplode(values) AS (place, field)")
        .filter("field IS NOT NULL")
        .groupBy("place")
        .agg(F.max(infer_type_rank(col("field"))))
    )
    return {index: INFERRED_TYPES[rank] for index, rank in type_ranks_df.collect()}
