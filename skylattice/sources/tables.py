"""Read Parquet tables with explicit schemas to avoid triggering a schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
