"""Streaming sources for a landing directory that receives complete files over time.

Spark tracks each file name for ``max_file_age`` and skips files that are this much older than the
newest one. The default skips nothing. If files arrive with current timestamps, a shorter age limits
the memory used for tracking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skylattice.sources.text_files import with_file_metadata

# By default Spark skips files a week older than the newest, but new files may keep old timestamps.
UNLIMITED_FILE_AGE = "36500d"


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None, max_file_age: str
) -> DataStreamReader:
    reader = spark.readStream.options(maxFileAge=max_file_age, recursiveFileLookup=True)
    if files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_parquet(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream rows from the Parquet files arriving in ``landing_dir``."""
    return (
        _build_stream_reader(spark, files_per_batch, max_file_age)
        .schema(schema)
        .parquet(landing_dir)
    )


def stream_lines(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream text lines from ``landing_dir``; see ``text_files.with_file_metadata`` for columns."""
    return with_file_metadata(
        _build_stream_reader(spark, files_per_batch, max_file_age).text(landing_dir)
    )
