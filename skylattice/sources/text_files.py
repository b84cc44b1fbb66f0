"""Read plain UTF-8 text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` into ``file, line`` rows, including blank lines.

    LF, CRLF and CR are all line terminators. A byte order mark at the start of a file is dropped.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return text_df.selectExpr("_metadata.file_path AS file", "value AS line")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return ``file, split_start, line`` for each row from Spark's text source.

    A large file is read in several splits; ``split_start`` is the byte offset of a line's split.
    """
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
