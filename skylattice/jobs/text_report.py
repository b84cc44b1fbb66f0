"""Report line, token and keyword counts for text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.text.counts import text_counts
from skylattice.plans.lineage import checkpoint
from skylattice.sources.text_files import read_lines


def run(spark: SparkSession, path: str, keyword: str) -> DataFrame:
    """Print the counts for the text files at ``path``, computed in a single scan.

    Returns the counts as one row: ``lines, tokens, keyword, occurrences``.
    """
    report_df = checkpoint(text_counts(read_lines(spark, path), keyword))
    counts = report_df.first()
    print(f"Lines: {counts.lines}")
    print(f"Tokens: {counts.tokens}")
    print(f"Occurrences of {keyword!r}: {counts.occurrences}")
    return report_df
