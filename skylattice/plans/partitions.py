"""Scale the number of shuffle partitions with the row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.skylattice.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: str, in_turn: bool = False
) -> DataFrame:
    """Repartition ``df`` by ``keys`` to a target partition size, given its estimated ``row_count``.

    Adaptive query execution coalesces partitions, but never splits them for an aggregation or a
    window. With the session's fixed partition count, per-task memory would grow with the table.

    ``in_turn`` assigns the values of a single integer key round-robin (key modulo partition count).
    This keeps partitions balanced when each holds only a few large groups, where hash partitioning
    would put several of them together.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )
    return (
        df.repartitionById(partitions, *keys)
        if in_turn
        else df.repartition(partitions, *keys)
    )
