"""Limit peak disk usage for steps that shuffle several times their input size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from skylattice.plans.folders import intermediates_in, scratch_folder
from skylattice.plans.lineage import MaterializedFrame, materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Takes a key column name and returns a predicate that selects the rows of the current pass.
PassFilter = Callable[[str], Column]


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> MaterializedFrame:
    """Materialize ``build()``, then delete its intermediate tables and shuffle files."""
    with _eager_shuffle_cleanup(spark), scratch_folder(spark) as scratch_dir:
        with intermediates_in(scratch_dir):
            df = build()
        return materialize(df, as_parquet=True)


def run_in_passes(
    spark: SparkSession, step: Callable[[PassFilter], DataFrame], passes: float
) -> DataFrame:
    """Materialize ``step`` for one hash bucket of keys at a time and union the results."""
    num_buckets = max(1, math.ceil(passes))

    def in_bucket(bucket: int, key: str) -> Column:
        return pmod(xxhash64(key), lit(num_buckets)) == bucket

    builders = (
        partial(step, partial(in_bucket, bucket)) for bucket in range(num_buckets)
    )
    return reduce(
        DataFrame.union,
        (materialize_with_cleanup(spark, build).frame for build in builders),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action rather than on garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
