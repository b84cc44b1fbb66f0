"""Salted joins for tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64

from skylattice.plans.lineage import checkpoint, materialize

ROWS_PER_SLICE_SETTING = "spark.skylattice.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a join key is split into salt buckets."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int
) -> DataFrame:
    """Inner join two DataFrames of distinct rows whose join keys may be skewed on both sides.

    On each side, a hot key's rows are salted into buckets of about ``slice_rows`` and replicated so
    that every pair of left and right buckets gets its own join key. Salting applies even to small
    inputs, since input size does not predict the size of the join output.
    """
    all_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    hot_keys = materialize(
        all_keys.dropna()
        .groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(_left) / {slice_rows:d}) AS _rows"),
            expr(f"ceil(count_if(NOT _left) / {slice_rows:d}) AS _columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )
    if not hot_keys.rows:
        return left.join(right, list(keys))
    salted_keys = [*keys, "_row", "_column"]
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(df: DataFrame, salt: str, other_salt: str) -> DataFrame:
        return (
            df.join(hot_keys.for_join(), list(keys), "left")
            .withColumn(
                salt, pmod(xxhash64(*df.columns), expr(f"greatest({salt}s, 1)"))
            )
            .withColumn(
                other_salt,
                expr(f"explode(sequence(0L, greatest({other_salt}s, 1) - 1))"),
            )
            .drop("_rows", "_columns")
            .repartition(partitions, *salted_keys)
        )

    joined = add_salts(left, "_row", "_column").join(
        add_salts(right, "_column", "_row"), salted_keys
    )
    return joined.drop("_row", "_column")


class SaltedTable:
    """A materialized table for repeated joins in an iterative job, such as the routes of a graph.

    Adaptive query execution cannot split a skewed partition when the other side comes directly from
    an aggregation, as iteration state does. If the table is too large to broadcast, its hot keys
    are therefore salted, and only those keys are replicated on the probe side. Each salt bucket
    holds about ``spark.skylattice.rowsPerSlice`` rows, regardless of table size.

    The probe side should have few rows per key. If both sides are skewed, use ``skew_join``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        materialized = materialize(df)
        self.frame = materialized.frame
        self.rows = materialized.rows
        self._keys = list(keys)
        self._side = materialized.for_join()
        self._hot_keys = None if materialized.is_small else self._find_hot_keys()
        if self._hot_keys is not None:
            # Row IDs of materialized data are stable across retries and differ even for duplicates.
            hashed_df = self.frame.withColumn(
                "_salt", F.hash(monotonically_increasing_id())
            )
            salt = pmod("_salt", "_slices")
            self._side = checkpoint(
                self._with_slices(hashed_df).withColumn("_salt", salt).drop("_slices")
            )

    def join(
        self, probe: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join ``probe`` to this table on its join keys.

        For a hot key, a left join may emit a null-padded copy of the probe row for each empty salt
        bucket.
        """
        if self._hot_keys is None:
            return probe.join(self._side, self._keys, how)
        salts = expr("explode(sequence(0, _slices - 1))")
        replicated_df = self._with_slices(probe).withColumn("_salt", salts)
        return replicated_df.join(self._side, [*self._keys, "_salt"], how).drop(
            "_slices", "_salt"
        )

    def _find_hot_keys(self) -> DataFrame | None:
        slice_rows = get_rows_per_slice(self.frame.sparkSession)
        hot_keys = materialize(
            self.frame.groupBy(*self._keys)
            .agg(expr(f"int(ceil(count(*) / {slice_rows})) AS _slices"))
            .filter("_slices > 1")
        )
        return hot_keys.for_join() if hot_keys.rows else None

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return df.join(self._hot_keys, self._keys, "left").fillna({"_slices": 1})
