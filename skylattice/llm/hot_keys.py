"""Join per-group aggregates back to their rows when a hot key may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from skylattice.plans.lineage import materialize

# Salted slices of a group are sized so that this many fit in an average shuffle partition.
_SLICES_PER_PARTITION = 4
# Below this many bytes per partition, use a shuffle hash join to avoid sorting the rows.
_MAX_HASHED_BYTES = 32 << 20


class GroupTable:
    """A materialized table with one row per key, whose ``size_col`` holds that key's row count.

    ``metrics`` are additional SQL aggregates to compute during materialization.
    """

    def __init__(
        self, groups: DataFrame, keys: Sequence[str], size_col: str, **metrics: str
    ) -> None:
        self.saved = materialize(
            groups, as_parquet=True, members=f"sum({size_col})", **metrics
        )
        self.frame = self.saved.frame
        self._keys, self._size = list(keys), size_col

    def join(self, df: DataFrame, salt_by: Column) -> DataFrame:
        """Inner join ``df`` with this table, which is broadcast if its measured size is small."""
        if self.saved.is_small:
            return df.join(self.saved.for_join(), self._keys)
        return self._shuffled_join(df, salt_by)

    def _shuffled_join(self, df: DataFrame, salt_by: Column) -> DataFrame:
        """Shuffle join ``df`` with this table, salting hot keys by a hash of ``salt_by``.

        A hot key's row in this table is replicated for each salt value. Only the hot keys are
        broadcast, and there are at most four of them per shuffle partition.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        total_rows = self.saved.metrics["members"] or 0
        rows_per_slice = 1 + total_rows // (_SLICES_PER_PARTITION * num_partitions)
        with_slice_counts = self.frame.withColumn(
            "_slices", ceil(col(self._size) / rows_per_slice)
        )
        hot_keys = with_slice_counts.filter("_slices > 1").select(
            *self._keys, "_slices"
        )
        salted = (
            df.join(broadcast(hot_keys), self._keys, "left")
            .withColumn("_salt", pmod(xxhash64(salt_by), coalesce("_slices", lit(1))))
            .drop("_slices")
        )
        replicated = with_slice_counts.withColumn(
            "_salt", expr("explode(sequence(0L, _slices - 1))")
        )
        if self.saved.size_bytes < num_partitions * _MAX_HASHED_BYTES:
            replicated = replicated.hint("shuffle_hash")
        return salted.join(replicated, [*self._keys, "_salt"]).drop("_slices", "_salt")
