"""Parquet tables with exactly-once batch writes for restartable jobs.

Files are never overwritten, renamed or deleted, so the tables are safe on object stores and support
reads during a write. Each table supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit
from pyspark.sql.types import StructType

from skylattice.sources.files import create_file, list_directory

# Commit markers are sharded into directories of this size so a lookup never lists them all.
_COMMITS_PER_FOLDER = 256
_MAX_IO_WORKERS = 8

T = TypeVar("T")


class BatchTable:
    """An append-only table with atomic batch commits.

    Each write attempt uses its own directory and then creates a commit marker in ``_commits``.
    Readers locate data through the markers, so output from failed attempts is never visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        shards = list_directory(self._spark, f"{self._path}/_commits")
        shard_commits = (
            self._shelf(shard) for shard in sorted(map(int, shards), reverse=True)
        )
        return max(next(filter(None, shard_commits), [-1]))

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self._shelf(batch_id // _COMMITS_PER_FOLDER)

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write the batch unless it is already committed; return whether it was written."""
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        shard = batch_id // _COMMITS_PER_FOLDER
        writer = df.select(*self._schema.names).write
        writer.parquet(
            self._folder(batch_id, attempt), partitionBy=self._partition_by or None
        )
        create_file(self._spark, f"{self._path}/_commits/{shard}/{batch_id}-{attempt}")
        return True

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read committed batches ``first`` to ``last`` inclusive, with a ``batch`` column."""
        return self.read_batches(
            range(first, (self.last_batch() if last is None else last) + 1)
        )

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the committed batches in ``batch_ids``, with a ``batch`` column."""
        paths = [
            path
            for shard in {batch_id // _COMMITS_PER_FOLDER for batch_id in batch_ids}
            for batch_id, path in self._shelf(shard).items()
            if batch_id in batch_ids
        ]
        schema = (
            StructType([*self._schema]).add("batch", "long").add("attempt", "string")
        )
        if paths:
            df = (
                self._spark.read.schema(schema)
                .option("basePath", self._path)
                .parquet(*paths)
            )
        else:
            df = (
                self._spark.range(0)
                .select(inline(array(lit(None).cast(schema))))
                .limit(0)
            )
        return df.select(*self._schema.names, "batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch; the result is empty if the batch is not committed."""
        return self.read_batches([batch_id]).drop("batch")

    def _shelf(self, shard: int) -> dict[int, str]:
        """Map each batch ID in a shard of commit markers to its data directory."""
        names = list_directory(self._spark, f"{self._path}/_commits/{shard}")
        markers = (name.split("-") for name in names)
        return {
            int(batch_id): self._folder(int(batch_id), attempt)
            for batch_id, attempt in markers
        }

    def _folder(self, batch_id: int, attempt: str) -> str:
        return f"{self._path}/batch={batch_id}/attempt={attempt}"


class DayPartitionedTable:
    """A batch table indexed by an integer ``day`` column for efficient reads of individual days.

    ``_days/<day>`` holds a marker for each batch with rows for that day. Once a day spans
    ``max_parts`` batches, the next write to it compacts all its rows into a batch that supersedes
    them. Reading a day therefore opens at most that many directories, regardless of table age.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, max_parts: int = 16
    ) -> None:
        self._spark = spark
        self._path = path
        self._max_parts = max_parts
        self._columns = schema.names
        storage_schema = (
            StructType([*schema]).add("carried", "boolean").add("week", "integer")
        )
        self._batches = BatchTable(spark, path, storage_schema, ["week"])

    def last_batch(self) -> int:
        return self._batches.last_batch()

    def append(self, df: DataFrame, batch_id: int, days: Iterable[int]) -> None:
        """Write the batch unless it is already committed. All rows must fall on ``days``."""
        if self._batches.is_committed(batch_id):
            return

        def write_day_marker(day: int) -> bool:
            compact = len(self._parts(day, batch_id - 1)) >= self._max_parts
            # Retries produce the same markers, which take effect only once the batch commits.
            marker = f"{batch_id}-{'whole' if compact else 'part'}"
            if marker not in self._markers(day):
                create_file(self._spark, f"{self._path}/_days/{day}/{marker}")
            return compact

        days_to_compact = [
            day
            for day, compact in _map_days_concurrently(write_day_marker, days).items()
            if compact
        ]
        output_df = (
            df.selectExpr(*self._columns, "false AS carried")
            .union(self.read(days_to_compact, batch_id - 1).selectExpr("*", "true"))
            .withColumn("week", expr("int(day div 7)"))
        )
        self._batches.append(output_df.sortWithinPartitions("week", "day"), batch_id)

    def read(
        self, days: Iterable[int] | None = None, last: int | None = None
    ) -> DataFrame:
        """Read ``days`` (default: all) as of committed batch ``last`` (default: latest)."""
        last = self.last_batch() if last is None else last
        if days is None:
            days = map(int, list_directory(self._spark, f"{self._path}/_days"))
        batch_ids_by_day = _map_days_concurrently(
            lambda day: self._parts(day, last), days
        )
        parts = {day: ids for day, ids in batch_ids_by_day.items() if ids}
        df = self._batches.read_batches(
            {batch_id for ids in parts.values() for batch_id in ids}
        )
        if parts:
            first_batches_sql = ", ".join(
                f"{day}, {ids[0]}" for day, ids in parts.items()
            )
            days_sql = ", ".join(map(str, parts))
            weeks_sql = ", ".join({f"{day} div 7" for day in parts})
            df = df.filter(
                f"week IN ({weeks_sql}) AND day IN ({days_sql}) AND batch >= map({first_batches_sql})[day]"
            )
        return df.select(*self._columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows added by a batch, excluding those rewritten by compaction."""
        return (
            self._batches.read_batch(batch_id)
            .filter("NOT carried")
            .select(*self._columns)
        )

    def _markers(self, day: int) -> list[str]:
        return list_directory(self._spark, f"{self._path}/_days/{day}")

    def _parts(self, day: int, last: int) -> list[int]:
        """Return the sorted IDs of the batches holding the day's rows as of batch ``last``."""
        markers = (name.split("-") for name in self._markers(day))
        kinds = {
            int(batch_id): kind for batch_id, kind in markers if int(batch_id) <= last
        }
        compaction_ids = sorted(
            (batch_id for batch_id in kinds if kinds[batch_id] == "whole"), reverse=True
        )
        first = next(filter(self._batches.is_committed, compaction_ids), 0)
        return sorted(batch_id for batch_id in kinds if batch_id >= first)


class UpsertTable:
    """A merge-on-read table whose batches hold changes that ``merge`` combines into current rows.

    ``merge`` receives rows with a ``batch`` column. Every ``compact_every``-th batch stores a full
    snapshot instead of its changes, so a reader never merges more than that many batches.
    """

    def __init__(
        self,
        batches: BatchTable,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ) -> None:
        self._batches = batches
        self._merge = merge
        self._compact_every = compact_every

    def upsert(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply the batch unless it is already committed; return whether it was applied."""
        if batch_id > 0 and batch_id % self._compact_every == 0:
            versioned_changes = changes.withColumn("batch", lit(batch_id))
            changes = self._merge(
                self._since_compaction().unionByName(versioned_changes)
            )
        return self._batches.append(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self._merge(self._since_compaction())

    def _since_compaction(self) -> DataFrame:
        last = self._batches.last_batch()
        compaction_ids = range(
            last - last % self._compact_every, 0, -self._compact_every
        )
        return self._batches.read(
            next(filter(self._batches.is_committed, compaction_ids), 0), last
        )


def _map_days_concurrently(
    func: Callable[[int], T], days: Iterable[int]
) -> dict[int, T]:
    """Map each day to ``func(day)``, using a thread pool because the calls are I/O-bound."""
    days = list(days)
    with ThreadPoolExecutor(_MAX_IO_WORKERS) as pool:
        return dict(zip(days, pool.map(func, days)))
