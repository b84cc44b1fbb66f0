"""Utilities for operators that run Python code on executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skylattice.plans.folders import new_shared_path
from skylattice.sources.files import create_file

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

TEXT_BYTES_PER_BATCH = 6 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = threading.Lock()
_worker_cache: dict[Hashable, Any] = {}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package in case executors lack it."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Release unused memory so the worker does not hold its peak allocation between tasks.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared folder, once per application."""
    archive_name = f"{_PACKAGE_DIR.name}.zip"
    with _ship_lock:
        is_shipped = any(
            name.endswith(archive_name) for name in spark.sparkContext.listFiles
        )
        if is_shipped or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{new_shared_path(spark, 'code')}/{archive_name}"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def get_or_build_cached(key: Hashable, build: Callable[[], T]) -> T:
    """Return ``build()``, cached across tasks in this process. Only the latest key is retained."""
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = build()
    return _worker_cache[key]


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def limit_batch_size(
    batches: Batches, column: str, max_size: int = TEXT_BYTES_PER_BATCH
) -> Batches:
    """Split batches so each holds up to about ``max_size`` bytes or list items in ``column``."""
    for batch in batches:
        size_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for chunk in chunk_by_size(
            size_fn(batch[column]).fill_null(0).to_numpy(), max_size
        ):
            yield batch[chunk]


class WordCache:
    """A per-word cache of ``compute`` results, limited to ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing each distinct uncached word once."""
        encoded = words.cast(pa.string()).dictionary_encode()
        # Hash this batch's words and probe with the cached ones to keep the hash table small.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        values = self._values.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values.take(encoded.indices)
