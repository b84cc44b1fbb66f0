"""Find fingerprints within a Hamming distance using pivots (reference fingerprints).

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their distance. Candidate pairs are pruned with this bound and the rest are verified.

The pivot distances also provide blocking keys. Pivots come in pairs that differ in two bits, so the
delta between a fingerprint's distances to the two pivots depends only on those bits. Near
duplicates therefore have equal deltas for all but a few pivot pairs and share a *cell*: a bucket
keyed by the deltas of one pigeonhole subset of pivot pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr

from skylattice.llm.hot_keys import GroupTable
from skylattice.llm.simhash import BITS, pigeonhole_subsets
from skylattice.llm.workers import Batches, map_batches
from skylattice.plans.lineage import materialize_as_parquet

NUM_PIVOT_PAIRS = BITS // 2
DEFAULT_SLICE_ROWS = 512

_BASE_PIVOTS = np.random.default_rng(0).integers(
    0, 1 << BITS, NUM_PIVOT_PAIRS, np.uint64
)
PIVOTS = np.r_[
    _BASE_PIVOTS,
    _BASE_PIVOTS ^ (np.uint64(3) << np.arange(0, BITS, 2, dtype=np.uint64)),
]

# Probability that unrelated fingerprints have the same distance delta for one pivot pair.
_SAME_GAP_PROBABILITY = 3 / 8
_FALSE_CANDIDATES_PER_CELL = 16
_PIVOTS_PER_PASS = 8


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Return ``src, dst`` edges with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` has ``num_fingerprints`` distinct ``fingerprint`` values. The count only tunes
    cell granularity. Oversized cells are split into slices of about ``slice_rows`` rows, and each
    pair of slices is compared in its own tile. A tile emits a spanning forest instead of all pairs.
    """
    target_size = math.log(
        _FALSE_CANDIDATES_PER_CELL / max(num_fingerprints, 1), _SAME_GAP_PROBABILITY
    )
    subsets = pigeonhole_subsets(NUM_PIVOT_PAIRS, max_distance, target_size)

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            distances = pivot_distances(batch["fingerprint"].to_numpy())
            deltas = (
                distances[:, :NUM_PIVOT_PAIRS] - distances[:, NUM_PIVOT_PAIRS:]
            ).astype(np.int64) // 2 + 1
            for subset_id, pivot_pairs in enumerate(subsets):
                cells = (
                    deltas[:, pivot_pairs]
                    @ 3 ** np.arange(len(pivot_pairs))
                    * len(subsets)
                    + subset_id
                )
                yield batch.append_column("cell", pa.array(cells))

    def find_edges(batches: Batches) -> Batches:
        for columns in _rebatch_by_tile(batches):
            values = columns["fingerprint"]
            roots = _link_within_tiles(values, _assign_tile_ids(columns), max_distance)
            non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"src": values[non_root], "dst": values[roots[non_root]]}
            )

    cell_assignments = materialize_as_parquet(
        map_batches(
            fingerprints.select("fingerprint"),
            assign_cells,
            "fingerprint long, cell long",
        )
    )
    shared_cells = GroupTable(
        cell_assignments.groupBy("cell").count().filter("count > 1"), ["cell"], "count"
    )
    tiles = (
        shared_cells.join(cell_assignments, col("fingerprint"))
        .withColumn("slices", ceil(col("count") / slice_rows))
        .withColumn("own", expr("pmod(xxhash64(cell, fingerprint), slices)"))
        .withColumn("other", expr("explode(sequence(0L, slices - 1))"))
        .withColumn("tile", expr("least(own, other) * slices + greatest(own, other)"))
        .select("cell", "tile", "fingerprint")
    )
    # Tiles are small but CPU-intensive, so they must not be coalesced into a few partitions.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_tiles = tiles.repartition(
        num_partitions, "cell", "tile"
    ).sortWithinPartitions("cell", "tile")
    return map_batches(sorted_tiles, find_edges, "src long, dst long")


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with a row per fingerprint and a column per pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).astype(
        np.int8
    )


def filter_candidate_pairs(
    distances: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs whose ``distances`` differ by at most ``max_distance`` in every column."""
    for start in range(0, distances.shape[1], _PIVOTS_PER_PASS):
        columns = distances[:, start : start + _PIVOTS_PER_PASS]
        within_bound = (
            np.abs(columns[left] - columns[right]).max(axis=1) <= max_distance
        )
        left = left[within_bound]
        right = right[within_bound]
        if not len(left):
            break
    return left, right


def _link_within_tiles(
    fingerprints: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each row's root: the lowest row index in its connected component within its tile."""
    distances = pivot_distances(fingerprints)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    rows = np.arange(len(fingerprints))
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    offset = 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        unmerged = rows[roots[rows] != roots[rows + offset]]
        left, right = filter_candidate_pairs(
            distances, unmerged, unmerged + offset, max_distance
        )
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_components(roots, left[is_match], right[is_match])
        offset += 1
    return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while ((left_roots := roots[left]) != (right_roots := roots[right])).any():
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _assign_tile_ids(columns: dict[str, np.ndarray]) -> np.ndarray:
    return np.r_[
        0, np.cumsum((np.diff(columns["cell"]) != 0) | (np.diff(columns["tile"]) != 0))
    ]


def _rebatch_by_tile(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    """Yield sorted batches as dicts of column arrays, split only at tile boundaries."""
    buffer = {name: np.empty(0, np.int64) for name in ("cell", "tile", "fingerprint")}
    for batch in batches:
        columns = {
            name: np.r_[values, batch[name].to_numpy()]
            for name, values in buffer.items()
        }
        tile_ids = _assign_tile_ids(columns)
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start:
            yield {name: values[:last_tile_start] for name, values in columns.items()}
        buffer = {name: values[last_tile_start:] for name, values in columns.items()}
    if len(buffer["cell"]):
        yield buffer
