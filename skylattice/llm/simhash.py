"""64-bit SimHash fingerprints (Charikar, 2002) and helpers for grouping near duplicates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skylattice.llm.hot_keys import GroupTable
from skylattice.plans.lineage import materialize_as_parquet

BITS = 64

_HALF = BITS // 2
_LOW_BIT_PER_HALF = 1 << _HALF | 1
_EVERY_FOURTH_BIT = 0x1111_1111_1111_1111
# Maximum number of hashes that packed 4-bit counters can sum without reaching a long's sign bit.
_HASHES_PER_CHUNK = 7


def simhash(df: DataFrame, keys: Sequence[str], hashes: Column) -> DataFrame:
    """Return ``keys`` and the SimHash ``fingerprint`` of their array of feature ``hashes``.

    A bit is set if it is set in more than half of the hashes, so an empty array yields 0. Rows with
    the same keys must have the same hashes and are collapsed into one row.

    Several bit counters are packed into each long: chunks of seven hashes are summed in 4-bit
    counters, and the chunks are then aggregated in 32-bit counters.
    """

    def build_counter_expr(first_bit: int) -> str:
        terms = (
            f"(shiftright(hash_{i}, {first_bit}) & {_EVERY_FOURTH_BIT}L)"
            for i in range(_HASHES_PER_CHUNK)
        )
        return f"{' + '.join(terms)} AS counters_{first_bit}"

    def sum_bit_counts(bit: int) -> Column:
        counter_pair = f"shiftright(counters_{bit % 4}, {bit - bit % 4}) & {0xF * _LOW_BIT_PER_HALF}L"
        return expr(f"sum({counter_pair}) AS votes_{bit}")

    # Subtracting a majority count from the threshold borrows from the top bit of its 32-bit half,
    # which sets that bit in the upper half and clears it in the lower half.
    threshold = expr(
        f"sum(voters) div 2 * {_LOW_BIT_PER_HALF}L + {1 << _HALF - 1}L AS tie"
    )
    top_bits = " | ".join(
        f"shiftleft(shiftright(tie - votes_{bit}, {_HALF - 1}) & {_LOW_BIT_PER_HALF}L, {bit})"
        for bit in range(_HALF)
    )
    return (
        df.select(*keys, hashes.alias("hashes"))
        .selectExpr(
            "*", f"explode(sequence(0, size(hashes), {_HASHES_PER_CHUNK})) AS start"
        )
        .selectExpr(
            *keys,
            f"least(size(hashes) - start, {_HASHES_PER_CHUNK}) AS voters",
            *(
                f"coalesce(get(hashes, start + {i}), 0L) AS hash_{i}"
                for i in range(_HASHES_PER_CHUNK)
            ),
        )
        .selectExpr(*keys, "voters", *map(build_counter_expr, range(4)))
        .groupBy(*keys)
        .agg(threshold, *map(sum_bit_counts, range(_HALF)))
        .selectExpr(*keys, f"({top_bits}) ^ {(1 << _HALF) - 1}L AS fingerprint")
    )


def pigeonhole_subsets(
    size: int, max_distance: int, target_size: float
) -> list[list[int]]:
    """Return subsets of ``range(size)`` such that any ``max_distance`` changes leave one unchanged.

    The range is split into blocks, and every combination of ``max_distance`` blocks is excluded
    from at least one subset. Larger subsets require more subsets, so this returns the fewest that
    have about ``target_size`` elements each, up to two thirds of the range.
    """
    if not 0 <= 3 * max_distance < size:
        raise ValueError(
            f"the distance must lie from 0 to {(size - 1) // 3}, not {max_distance}"
        )
    num_blocks = max_distance + 1
    while (
        num_blocks < 3 * max_distance
        and size * (num_blocks - max_distance) / num_blocks < target_size
    ):
        num_blocks += 1
    num_codes = 2 ** (max_distance + 1) - 1
    if num_codes < math.comb(num_blocks, max_distance) and target_size <= size * (
        num_codes + 1
    ) / (2 * num_codes):
        # Label the blocks with (max_distance + 1)-bit codes. Some parity check is then even on all
        # changed blocks, so its odd-parity blocks are unchanged (Pagh, 2016).
        return [
            [
                index
                for index in range(size)
                if ((index % num_codes + 1) & parity_mask).bit_count() % 2
            ]
            for parity_mask in range(1, num_codes + 1)
        ]
    # Build one subset per combination of excluded blocks (Manku, Jain and Das Sarma, 2007).
    return [
        [
            index
            for index in range(size)
            if index * num_blocks // size not in excluded_blocks
        ]
        for excluded_blocks in combinations(range(num_blocks), max_distance)
    ]


def min_value_per_group(items: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``id, least`` for the ``items`` in ``groups``.

    ``least`` is the minimum ``value`` among items with the same ``leader``.
    """
    members = materialize_as_parquet(groups.join(items, "id"))
    group_stats = members.groupBy("leader").agg(
        F.min("value").alias("least"), count("*").alias("size")
    )
    return (
        GroupTable(group_stats, ["leader"], "size")
        .join(members, col("id"))
        .select("id", "least")
    )
