"""Brute-force reference implementations of SimHash and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import numpy as np
import xxhash


def fingerprint(features: Iterable[str]) -> int:
    hashes = np.array(
        [xxhash.xxh64_intdigest(x.encode(), 42) for x in features], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_component_labels(
    items: Sequence, has_edge: Callable[..., bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
