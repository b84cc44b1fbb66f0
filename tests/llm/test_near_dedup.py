import random
from itertools import combinations

import numpy as np
import pytest

from skylattice.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from skylattice.llm.pivot_search import (
    find_near_duplicate_edges,
    pivot_distances,
    filter_candidate_pairs,
)
from skylattice.llm.queries import near_copy_groups
from skylattice.llm.simhash import pigeonhole_subsets
from tests.compare import assert_rows, collect_rows
from tests.conftest import settings_applied
from tests.llm.brute_force import fingerprint, connected_component_labels
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    with_conflicting_columns,
)


def expected_groups(rows):
    fingerprints = []
    for _, text in rows:
        words = [word.decode() for word in (text or "").encode().lower().split()]
        starts = range(max(len(words) - 2, 1) if words else 0)
        fingerprints.append(fingerprint(" ".join(words[i : i + 3]) for i in starts))
    labels = connected_component_labels(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    return [
        (row[0], value, rows[label][0])
        for row, value, label in zip(rows, fingerprints, labels)
    ]


@pytest.mark.parametrize("wanted", [0, 12, 17, 100])
@pytest.mark.parametrize("changes", [0, 1, 2, 3])
def test_at_least_one_pigeonhole_subset_is_unchanged(changes, wanted):
    subsets = list(map(set, pigeonhole_subsets(32, changes, wanted)))
    for changed in combinations(range(32), changes):
        assert any(subset.isdisjoint(changed) for subset in subsets)


def test_pivot_filter_prunes_distant_pairs_and_keeps_near_duplicates():
    fingerprints = np.random.default_rng(1).integers(0, 2**63, 300)
    distances = pivot_distances(np.r_[fingerprints, fingerprints ^ 0x8001])
    left, right = filter_candidate_pairs(
        distances, *np.triu_indices(600, 1), max_distance=2
    )
    assert list(zip(left, right)) == [(i, i + 300) for i in range(300)]


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("distance, count", [(2, 700), (2, 10**10), (3, 700), (0, 700)])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance, count):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(5)]
    while len(values) < 700:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    values = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    with settings_applied(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = set(
            map(
                frozenset,
                collect_rows(
                    find_near_duplicate_edges(df, count, distance, slice_rows=20)
                ),
            )
        )
    expected = connected_component_labels(
        values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    )
    assert (
        connected_component_labels(values, lambda *pair: frozenset(pair) in edges)
        == expected
    )


@pytest.mark.usefixtures("large_data_plans")
def test_groups_edge_case_texts_and_transitive_near_duplicates(spark):
    words, revisions = prose(1, 1500).split(), []
    for step in range(60):
        words[step * 20] = f"edit{step}"
        revisions.append(" ".join(words))
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *revisions, revisions[0].upper(), prose(2, 100_000)]
        )
    )
    actual = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    expected = expected_groups(rows)
    assert_rows(
        [(x.doc_id, x.fingerprint % 2**64, x.component_id) for x in actual], expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10


def test_deduplication_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (7, "A b  c"),
        (9, "a b c"),
        (9, "x y"),
        (9, "x y"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = sorted((doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir))
    groups = expected_groups(rows)
    expected = [
        (i, f"{value:016x}", component_id, i == component_id)
        for i, value, component_id in groups
    ]
    assert_rows(near_copy_groups(spark, sample_dir), expected)


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
