from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skylattice.llm.mixing import (
    Weights,
    compute_balanced_weights,
    earliest_deadline_first,
    mix_sources,
    schedule_sources,
    stored_order_key,
)
from skylattice.llm.queries import source_mix
from tests.compare import assert_rows
from tests.llm.samples import (
    prose,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
)


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def assert_proportional_mix(order, weights):
    """Assert that each source is less than one block from its weighted share after every slot."""
    counts, total = Counter(), sum(weights.values())
    for slots, source in enumerate(order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] * total - slots * weights[name]) < total
            for name in weights
        )


@given(st.lists(st.integers(0, 40), max_size=12))
def test_interleaving_is_proportional_for_any_weights(weights):
    schedule = earliest_deadline_first(weights)
    source_by_slot = {
        slot: source for source, slots in enumerate(schedule) for slot in slots
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(weights))] * 2,
        dict(enumerate(weights)),
    )


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("block_rows", [1, 3])
def test_mix_matches_sequential_reference_schedule(spark, block_rows):
    # Ordering by deadline alone would let the heavy source exceed its share.
    weights = {"heavy": 7, **dict.fromkeys("abcde", 1), "f": 2}
    sizes = {
        "heavy": 700,
        **dict.fromkeys("abcde", 50),
        "f": 83,
        "unlisted": 5,
        None: 5,
    }
    docs = make_corpus_df(spark, sizes)
    rows = schedule_sources(docs, Weights(weights), block_rows).collect()

    counts, order = Counter(), []
    while True:
        released = [
            name for name in weights if counts[name] * 14 // weights[name] <= len(order)
        ]
        name = min(
            released,
            key=lambda name: (-(-(counts[name] + 1) * 14 // weights[name]), name),
        )
        if (counts[name] + 1) * block_rows > sizes[name]:
            break
        counts[name] += 1
        order.append(name)
    assert_proportional_mix(order, weights)

    mixed = sorted((row for row in rows if row.selected), key=lambda row: row.position)
    assert [row.source for row in mixed] == [
        name for name in order for _ in range(block_rows)
    ]
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    assert len(rows) == sum(sizes.values())
    assert {row.slot for row in rows if row.source not in weights} == {None}
    repartitioned_mix = mix_sources(docs.repartition(5), Weights(weights), block_rows)
    assert_rows(repartitioned_mix, [row[:2] for row in mixed], ordered=True)


def test_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, None, ""),
        (None, "other", prose(1, 100_000)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = with_conflicting_columns(docs)
    mixed = mix_sources(docs, Weights({"a": 5}, rest=5))
    assert mixed.dtypes == docs.dtypes
    assert_rows(mixed, docs.collect())
    positions = schedule_sources(docs, Weights({"a": 5}, rest=5)).select("position")
    assert_rows(positions, [(0,), (1,), (2,), (3,)])


def test_order_is_deterministic_for_null_and_duplicate_ids(spark):
    rows = [(doc_id, "a", f"text {n}") for doc_id in (None, 7) for n in range(20)]
    rows += [(n, "b", None) for n in range(25)]
    schema = "doc_id long, source string, text string"
    weights = Weights({"a": 1, "b": 1})
    forward = mix_sources(spark.createDataFrame(rows, schema), weights).collect()
    backward = mix_sources(
        spark.createDataFrame(rows[::-1], schema).repartition(3), weights
    )
    assert len(forward) == 51
    assert_rows(backward, forward, ordered=True)


@pytest.mark.usefixtures("unmerged_partitions")
def test_ranking_spreads_null_ids_across_partitions(spark):
    docs = spark.range(4000).selectExpr(
        "bigint(NULL) AS doc_id", "'a' AS source", "map(1, id) m"
    )
    scheduled = schedule_sources(docs, Weights({"a": 1}))
    rows = scheduled.selectExpr("position", "spark_partition_id() AS task").collect()
    assert sorted(row.position for row in rows) == list(range(4000))
    assert max(Counter(row.task for row in rows).values()) < 1000


@pytest.mark.usefixtures("unmerged_partitions")
def test_stored_order_key_restores_mix_order(spark, tmp_path):
    docs = make_corpus_df(spark, {"a": 200, "b": 100}).selectExpr(
        "*", "'clash' AS _metadata"
    )
    mixed = mix_sources(docs, Weights({"a": 2, "b": 1}))
    expected = [(row.doc_id,) for row in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 16).parquet(str(tmp_path / "mix"))
    for df in (spark.read.parquet(str(tmp_path / "mix")), mixed):
        keyed = df.select("doc_id", stored_order_key(df).alias("key"))
        assert_rows(keyed.orderBy("key").select("doc_id"), expected, ordered=True)


@pytest.mark.usefixtures("large_data_plans")
def test_balanced_weights_cap_dominant_source_and_keep_small_sources(spark):
    docs = make_corpus_df(spark, {"hot": 400, "a": 94, "x": 2, "y": 2, None: 2})
    weights = compute_balanced_weights(docs)
    targets = {"hot": 100, "a": 94, "x": 2, "y": 2, None: 2}
    assert dict(weights.collect()) == targets
    order = [row.source for row in mix_sources(docs, weights).collect()]
    assert Counter(order) == targets | {"hot": 101}
    assert_proportional_mix(order, targets)


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 110_000, "b": 110_000, "rare": 3, None: 2},
        {"hot": 12_000, **{f"small {n}": 1 + n % 3 for n in range(12_000)}},
    ],
    ids=["rare sources", "many sources"],
)
def test_every_source_gets_its_exact_share(spark, sizes):
    docs = spark.createDataFrame(list(sizes.items()), "source string, size int")
    docs = docs.selectExpr("explode(sequence(1, size)) AS doc_id", "source")
    avg_size = -(-sum(sizes.values()) // len(sizes))
    targets = {source: min(size, avg_size) for source, size in sizes.items()}
    mixed = (
        schedule_sources(docs, compute_balanced_weights(docs))
        .filter("selected")
        .orderBy("position")
    )
    rows = mixed.select("source", "position", "release", "deadline").collect()

    counts, total = Counter(), sum(targets.values())
    for slot, (source, position, release, deadline) in enumerate(rows):
        assert release == counts[source] * total // targets[source]
        counts[source] += 1
        assert deadline == -(-counts[source] * total // targets[source])
        assert release <= position == slot < deadline
    assert Counter(row.source for row in rows[:total]) == targets
    # The mix ends when the block with the earliest deadline belongs to an exhausted source.
    released_blocks = [
        (-(-(counts[source] + 1) * total // target), sizes[source] - counts[source])
        for source, target in targets.items()
        if counts[source] * total // target <= len(rows)
    ]
    assert min(released_blocks)[1] == 0


@pytest.mark.parametrize("sources", [{"a": -1}, {"a": 0.5}, {"a": 10**6, "b": 1}])
def test_rejects_invalid_weights(sources):
    with pytest.raises(ValueError, match="weights"):
        Weights(sources)


def test_query_assigns_unique_position_to_every_document(spark, sample_dir):
    result = source_mix(spark, sample_dir)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        x["doc_id"] for x in read_rows(sample_dir)
    )
    assert len({row.position for row in rows}) == len(rows)
    assert not uses_python_udf(result)


def test_empty_table(spark):
    docs = make_corpus_df(spark, {})
    assert mix_sources(docs, compute_balanced_weights(docs)).collect() == []
    assert schedule_sources(docs, Weights({"a": 1})).collect() == []
