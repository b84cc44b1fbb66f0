from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, spark_partition_id

from skylattice.llm.columns import cumulative_sum
from skylattice.llm.hot_keys import GroupTable
from skylattice.llm.workers import WordCache, chunk_by_size
from tests.compare import assert_rows


def test_cumulative_sum(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    totals = df.select(cumulative_sum(col("values")))
    assert_rows(totals, [(list(accumulate(values)),) for values in arrays])


def test_chunks_cover_all_items_and_split_at_size_limit():
    chunks = chunk_by_size(np.array([2, 3, 0, 9, 1, 1]), 5)
    assert list(chunks) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_word_cache_computes_each_word_once_until_full():
    computed = []

    def compute(words):
        computed.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(compute, max_bytes=100)
    filler_words = [f"w{i}" for i in range(50)]
    for words in (["a", "b", "a"], ["b", "c"], filler_words, ["a", "w49"]):
        assert cache.lookup(pa.array(words)).to_pylist() == [
            word.upper() for word in words
        ]
    assert computed == ["a", "b", "c", *filler_words, "w49"]


@pytest.mark.usefixtures("large_data_plans", "unmerged_partitions")
def test_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(8000).selectExpr("id", "if(id % 4 = 0, id, -1) AS key")
    joined = GroupTable(df.groupBy("key").count(), ["key"], "count").join(df, col("id"))
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2500
