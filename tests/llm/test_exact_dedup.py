import duckdb
import pytest
from pyspark.sql.functions import length

from skylattice.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from skylattice.llm.queries import exact_copy_groups
from skylattice.sql_files import load_reference_sql
from tests.compare import assert_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)

LONG_TEXT = prose(0, 200_000)
ROWS = [
    (1, "a"),
    (2, "a"),
    (2, "a"),
    (3, "A"),
    (4, "a "),
    (5, ""),
    (6, None),
    (None, "a"),
]
ROWS += [
    (None, "only"),
    (7, LONG_TEXT + "x"),
    (8, LONG_TEXT + "y"),
    (9, LONG_TEXT + "x"),
]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_reference_sql(exact_copy_groups))
        result = exact_copy_groups(spark, sample_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
    assert not uses_python_udf(result)


@pytest.mark.parametrize("digest", [sha256, length], ids=["sound", "colliding"])
def test_only_identical_texts_are_grouped(spark, digest):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS))
    assert_rows(
        find_exact_duplicates(docs, salts=2, digest=digest).drop("digest"),
        [
            (1, 2, 4, False),
            (2, 2, 4, True),
            (2, 2, 4, True),
            (None, 2, 4, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
            (None, None, 1, True),
            (7, 9, 2, False),
            (8, 8, 1, True),
            (9, 9, 2, True),
        ],
    )


@pytest.mark.parametrize("digest", [sha256, length], ids=["sound", "colliding"])
def test_keeps_one_full_row_per_text(spark, digest):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs, salts=2, digest=digest)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(2, "a"), (3, "A"), (4, "a "), (6, None), (None, "only"), *ROWS[-2:]]
    assert_rows(deduplicated, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected])


@pytest.mark.usefixtures("large_data_plans")
def test_handles_skewed_duplicate_group(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    expected = [
        (i, i, 1, True) if i % 2 else (i, 2998, 1500, i == 2998) for i in range(3000)
    ]
    assert_rows(find_exact_duplicates(docs).drop("digest"), expected)


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []
