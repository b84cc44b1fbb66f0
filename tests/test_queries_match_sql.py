"""Compare every query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skylattice.catalog import QUERIES
from skylattice.sql_files import load_reference_sql
from tests.compare import assert_matches_sql

# These queries are covered by brute-force or accuracy tests in their operators' test modules.
QUERIES_WITHOUT_SQL = [
    "airport_core_numbers",
    "airport_season_clusters",
    "airport_traffic_forecast",
    "approx_airport_reach",
    "approx_betweenness",
    "approx_frequent_words",
    "approx_triangle_count",
    "fastest_itineraries",
    "late_arrival_model",
    "pagerank_converged",
]


def check_all_queries(spark, data_dir, subtests):
    """Check each query in its own subtest. Run them concurrently, as each leaves most cores idle."""

    def check_query(query):
        assert_matches_sql(query(spark, data_dir), load_reference_sql(query), data_dir)

    names = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {name: pool.submit(check_query, QUERIES[name]) for name in names}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(spark, empty_dir, name):
    expected = [(0, 0.0)] if name == "approx_triangle_count" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
