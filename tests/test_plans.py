"""Tests for shared execution utilities and the expected physical plans of queries."""

import re
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from skylattice.catalog import QUERIES
from skylattice.plans.folders import (
    CHECKPOINT_SETTING,
    intermediates_released,
    new_shared_path,
    get_shared_dir,
)
from skylattice.plans.lineage import materialize_as_parquet, materialize
from skylattice.plans.parallel import run_concurrently
from skylattice.plans.skew import SaltedTable, skew_join
from skylattice.plans.workspace import SHUFFLE_CLEANUP_SETTING, run_in_passes
from skylattice.sources.files import list_directory
from tests.compare import assert_rows, collect_rows

SINGLE_SCAN_COLUMNS = {
    "top_routes": {"origin", "dest"},
    "flights_by_month": {"month"},
    "monthly_max_origin": {"month", "origin"},
    "monthly_share_extremes": {"year", "month", "origin", "dest"},
    "monthly_min_distance": {"month", "origin", "dest", "distance"},
    "monthly_progression": {"month", "origin", "dest"},
    "weekly_max_route": {"year", "month", "dayofmonth", "origin", "dest"},
    "carrier_punctuality": {
        "uniquecarrier",
        "year",
        "month",
        "arrdelay",
        "cancelled",
        "diverted",
    },
    "degree_ratio": {"origin", "dest"},
    "next_return_flight": {"year", "month", "dayofmonth", "origin", "dest"},
    "token_count": {"line"},
    "book_statistics": {"book_id", "line"},
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(("name", "columns"), SINGLE_SCAN_COLUMNS.items())
def test_query_uses_single_scan_with_column_pruning(
    spark, sample_dir, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert not re.search("Python|Join|Cartesian", plan)


def test_edge_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["filter_edges"](spark, sample_dir))
    assert "GreaterThan(distance,500)" in plan and "Exchange" not in plan


def test_materialize_computes_once_and_collects_metrics(spark):
    df = spark.range(10).selectExpr(
        "id", "array(struct(repeat('x', 1000))) AS texts", "uuid() u"
    )
    for as_parquet in (False, True):
        snapshot = materialize(df, as_parquet=as_parquet, largest="max(id)")
        assert (snapshot.rows, snapshot.metrics) == (10, {"largest": 9})
        assert 10_000 < snapshot.size_bytes < 12_000
        assert_rows(snapshot.frame, collect_rows(snapshot.frame))


def test_broadcast_depends_on_measured_size_not_row_count(spark):
    assert materialize(spark.range(10_000)).is_small
    assert not materialize(
        spark.range(40).selectExpr("repeat(string(id), 1000000) AS text")
    ).is_small


@pytest.mark.usefixtures("large_data_plans")
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    skewed_df = spark.range(600).selectExpr("if(id < 200, -1, id) AS key", "id")
    probe_df = spark.range(-1, 300).selectExpr("id AS key", "id * 2 AS payload")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = (
            SaltedTable(skewed_df, ["key"])
            .join(probe_df)
            .withColumn("task", spark_partition_id())
        )
        rows = joined_df.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows(
        [row[:-1] for row in rows], collect_rows(probe_df.join(skewed_df, "key"))
    )
    assert len({row.task for row in rows if row.key == -1}) == 8


def test_skew_join_distributes_many_to_many_key_in_small_tables(spark):
    left_df = spark.range(300).selectExpr("if(id < 200, -1, id) AS key", "id AS a")
    right_df = spark.range(400).selectExpr(
        "if(id < 150, -1, if(id > 250, -2, id)) AS key", "id AS b"
    )
    joined_df = skew_join(left_df, right_df, ["key"], slice_rows=10)
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_rows([row[:-1] for row in rows], collect_rows(left_df.join(right_df, "key")))
    assert max(Counter(row.task for row in rows).values()) < 2 * len(rows) / 8


def test_new_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_shared_path(spark, "test")
    second = new_shared_path(spark, "test")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get(CHECKPOINT_SETTING, "") in first


def test_cleanup_removes_only_intermediate_tables_created_in_context(spark, tmp_path):
    def list_tables():
        return {
            name
            for name in list_directory(spark, get_shared_dir(spark))
            if "table" in name
        }

    existing_df = materialize_as_parquet(spark.range(1))
    initial_tables = list_tables()
    with intermediates_released(spark):
        stored_df = materialize_as_parquet(
            materialize_as_parquet(spark.range(2)), f"{tmp_path}/stored"
        )
        assert len(list_tables() - initial_tables) == 1
    assert list_tables() == initial_tables
    assert (existing_df.count(), stored_df.count()) == (1, 2)


def test_shuffle_files_and_tables_are_deleted_between_passes(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def run_pass(pass_filter):
        # Executors delete shuffle files asynchronously.
        deadline = time.monotonic() + 5
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.05)
        assert list_shuffle_files() <= initial_files and not any(
            file.exists() for file in table_files
        )
        counts_df = materialize_as_parquet(
            df.filter(pass_filter("key")).groupBy("key").count()
        )
        table_files.extend(
            Path(uri.removeprefix("file://")) for uri in counts_df.inputFiles()
        )
        assert table_files[-1].exists()
        return counts_df.repartition(2)

    df = spark.range(1000).selectExpr("id % 50 AS key")
    initial_files = list_shuffle_files()
    table_files = []
    initial_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    assert_rows(run_in_passes(spark, run_pass, 3), [(key, 20) for key in range(50)])
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == initial_setting


def make_stub_session(master, settings, checkpoint_dir=None):
    context = SimpleNamespace(master=master, folders=[checkpoint_dir])
    context.getCheckpointDir = lambda: context.folders[-1]
    context.setCheckpointDir = lambda parent: context.folders.append(f"{parent}/new")
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.mark.parametrize(
    ("current", "expected"),
    [
        (None, "hdfs:///jobs/new"),
        ("file:/jobs/old", "hdfs:///jobs/new"),
        ("hdfs://store:8020/other/old", "hdfs:///jobs/new"),
        ("hdfs://store:8020/jobs/old", "hdfs://store:8020/jobs/old"),
    ],
)
def test_shared_dir_uses_checkpoint_setting(current, expected):
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///jobs"}, current)
    assert get_shared_dir(session) == expected


def test_shared_dir_must_be_configured_outside_local_mode():
    assert get_shared_dir(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_stub_session("yarn", {}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
