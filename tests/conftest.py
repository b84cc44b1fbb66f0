from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from skylattice.plans.lineage import BROADCAST_SETTING
from skylattice.plans.skew import ROWS_PER_SLICE_SETTING
from skylattice.session import build_session
from skylattice.sources.schemas import TABLE_SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "skylattice tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths by disabling broadcasts and lowering the skew threshold."""
    settings = {
        BROADCAST_SETTING: "0",
        ROWS_PER_SLICE_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(spark, settings):
        yield


@pytest.fixture
def unmerged_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output up to three times."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    finished = Event()

    def drop_shuffle_output():
        # Spark aborts a stage after four consecutive failures.
        for _ in range(3):
            if not finished.wait(0.7):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    yield
    finished.set()
    thread.join()


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )
