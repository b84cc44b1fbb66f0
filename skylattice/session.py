"""Build the Spark session for the CLI and tests.

Library functions never create or reconfigure a session; they use their input's session. The one
exception is ``plans.workspace``, which temporarily enables shuffle file cleanup.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs write a checkpoint per iteration; let Spark delete unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Prefer shuffled hash join to sort-merge when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Running totals keep a state row per airport or book, too many for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs plan many stages, so rendering plans and capturing call sites is costly.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit stage IDs from class names so identical stages reuse generated code across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit options override the defaults."""
    user_conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    if master is not None:
        user_conf.setMaster(master)
    # SparkConf only picks up spark-submit options once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=user_conf)
    conf = SparkConf().setAll(list(user_conf.getAll()))
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
