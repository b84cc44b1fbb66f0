"""Manage the shared directory for checkpoints and intermediate tables."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from skylattice.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_scopes: list[list[str]] = []
_intermediate_root: ContextVar[str | None] = ContextVar("table_parent", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, setting it up if needed.

    The setting is optional only in local mode, which falls back to a temporary directory. On a
    cluster that directory would be lost with its node, so a missing setting is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and _is_direct_child(current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skylattice-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table that can be deleted once its job ends."""
    if root := _intermediate_root.get():
        return f"{root}/table-{uuid.uuid4().hex}"
    table_dir = new_shared_path(spark, "table")
    if _cleanup_scopes:
        _cleanup_scopes[-1].append(table_dir)
    return table_dir


@contextmanager
def intermediates_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete intermediate tables written during the block by any thread in this process.

    Lazy results may still depend on those tables, so write or collect them inside the block.
    """
    _cleanup_scopes.append([])
    try:
        yield
    finally:
        for table_dir in _cleanup_scopes.pop():
            file_system, path = resolve_hadoop_path(spark, table_dir)
            recursive = True
            file_system.delete(path, recursive)


@contextmanager
def intermediates_in(folder: str) -> Iterator[None]:
    """Redirect intermediate tables written by this thread during the block to ``folder``."""
    token = _intermediate_root.set(folder)
    try:
        yield
    finally:
        _intermediate_root.reset(token)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a scratch directory that is deleted on exit."""
    scratch_dir = new_shared_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        recursive = True
        file_system.delete(path, recursive)


def _is_direct_child(uri: str, directory: str) -> bool:
    """Check if a qualified URI is directly under ``directory``, which may omit scheme and host."""
    parent = urlparse(posixpath.dirname(uri))
    expected = urlparse(directory)
    same_fs = expected.scheme in ("", parent.scheme) and expected.netloc in (
        "",
        parent.netloc,
    )
    return same_fs and parent.path == expected.path.rstrip("/")
