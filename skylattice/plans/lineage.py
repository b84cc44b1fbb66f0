"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skylattice.plans.folders import new_intermediate_path, get_shared_dir

BROADCAST_SETTING = "spark.skylattice.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the observed size is below ``spark.skylattice.broadcastBytes``."""
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes < int(threshold)

    def for_join(self) -> DataFrame:
        """Add a broadcast hint if small; otherwise rely on a shuffle join and AQE skew handling."""
        return self.frame.hint("broadcast") if self.is_small else self.frame

    def for_heavy_work(self, *keys: str) -> DataFrame:
        """Repartition a small DataFrame across all cores for compute-intensive work.

        Spark sizes partitions by bytes, so it would otherwise process a small input in one task.
        """
        parallelism = self.frame.sparkSession.sparkContext.defaultParallelism
        return (
            self.frame.repartition(parallelism, *keys) if self.is_small else self.frame
        )


def materialize(
    df: DataFrame, *, as_parquet: bool = False, **metrics: str
) -> MaterializedFrame:
    """Compute ``df`` once, write it to shared storage and truncate its lineage.

    ``metrics`` are SQL aggregate expressions, evaluated in the same job.

    Iterative jobs that join their state with a DataFrame derived from it must set ``as_parquet``.
    A checkpoint retains its plan's size estimate, and these estimates multiply on each iteration
    until big-integer arithmetic dominates query planning.
    """
    observation = Observation()
    size_sql = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    metric_exprs = {
        "rows": "count(*)",
        "size_bytes": f"coalesce(sum({size_sql}), 0)",
        **metrics,
    }
    observed_df = df.observe(
        observation,
        *(F.expr(f"{expr} AS `{name}`") for name, expr in metric_exprs.items()),
    )
    materialized_df = (
        materialize_as_parquet(observed_df) if as_parquet else checkpoint(observed_df)
    )
    stats = dict(observation.get)
    return MaterializedFrame(
        materialized_df, stats.pop("rows"), stats.pop("size_bytes"), stats
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint in the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new path (default: in the shared directory) and read it back."""
    spark = df.sparkSession
    path = path or new_intermediate_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of ``expr`` in bytes per row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        sizes = (
            _estimate_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join(["8L", *sizes])
    if isinstance(data_type, ArrayType):
        item_size = _estimate_size_sql("item", data_type.elementType)
        if item_size == "8L":
            return f"8L + 8L * coalesce(array_size({expr}), 0)"
        return (
            f"coalesce(aggregate({expr}, 8L, (total, item) -> total + {item_size}), 8L)"
        )
    return "8L"
