"""Deterministic sort orders and top-N-per-group selection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

Extreme = Literal["max", "min"]


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions for the given columns, with nulls last."""
    return [asc_nulls_last(col_name) for col_name in col_names]


def order_by_extreme(col_name: str, extreme: Extreme) -> Column:
    """Return a sort expression: descending for ``max``, ascending for ``min``, with nulls last."""
    if extreme not in ("max", "min"):
        raise ValueError(f"extreme must be 'max' or 'min', not {extreme!r}")
    return desc_nulls_last(col_name) if extreme == "max" else asc_nulls_last(col_name)


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked by ``order_by``.

    Spark also applies the limit before the shuffle, so a skewed group sends few rows to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n:d}").drop("_place")
