"""Exact deduplication that handles data skew from heavily duplicated texts.

Duplicates are aggregated in three stages: within each input partition, within salted digest
groups, and across salts. Every stage includes the full text in the grouping key, so a hash
collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    max_by,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from skylattice.llm.columns import column, columns_except, text_or_empty
from skylattice.llm.hot_keys import GroupTable
from skylattice.plans.lineage import materialize_as_parquet, materialize

DEFAULT_SALTS = 256


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    salts: int = DEFAULT_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's duplicate group as ``doc_id, keep_id, group_size, kept, digest``.

    The largest id in each group is marked as kept, with null ids ranked lowest. Null text is
    treated as empty. Every input row is counted and returned, so duplicate input rows produce
    duplicate output rows.
    """
    input_df = docs.select("doc_id", text_or_empty().alias("text"))
    input_df = input_df.withColumn("digest", digest(col("text")))
    groups_df = materialize_as_parquet(
        _aggregate_by_text(
            input_df.withColumnRenamed("doc_id", "best"), salts, F.max
        ).drop("text")
    )
    collisions = materialize(
        groups_df.groupBy("digest").count().filter("count > 1").select("digest")
    )

    def filter_by_collision(df: DataFrame, how: str) -> DataFrame:
        return df.join(collisions.for_join(), "digest", how) if collisions.rows else df

    # A collision-free digest identifies its text, so join on it to avoid shuffling the text again.
    groups_by_digest = GroupTable(
        filter_by_collision(groups_df, "left_anti"), ["digest"], "group_size"
    )
    joined_df = groups_by_digest.join(
        filter_by_collision(input_df, "left_anti").drop("text"), col("doc_id")
    )
    if collisions.rows:
        colliding_df = filter_by_collision(input_df, "left_semi")
        regrouped_df = _aggregate_by_text(
            colliding_df.withColumnRenamed("doc_id", "best"), salts, F.max
        )
        groups_by_text = GroupTable(regrouped_df, ["digest", "text"], "group_size")
        joined_df = joined_df.unionByName(
            groups_by_text.join(colliding_df, col("doc_id")).drop("text")
        )
    return joined_df.selectExpr(
        "doc_id", "best AS keep_id", "group_size", "doc_id <=> best AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    salts: int = DEFAULT_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest id in each group.

    Null ids rank lowest. Null text is grouped with empty text, but stays null if its row is kept.
    """
    other_cols = columns_except(docs, "text")
    candidate = struct(
        struct("doc_id").alias("rank"),
        isnull("text").alias("no_text"),
        struct(*map(column, other_cols)).alias("row"),
    )
    input_df = docs.select(candidate.alias("best"), text_or_empty().alias("text"))
    input_df = input_df.withColumn("digest", digest(col("text")))
    deduplicated_df = _aggregate_by_text(
        input_df, salts, lambda row: max_by(row, row["rank"])
    )
    original_text = when(~col("best.no_text"), col("text"))
    output_cols = (
        col("best.row")[name] if name in other_cols else original_text
        for name in docs.columns
    )
    return deduplicated_df.select(*output_cols).toDF(*docs.columns)


def _aggregate_by_text(
    df: DataFrame, salts: int, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Return ``digest, text, best, group_size`` for each distinct text using salted aggregation."""
    if salts < 1:
        raise ValueError(f"salts must be at least 1, not {salts}")
    # Salt by partition id so that partial aggregation shuffles each text only once per partition.
    salt = pmod(spark_partition_id(), lit(salts))
    best_expr = agg_func(col("best")).alias("best")
    return (
        df.withColumn("salt", salt)
        .groupBy("digest", "salt", "text")
        .agg(best_expr, count("*").alias("group_size"))
        .groupBy("digest", "text")
        .agg(best_expr, F.sum("group_size").alias("group_size"))
    )
