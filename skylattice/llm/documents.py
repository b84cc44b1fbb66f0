"""Build document join keys and filter out rejected documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from skylattice.plans.lineage import materialize


def document_key(docs: DataFrame) -> Column:
    """Build a join key that sorts by ``doc_id`` and handles null or duplicate ids.

    Rows with the same id and text are treated as the same document.
    """
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the keys in the ``document`` column of ``rejected_df``."""
    keys_df = materialize(rejected_df.select("document"), as_parquet=True).for_join()
    return docs.join(keys_df, document_key(docs) == keys_df["document"], "left_anti")
