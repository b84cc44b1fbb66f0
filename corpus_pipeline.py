"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared directory
and read back as the next stage's input. All stages except the last preserve their input columns.

The first stage drops null, empty and very short texts, and the second drops duplicate rows. Other
columns may contain nulls or have any name. An empty input table produces an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from skylattice.llm.bpe import bpe_encode
from skylattice.llm.exact_dedup import drop_exact_duplicates
from skylattice.llm.mixing import (
    compute_balanced_weights,
    mix_sources,
    stored_order_key,
)
from skylattice.llm.near_dedup import drop_near_duplicates
from skylattice.llm.quality_rules import drop_low_quality
from skylattice.llm.queries import MIX_BLOCK_ROWS, TOKENIZER, read_documents
from skylattice.llm.tokenizing import resolve_tokenizer_path
from skylattice.plans.folders import intermediates_released
from skylattice.plans.lineage import materialize_as_parquet
from skylattice.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the standard quality policy rejects."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHashes linked by a Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources with weights capped at the source average, and drop the excess rows."""
    return mix_sources(docs, compute_balanced_weights(docs), MIX_BLOCK_ROWS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` and the ``decoded`` text for each document.

    Sort by the additional ``mix_order`` column to restore the order from the mixing stage.
    """
    input_df = docs.select("doc_id", "text", stored_order_key(docs).alias("mix_order"))
    encoded_df = bpe_encode(
        input_df,
        resolve_tokenizer_path(TOKENIZER),
        with_decoded=True,
        carried=["mix_order"],
    )
    n_tokens_expr = "bigint(size(token_ids)) AS n_tokens"
    return encoded_df.selectExpr(
        "doc_id", n_tokens_expr, "token_ids", "decoded", "mix_order"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder to write the result to, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with intermediates_released(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
