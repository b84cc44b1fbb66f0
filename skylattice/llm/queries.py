"""Run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower

from skylattice.llm import quality_rules
from skylattice.llm.bpe import bpe_encode
from skylattice.llm.exact_dedup import find_exact_duplicates
from skylattice.llm.language_id import identify_languages, train_language_model
from skylattice.llm.line_dedup import dedup_lines
from skylattice.llm.mixing import compute_balanced_weights, schedule_sources
from skylattice.llm.near_dedup import find_near_duplicates
from skylattice.llm.segmentations import Vocabulary
from skylattice.llm.token_files import read_token_files, write_token_files
from skylattice.llm.tokenizing import resolve_tokenizer_path
from skylattice.llm.url_filter import UrlRule, classify_urls
from skylattice.plans.folders import new_shared_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
# Mixing uses only full blocks, so with larger blocks a single-document source would end the mix.
MIX_BLOCK_ROWS = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to its host's links."""
    return classify_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2").alias("held_out")
    vocabulary = Vocabulary.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY))
    model = train_language_model(docs.filter(~held_out), vocabulary)
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component.

    Edges connect fingerprints within a Hamming distance of 2.
    """
    groups = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix with weights capped at the mean source size."""
    docs = read_documents(spark, data_dir).select("doc_id", "source")
    return schedule_sources(docs, compute_balanced_weights(docs), MIX_BLOCK_ROWS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe_encode(
        docs, resolve_tokenizer_path(TOKENIZER), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = new_shared_path(spark, "token-files")
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "bigint(size(token_ids)) AS n_tokens", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its base and standard policy outcomes."""
    ledger = quality_rules.write_ledger(read_documents(spark, data_dir))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = quality_rules.BASE_POLICY.rejects.alias("base_failed")
    return quality_rules.apply_policy(ledger).select(
        "doc_id", *metric_columns, base_failed, "kept", "failures", "policy"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is marked as kept."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")
