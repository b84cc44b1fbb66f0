"""Word counts over a data directory's ``book_lines`` and ``search_words`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.text import counts, keywords, passages
from skylattice.sources.tables import read_table

KEYWORD = "Dulcinea"


def _read_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def _search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_words")


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in all books."""
    return counts.line_count(_read_book_lines(spark, data_dir))


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in all books."""
    return counts.token_count(_read_book_lines(spark, data_dir))


def word_occurrences(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Count occurrences of the keyword, ignoring case and punctuation in the text."""
    return counts.word_occurrences(_read_book_lines(spark, data_dir), keyword)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrence count, book count and relative frequency."""
    return counts.word_frequencies(_read_book_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.2% of the text, with approximate counts."""
    return counts.frequent_words(_read_book_lines(spark, data_dir), 0.002)


def book_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, token and word counts and vocabulary size for each book."""
    return counts.book_statistics(_read_book_lines(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and book count of each search word."""
    return keywords.keyword_counts(
        _read_book_lines(spark, data_dir), _search_words(spark, data_dir)
    )


def keyword_in_context(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return every occurrence of the keyword with five words of context on either side."""
    return passages.keyword_in_context(_read_book_lines(spark, data_dir), keyword, 5)


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paragraphs in which each pair of search words co-occurs."""
    return passages.keyword_cooccurrence(
        _read_book_lines(spark, data_dir), _search_words(spark, data_dir)
    )
