"""Count a list of keywords, given as a table with a ``word`` column, in one pass over the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lower

from skylattice.functions.text import normal_tokens, words
from skylattice.plans.lineage import materialize


def build_keyword_lookup(search_words: DataFrame) -> DataFrame:
    """Materialize the distinct lowercased words as ``keyword``, broadcasting if small enough."""
    keywords = search_words.selectExpr("lower(word) AS keyword").dropna().distinct()
    return materialize(keywords).for_join()


def keyword_counts(lines: DataFrame, search_words: DataFrame) -> DataFrame:
    """Add ``occurrences`` and ``books`` counts to each row of ``search_words``.

    Words match as in ``counts.word_occurrences``; a null word matches nothing.
    """
    counts = (
        lines.select("book_id", explode(normal_tokens(col("line"))).alias("keyword"))
        .join(build_keyword_lookup(search_words), "keyword", "semi")
        .groupBy("keyword", "book_id")
        .count()
        .groupBy("keyword")
        .agg(F.sum("count").alias("occurrences"), count("*").alias("books"))
    )
    return (
        search_words.withColumn("keyword", lower("word"))
        .join(counts, "keyword", "left")
        .drop("keyword")
        .fillna(0, ["occurrences", "books"])
    )


def keywords_per_book(lines: DataFrame, search_words: DataFrame) -> DataFrame:
    """Return ``book_id, keyword, occurrences, first_line`` for each keyword among a book's words.

    ``lines`` may be a streaming DataFrame.
    """
    return (
        lines.select("book_id", "line_no", explode(words(col("line"))).alias("keyword"))
        .join(build_keyword_lookup(search_words), "keyword")
        .groupBy("book_id", "keyword")
        .agg(count("*").alias("occurrences"), F.min("line_no").alias("first_line"))
    )
