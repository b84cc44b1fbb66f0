"""Line, token and word counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    posexplode_outer,
    size,
    spark_partition_id,
)

from skylattice.functions.text import normal_tokens, number_of_tokens, words
from skylattice.plans.lineage import checkpoint

# Merge sketches in two stages so that no task receives one from every input partition.
_SKETCH_GROUPS = 256


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def _token_count_expr() -> Column:
    return _sum_or_zero(number_of_tokens(col("line"))).alias("tokens")


def _keyword_count_expr(keyword: str) -> Column:
    keyword_lower = lower(lit(keyword))
    matches = F.filter(normal_tokens(col("line")), lambda token: token == keyword_lower)
    return _sum_or_zero(size(matches)).alias("occurrences")


def line_count(lines: DataFrame) -> DataFrame:
    """Return one row with the number of ``lines``, including blank lines."""
    return lines.selectExpr("count(*) AS lines")


def token_count(lines: DataFrame) -> DataFrame:
    """Return one row with the number of ``tokens``."""
    return lines.select(_token_count_expr())


def word_occurrences(lines: DataFrame, keyword: str) -> DataFrame:
    """Return one row with the ``occurrences`` of the lowercased keyword among normalized tokens.

    Non-letters are not stripped from the keyword, so a keyword containing one matches nothing.
    An empty keyword matches tokens that have no letters.
    """
    return lines.select(_keyword_count_expr(keyword))


def text_counts(lines: DataFrame, keyword: str) -> DataFrame:
    """Compute ``lines, tokens, keyword, occurrences`` in a single scan."""
    return lines.select(
        count("*").alias("lines"),
        _token_count_expr(),
        lit(keyword).alias("keyword"),
        _keyword_count_expr(keyword),
    )


def word_frequencies(lines: DataFrame) -> DataFrame:
    """Return ``word, occurrences, books`` per distinct word, and its ``share`` of all words."""
    counts = checkpoint(
        lines.select("book_id", explode(words(col("line"))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"), count_distinct("book_id").alias("books"))
    )
    total = counts.selectExpr("sum(occurrences)").scalar()
    return counts.withColumn("share", col("occurrences") / total)


def frequent_words(lines: DataFrame, support: float = 0.002) -> DataFrame:
    """Return ``word, occurrences`` for words with a relative frequency of at least ``support``.

    The result is approximate: no word below ``support / 2`` is returned, and the count error is
    less than ``support / 4`` of the total word count. Each task keeps a fixed-size Misra-Gries
    sketch, so the vocabulary is never shuffled. The sketch's error is at most
    ``3.5 / sketch_size`` of the total word count.
    """
    if not 0.0001 <= support <= 1:
        raise ValueError(f"support must be between 0.0001 and 1, not {support}")
    sketch_size = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    return (
        lines.select(explode(words(col("line"))).alias("word"))
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(word, {sketch_size}) sketch"),
            count("*").alias("words"),
        )
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) sketch"),
            F.sum("words").alias("words"),
        )
        .selectExpr("words", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(f"count >= {0.75 * support!r}D * words")
        .selectExpr("item AS word", "count AS occurrences")
    )


def book_statistics(lines: DataFrame) -> DataFrame:
    """Compute ``book_id, lines, tokens, words, vocabulary, used_once, top_word`` in a single scan.

    ``top_word`` is the most frequent word (lexicographically smallest on ties), or null for a book
    with no words.
    """
    tokens = posexplode_outer(normal_tokens(col("line"))).alias("place", "token")
    return (
        lines.select("book_id", tokens)
        .groupBy("book_id", "token")
        .agg(
            expr("count_if(nvl(place, 0) = 0) AS line_starts"),
            count("place").alias("uses"),
        )
        .groupBy("book_id")
        .agg(
            F.sum("line_starts").alias("lines"),
            F.sum("uses").alias("tokens"),
            expr("sum(if(token != '', uses, 0)) AS words"),
            expr("count_if(token != '') AS vocabulary"),
            expr("count_if(token != '' AND uses = 1) AS used_once"),
            expr("min(if(token != '', struct(-uses, token), NULL)).token AS top_word"),
        )
    )
