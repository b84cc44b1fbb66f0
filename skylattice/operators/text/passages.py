"""Searches that depend on line order: keyword in context and paragraph co-occurrence.

One book may account for much of the data, so partitioning line-level windows by book would cause
skew. Instead, books are split into blocks of consecutive line numbers. Windows are partitioned by
block, and state is carried across block boundaries through a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode_outer,
    expr,
    flatten,
    least,
    lit,
    lower,
    max_by,
    min_by,
    reverse,
    size,
    sort_array,
    when,
)

from skylattice.functions.text import has_words, is_blank, may_contain_word, words
from skylattice.operators.text.keywords import build_keyword_lookup
from skylattice.plans.lineage import checkpoint, materialize

LINES_PER_BLOCK = 32_768

_BLOCK_KEYS = ["book_id", "block"]


def keyword_in_context(
    lines: DataFrame,
    keyword: str,
    width: int = 5,
    *,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Find every occurrence of ``keyword``, with the ``width`` words before and after it.

    Returns ``book_id, line_no, word_no, words_before, words_after``. The context spans line breaks
    and any number of lines without words, and is truncated at book boundaries. An initial scan
    finds the blocks that may contain a match or its context, so the rest are not shuffled.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    keyword_lower = lower(lit(keyword))
    before, after = _get_context_words("words", "words", _block_window(), width)
    lines_with_words = _with_block_id(lines, lines_per_block).filter(
        has_words(col("line"))
    )
    candidate_blocks = materialize(
        _find_candidate_blocks(lines_with_words, keyword, width)
    )
    # Only matching lines and the first and last line of each block are needed.
    relevant_lines = checkpoint(
        lines_with_words.join(candidate_blocks.for_join(), _BLOCK_KEYS, "semi")
        .select(*_BLOCK_KEYS, "line_no", words(col("line")).alias("words"))
        .withColumns(
            {
                "hit": array_contains("words", keyword_lower),
                "above": before,
                "below": after,
            }
        )
        .filter("hit OR size(above) = 0 OR size(below) = 0")
    )
    match_index = col("offset") + col("index")
    num_before = least(match_index, lit(width))
    return (
        relevant_lines.filter("hit")
        .join(_get_block_context(relevant_lines, width), _BLOCK_KEYS)
        .withColumn(
            "text", concat("before_block", "above", "words", "below", "after_block")
        )
        .withColumn("offset", size("before_block") + size("above"))
        .selectExpr("*", "posexplode(words) AS (index, word)")
        .filter(col("word") == keyword_lower)
        .withColumn("before", F.slice("text", match_index - num_before + 1, num_before))
        .withColumn("after", F.slice("text", match_index + 2, width))
        .selectExpr(
            "book_id",
            "line_no",
            "index + 1 AS word_no",
            "array_join(before, ' ') AS words_before",
            "array_join(after, ' ') AS words_after",
        )
    )


def keyword_cooccurrence(
    lines: DataFrame, search_words: DataFrame, *, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Count keyword pairs that co-occur in a paragraph: ``word_a, word_b, paragraphs, books``.

    A paragraph is a run of non-blank lines. Each is reduced to its set of keywords, whose size is
    bounded by the keyword list. Identical sets are counted per book before exploding into pairs.
    """
    return (
        _extract_paragraph_keywords(
            _with_block_id(lines, lines_per_block), build_keyword_lookup(search_words)
        )
        .groupBy("book_id", "paragraph")
        .agg(sort_array(collect_set("keyword")).alias("keywords"))
        .filter("size(keywords) > 1")
        .groupBy("book_id", "keywords")
        .count()
        .selectExpr("*", "posexplode(keywords) AS (place, word_a)")
        .selectExpr(
            "*", "explode(slice(keywords, place + 2, size(keywords))) AS word_b"
        )
        .groupBy("word_a", "word_b")
        .agg(
            F.sum("count").alias("paragraphs"), count_distinct("book_id").alias("books")
        )
    )


def _with_block_id(lines: DataFrame, lines_per_block: int) -> DataFrame:
    return lines.selectExpr("*", f"line_no div {lines_per_block:d} AS block")


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")


def _book_window() -> WindowSpec:
    return Window.partitionBy("book_id").orderBy("block")


def _find_candidate_blocks(
    lines_with_words: DataFrame, keyword: str, width: int
) -> DataFrame:
    """Find blocks that may contain the keyword or are fewer than ``width`` lines from one that may.

    Only lines with words count toward the distance.
    """
    window = _book_window()
    last_hit = expr("max(if(hit, end, NULL))").over(window.rowsBetween(-width, 0))
    next_hit = expr("min(if(hit, start, NULL))").over(window.rowsBetween(0, width))
    may_match = bool_or(may_contain_word(col("line"), keyword))
    return (
        lines_with_words.groupBy(*_BLOCK_KEYS)
        .agg(F.count("*").alias("lines"), may_match.alias("hit"))
        .withColumn("end", F.sum("lines").over(window))
        .withColumn("start", col("end") - col("lines"))
        .withColumn("gap", least(col("start") - last_hit, next_hit - col("end")))
        .filter(col("gap") < width)
        .select(*_BLOCK_KEYS)
    )


def _take_first(array: Column, count: int) -> Column:
    return F.slice(array, 1, count)


def _last(array: Column, count: int) -> Column:
    return reverse(_take_first(reverse(array), count))


def _get_context_words(
    suffix_column: str, prefix_column: str, window: WindowSpec, width: int
) -> tuple[Column, Column]:
    """Return the ``width`` words before and after a row.

    Every row has at least one word, so a window frame of ``width`` rows on each side is enough.
    """
    before = collect_list(suffix_column).over(window.rowsBetween(-width, -1))
    after = collect_list(prefix_column).over(window.rowsBetween(1, width))
    return _last(flatten(before), width), _take_first(flatten(after), width)


def _get_block_context(lines: DataFrame, width: int) -> DataFrame:
    """Compute ``before_block`` and ``after_block`` from the blocks' first and last lines."""
    boundaries = lines.groupBy(*_BLOCK_KEYS).agg(
        min_by(_take_first(concat("words", "below"), width), "line_no").alias(
            "beginning"
        ),
        max_by(_last(concat("above", "words"), width), "line_no").alias("ending"),
    )
    before, after = _get_context_words("ending", "beginning", _book_window(), width)
    return boundaries.select(
        *_BLOCK_KEYS, before.alias("before_block"), after.alias("after_block")
    )


def _extract_paragraph_keywords(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``book_id, paragraph, keyword`` for each keyword occurrence.

    The paragraph ID is the line number of the preceding blank line, so it may be null for a book's
    first paragraph. Only blank lines and keyword matches are kept after the scan.
    """
    line = col("line")
    blanks_and_matches = checkpoint(
        lines.withColumn("blank_no", when(is_blank(line), col("line_no")))
        .withColumn("word", explode_outer(words(line)))
        .join(keywords, expr("word = keyword"), "left")
        .filter("blank_no IS NOT NULL OR keyword IS NOT NULL")
        .select(*_BLOCK_KEYS, "line_no", "blank_no", "keyword")
    )
    preceding_window = _book_window().rowsBetween(Window.unboundedPreceding, -1)
    boundaries = (
        blanks_and_matches.groupBy(*_BLOCK_KEYS)
        .agg(F.max("blank_no").alias("last_blank"))
        .select(
            *_BLOCK_KEYS, F.max("last_blank").over(preceding_window).alias("carried")
        )
    )
    return (
        blanks_and_matches.withColumn(
            "last_blank", F.max("blank_no").over(_block_window())
        )
        .filter("keyword IS NOT NULL")
        .join(boundaries, _BLOCK_KEYS)
        .selectExpr("book_id", "coalesce(last_blank, carried) AS paragraph", "keyword")
    )
