from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest

from skylattice.operators.text import counts, queries
from skylattice.operators.text.keywords import keyword_counts
from skylattice.operators.text.passages import keyword_cooccurrence, keyword_in_context
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import make_book_lines_df, read_rows, search_words

SAMPLE_LINES = [
    *("", "   ", "a b", "a  b", " a", "a  ", "a\tb"),
    *("¡Molino, MOLINO! molinos", "mo-li-no 1605 año"),
]
EXPECTED_OCCURRENCES = {
    "Molino": 3,
    "año": 1,
    "ano": 0,
    "molino!": 0,
    "a b": 0,
    "": 4,
    "a'.*": 0,
}


def test_counts_lines_and_tokens(spark):
    lines = make_book_lines_df(spark, SAMPLE_LINES)
    assert collect_rows(counts.line_count(lines)) == [(9,)]
    assert collect_rows(counts.token_count(lines)) == [(16,)]
    assert collect_rows(counts.text_counts(lines, "Molino")) == [(9, 16, "Molino", 3)]


@pytest.mark.parametrize(("keyword", "expected"), EXPECTED_OCCURRENCES.items())
def test_word_occurrences(spark, keyword, expected):
    assert collect_rows(
        counts.word_occurrences(make_book_lines_df(spark, SAMPLE_LINES), keyword)
    ) == [(expected,)]


def test_keyword_counts_match_single_keyword_results(spark):
    result = keyword_counts(
        make_book_lines_df(spark, SAMPLE_LINES),
        search_words(spark, *EXPECTED_OCCURRENCES, None),
    )
    expected = [
        (word, count, min(count, 1))
        for word, count in [*EXPECTED_OCCURRENCES.items(), (None, 0)]
    ]
    assert_rows(result.drop("word_id"), expected)


def test_book_statistics_with_and_without_words(spark):
    assert_rows(
        counts.book_statistics(
            make_book_lines_df(spark, SAMPLE_LINES, ["  "], ["b a"])
        ),
        [(1, 9, 16, 12, 6, 3, "a"), (2, 1, 0, 0, 0, 0, None), (3, 1, 2, 2, 2, 2, "a")],
    )


def check_frequent_words(result, exact_counts):
    total = exact_counts.total()
    estimates = dict(collect_rows(result))
    assert {
        word for word, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.0005 * total


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_frequent_words_against_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = brute_force.word_counts(
        row["line"] for row in read_rows(data_dir, "book_lines")
    )
    check_frequent_words(queries.approx_frequent_words(spark, data_dir), exact_counts)


def test_finds_frequent_words_in_high_cardinality_input(spark):
    rare_words = [
        "".join(letters) for letters in product("abcd", *[ascii_lowercase] * 3)
    ]
    words = ["early"] * 150 + ["seldom"] * 69 + rare_words + ["late"] * 150
    lines = make_book_lines_df(
        spark,
        [" ".join(words[start : start + 50]) for start in range(0, len(words), 50)],
    )
    check_frequent_words(counts.frequent_words(lines.coalesce(2)), Counter(words))


@pytest.mark.parametrize("lines_per_block", [1, 3, 1000])
def test_context_spans_lines_and_blocks_but_not_books(spark, lines_per_block):
    first_book = [
        "a",
        "b",
        "",
        "17",
        "",
        "",
        "",
        "c Key, key",
        "d",
        "",
        "e f g h",
        "i",
        "KEY",
    ]
    lines = make_book_lines_df(spark, first_book, ["key"])
    assert_rows(
        keyword_in_context(lines, "Key", 3, lines_per_block=lines_per_block),
        [
            (1, 8, 2, "a b c", "key d e"),
            (1, 8, 3, "b c key", "d e f"),
            (1, 13, 1, "g h i", ""),
            (2, 1, 1, "", ""),
        ],
    )


@pytest.mark.parametrize("lines_per_block", [1, 2, 7])
def test_block_pruning_preserves_full_context(spark, lines_per_block):
    first_book = [
        *ascii_lowercase,
        "",
        "K-e.Y!",
        "17",
        *ascii_lowercase,
        "monkey",
        *"abcdef",
        "key",
    ]
    lines = make_book_lines_df(spark, first_book, list(ascii_lowercase))
    matches = keyword_in_context(lines, "key", 3, lines_per_block=lines_per_block)
    assert_rows(matches, [(1, 28, 1, "x y z", "a b c"), (1, 63, 1, "d e f", "")])


@pytest.mark.parametrize("keyword", ["absent", "", "(a"])
def test_context_returns_no_rows_for_unmatched_keyword(spark, keyword):
    assert (
        keyword_in_context(make_book_lines_df(spark, SAMPLE_LINES), keyword).collect()
        == []
    )


def test_context_handles_very_long_line(spark):
    matches = keyword_in_context(
        make_book_lines_df(spark, ["a key " * 30_000]), "key", 1
    )
    context_counts = matches.groupBy("words_before", "words_after").count()
    assert_rows(context_counts, [("a", "a", 29_999), ("a", "", 1)])


@pytest.mark.parametrize("lines_per_block", [1, 3, 1000])
def test_paragraphs_span_blocks_but_not_books(spark, lines_per_block):
    first_book = [
        "a",
        "x",
        "x",
        "17",
        "x",
        "x",
        "b b",
        " \t",
        "c",
        "",
        "a",
        "x",
        "x",
        "B c",
    ]
    lines = make_book_lines_df(spark, first_book, ["a b"], ["c"])
    keywords = search_words(spark, "a", "A", "b", "c", "", None)
    assert_rows(
        keyword_cooccurrence(lines, keywords, lines_per_block=lines_per_block),
        [("a", "b", 3, 2), ("a", "c", 1, 1), ("b", "c", 1, 1)],
    )
