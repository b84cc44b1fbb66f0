"""Column expressions for tokenizing and normalizing lines of text.

A *token* is a substring delimited by single spaces (U+0020 only). Leading and interior empty
strings count as tokens, but trailing ones do not. An empty line has one token, and a line
containing only spaces has none.

A token is *normalized* by lowercasing it and then removing everything except Unicode letters.
A *word* is a non-empty normalized token. Accents are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    split,
    when,
)

_NEITHER_LETTER_NOR_SPACE = r"[^\p{L} ]+"


def _has_tokens(line: Column) -> Column:
    return (line == "") | (rtrim(line) != "")


def _normalize_and_split(line: Column) -> Column:
    # Both normalization steps preserve spaces, so they run once per line instead of once per token.
    return split(regexp_replace(lower(line), _NEITHER_LETTER_NOR_SPACE, ""), " ")


def number_of_tokens(line: Column) -> Column:
    """Count the tokens in a line by counting spaces, without splitting it."""
    trimmed = rtrim(line)
    space_count = octet_length(trimmed) - octet_length(replace(trimmed, lit(" ")))
    return when(_has_tokens(line), space_count + 1).otherwise(0)


def normal_tokens(line: Column) -> Column:
    """Return the normalized tokens in order; a token without letters becomes ``''``."""
    return when(_has_tokens(line), _normalize_and_split(rtrim(line))).otherwise(array())


def words(line: Column) -> Column:
    """Return the line's words in order."""
    return array_remove(_normalize_and_split(line), "")


def has_words(line: Column) -> Column:
    """Return whether the line contains a word, short-circuiting at the first letter."""
    return line.rlike(r"\p{L}")


def may_contain_word(line: Column, word: str) -> Column:
    """Prefilter for the lowercased ``word``, with no false negatives and few false positives."""
    letters = regexp_extract_all(lower(lit(word)), lit(r"\p{L}"), 0)
    return rlike(lower(line), array_join(letters, r"[^\p{L} ]*"))


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""
