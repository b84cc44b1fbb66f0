"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    get,
    length,
    lit,
    sequence,
    size,
    split,
    transform,
    translate,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it to allow dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return the column names of ``df``, excluding ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def text_or_empty(name: str = "text") -> Column:
    return coalesce(name, lit(""))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark may otherwise inline a named column into a lambda and recompute it for each array element.
    """
    return transform(array(value), body)[0]


def cumulative_sum(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in ``O(log n)`` passes."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), length(F.bin(size(values))) - 1)
        return aggregate(steps, values, add_shifted)

    return let(numbers, scan)
