"""Rule-based quality filtering that computes document metrics once and stores them in a ledger.

The ledger is a table of each document's metrics and a bitmask of the rules it fails. A policy is a
versioned set of rules, represented as a mask over those bits. Policies can therefore be applied,
compared and ablated on the stored ledger without rescanning the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    length,
    lit,
    raise_error,
    regexp_count,
    size,
    split,
    when,
)

from skylattice.llm.columns import WHITESPACE_CHARS, text_or_empty, words
from skylattice.llm.documents import document_key, exclude_documents
from skylattice.llm.workers import ship_package
from skylattice.plans.lineage import materialize_as_parquet

PHRASE_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A quality rule, where ``fails_if`` is a SQL predicate over the metrics.

    A ``bit`` must never be reused for a different predicate.
    """

    bit: int
    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """A versioned rule set that rejects documents failing any of its ``rules``."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def rejects(self) -> Column:
        """Whether a ledger row is rejected. Fails the query if a rule was not evaluated."""
        mask = _rule_bitmask(self.rules)
        missing_rule_error = raise_error(
            f"the ledger lacks a rule of policy {self.version}"
        )
        all_evaluated = col("evaluated").bitwiseAND(mask) == mask
        return when(all_evaluated, col("failures").bitwiseAND(mask) != 0).otherwise(
            missing_rule_error
        )


# Thresholds based on Rae et al. (2021) and Penedo et al. (2024), for space-delimited languages.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "n_symbols > 0.1 * n_words"),
    Rule(3, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(4, "mostly_repeated_lines", "n_dup_lines > 0.5 * n_lines"),
    Rule(5, "few_letters", "n_letters < 0.6 * word_chars"),
    Rule(6, "shouting", "n_capitals > 0.5 * n_letters"),
    Rule(7, "some_repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(8, "short_lines", "n_words < 4 * n_lines"),
    Rule(9, "too_long", "n_words > 100000"),
)

BASE_POLICY = Policy("base-1", RULES[:2])
STANDARD_POLICY = Policy("standard-1", RULES[:7])
STRICT_POLICY = Policy("strict-1", RULES)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``document`` key and these counts per row (all 0 for null text).

    ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their code points.
    ``n_letters``, ``n_capitals`` and ``n_symbols``: letters, uppercase letters, and ``#*$%&|<>``.
    ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """
    ship_package(docs.sparkSession)
    text = text_or_empty()
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    tokenized = docs.select(
        "doc_id",
        document_key(docs).alias("document"),
        "text",
        words(text).alias("words"),
        lines.alias("lines"),
    )
    word_chars = length(concat_ws("", "words"))
    counts = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_letters": word_chars
        - regexp_count(text, lit(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": arrow_udf(_count_repeated_words, "long")(text.cast("binary")),
    }
    return tokenized.select(
        "doc_id",
        "document",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def write_ledger(
    docs: DataFrame, path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write and return the quality metrics with the ``evaluated`` and ``failures`` bitmasks.

    The ledger has one row per input row, regardless of id. ``path`` is a new Parquet directory,
    under the shared directory by default.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError(f"rules need distinct bits from 0 to 62, not {bits}")
    failures = lit(0).cast("long")
    for rule in rules:
        failures += when(expr(rule.fails_if), 1 << rule.bit).otherwise(0)
    evaluated = lit(_rule_bitmask(rules)).cast("long")
    return materialize_as_parquet(
        compute_quality_metrics(docs).withColumns(
            {"evaluated": evaluated, "failures": failures}
        ),
        path,
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``policy`` version and its ``kept`` flag to the ledger."""
    return ledger.withColumns({"policy": lit(policy.version), "kept": ~policy.rejects})


def drop_low_quality(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``. Duplicates are kept or dropped together."""
    return exclude_documents(
        docs, write_ledger(docs, rules=policy.rules).filter(policy.rejects)
    )


def ablate_rules(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Report how much data each rule of ``policy`` filters out. An empty ledger yields no rows.

    Returns ``rule``, its failure count ``failed_docs``, and the ``regained_docs`` and
    ``regained_words`` that removing the rule from the policy would recover.
    """
    rule_masks = create_map(
        *(lit(x) for rule in policy.rules for x in (rule.name, 1 << rule.bit))
    )
    policy_failures = when(
        policy.rejects, col("failures").bitwiseAND(_rule_bitmask(policy.rules))
    ).otherwise(0)
    return (
        _aggregate_failure_patterns(ledger)
        .select(
            policy_failures.alias("counted"),
            "docs",
            "words",
            explode(rule_masks).alias("rule", "bit"),
        )
        .groupBy("rule")
        .agg(
            expr("sum(if((counted & bit) != 0, docs, 0)) AS failed_docs"),
            expr("sum(if(counted = bit, docs, 0)) AS regained_docs"),
            expr("sum(if(counted = bit, words, 0)) AS regained_words"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Return ``kept_before, kept_after, docs, words`` for each observed pair of policy outcomes."""
    return (
        _aggregate_failure_patterns(ledger)
        .groupBy(
            (~old_policy.rejects).alias("kept_before"),
            (~new_policy.rejects).alias("kept_after"),
        )
        .agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    )


def _aggregate_failure_patterns(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("evaluated", "failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _rule_bitmask(rules: Sequence[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


def _count_repeated_words(texts: pa.Array) -> pa.Array:
    def count_in_text(text: bytes) -> int:
        tokens = text.split()
        ngrams = list(zip(*(tokens[offset:] for offset in range(PHRASE_WORDS))))
        ngram_counts = Counter(ngrams)
        if len(ngram_counts) == len(ngrams):
            return 0
        starts = (
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        )
        return len(
            {start + offset for start in starts for offset in range(PHRASE_WORDS)}
        )

    return pa.array([count_in_text(text.as_py()) for text in texts], pa.int64())
