import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from skylattice.llm import quality_rules as quality
from skylattice.llm.queries import quality_verdicts
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    with_conflicting_columns,
)

CLEAN_TEXT = prose(1)
# Synthetic low-quality texts, keyed by the rules they fail.
LOW_QUALITY_TEXTS = {
    ("too_short",): prose(2, 49),
    ("repeated_phrases",): prose(3, 20) * 4,
    ("many_symbols",): CLEAN_TEXT.replace(" ", "# "),
    ("odd_word_length",): CLEAN_TEXT.replace(" ", "abcdefghij "),
    ("mostly_repeated_lines", "some_repeated_lines"): CLEAN_TEXT + "\nmenu" * 7,
    ("few_letters",): CLEAN_TEXT.translate(str.maketrans("aeioul", "123456")),
    ("shouting",): CLEAN_TEXT.upper(),
    ("many_symbols", "shouting"): CLEAN_TEXT.upper().replace(" ", "$ "),
    ("short_lines",): prose(4, 80, line_words=2),
}


def base_counts(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    n_repeat_words = sum(
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(i - 2, 0), i + 1)
        )
        for i in range(len(words))
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    quality.write_ledger(
        make_documents_df(spark, enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])),
        path,
    )
    return spark.read.parquet(path)


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "x\n \n \nx\nx\r\n<|>",
        prose(5, 60_000) * 2,
    ]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (None, CLEAN_TEXT)]
    metrics_df = quality.compute_quality_metrics(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(metrics_df, [(doc_id, *base_counts(text)) for doc_id, text in rows])


def test_each_rule_sets_its_own_bit(ledger):
    failed_rules = [
        tuple(rule.name for rule in quality.RULES if row.failures >> rule.bit & 1)
        for row in ledger.orderBy("doc_id").collect()
    ]
    assert failed_rules == [(), *LOW_QUALITY_TEXTS]


def test_ablation_matches_policy_with_rule_removed(ledger):
    def count_retained(rules):
        rows = (
            quality.apply_policy(ledger, quality.Policy("test", rules))
            .filter("kept")
            .collect()
        )
        return len(rows), sum(row.n_words for row in rows)

    rules = quality.STANDARD_POLICY.rules
    baseline_docs, baseline_words = count_retained(rules)
    expected = []
    for rule in rules:
        n_docs, n_words = count_retained(
            tuple(other for other in rules if other != rule)
        )
        n_failed = len(LOW_QUALITY_TEXTS) + 1 - count_retained((rule,))[0]
        expected.append(
            (rule.name, n_failed, n_docs - baseline_docs, n_words - baseline_words)
        )
    assert_rows(quality.ablate_rules(ledger), expected)


def test_compares_policies_using_stored_ledger(ledger):
    comparison_df = quality.compare_policies(
        ledger, quality.STANDARD_POLICY, quality.STRICT_POLICY
    )
    assert_rows(
        comparison_df.drop("words"),
        [(True, True, 1), (True, False, 1), (False, False, 8)],
    )


def test_rejects_missing_rules_and_duplicate_rule_bits(spark):
    docs_df = make_documents_df(spark, [(1, CLEAN_TEXT)])
    with pytest.raises(PySparkException, match="lacks a rule"):
        quality.apply_policy(
            quality.write_ledger(docs_df, rules=quality.RULES[:2])
        ).collect()
    with pytest.raises(ValueError, match="distinct bits"):
        quality.write_ledger(docs_df, rules=quality.RULES * 2)


def test_filter_preserves_schema_and_clean_rows(spark):
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (1, "short"),
        (None, CLEAN_TEXT),
        (None, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[1] == CLEAN_TEXT],
    )


def test_query_matches_reference_counts_and_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir):
        counts = base_counts(doc["text"])
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        assert rows_by_id[doc["doc_id"]][1:7] == (*counts, failed)
    for label in read_rows(sample_dir, "labels"):
        row = rows_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_empty_table(spark):
    assert quality.drop_low_quality(make_documents_df(spark, [])).collect() == []
    assert (
        quality.ablate_rules(
            quality.write_ledger(make_documents_df(spark, []))
        ).collect()
        == []
    )
