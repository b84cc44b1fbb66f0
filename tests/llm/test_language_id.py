import math
import zlib

import numpy as np
import pytest

from skylattice.llm.language_id import identify_languages, train_language_model
from skylattice.llm.queries import document_languages
from skylattice.llm.segmentations import Lattice, Vocabulary
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
)

PIECES = ["▁", "a", "b", "▁a", "ab", "ba", "aa", "▁aba", "bab", "cb"]
VOCABULARY = Vocabulary(PIECES)
WORDS = ["abab", "a", "aaaaab", "b😀cba", "bababa", "c"]


def segmentations(text):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        prefix = text[:length]
        if prefix in PIECES or length == 1:
            piece_id = PIECES.index(prefix) if prefix in PIECES else VOCABULARY.unknown
            yield from ([piece_id, *rest] for rest in segmentations(text[length:]))


def expected_piece_counts(word, probabilities):
    paths = list(segmentations("▁" + word))
    weights = np.array([probabilities[path].prod() for path in paths])
    counts = [np.bincount(path, minlength=VOCABULARY.size) for path in paths]
    return weights / weights.sum() @ counts


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def test_forward_algorithm_sums_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(VOCABULARY.size), 2).T
    lattice = Lattice(WORDS, VOCABULARY)
    log_likelihoods = lattice.log_likelihoods(np.log(probabilities)[lattice.pieces])
    for word, log_likelihood in zip(WORDS, log_likelihoods):
        expected = sum(
            probabilities[path].prod(axis=0) for path in segmentations("▁" + word)
        )
        assert np.exp(log_likelihood) == pytest.approx(expected)


def test_very_long_word_does_not_underflow():
    lattice = Lattice(["b" * 70_000], VOCABULARY)
    log_likelihoods = lattice.log_likelihoods(
        np.full(len(lattice.pieces), math.log(0.1))
    )
    assert log_likelihoods == pytest.approx([70_001 * math.log(0.1)])


def test_training_matches_reference_expectation_maximisation(spark):
    text = " ".join([*WORDS, "ABAB"])
    rows = [(text, "x"), ("a", "x"), ("a", "x"), ("bbb", None), (None, "empty")]
    model = train_language_model(
        with_conflicting_columns(make_labelled_df(spark, rows)), VOCABULARY, 2
    )
    probabilities = np.full(VOCABULARY.size, 1 / VOCABULARY.size)
    for _ in range(2):
        counts = sum(
            expected_piece_counts(word, probabilities)
            for word in f"{text} a a".lower().split()
        )
        probabilities = 0.99 * counts / counts.sum() + 0.01 / VOCABULARY.size
    assert model.languages == ["x"]
    assert np.exp(model.log_probabilities[:, 0]) == pytest.approx(probabilities)


def test_edge_case_rows_and_ties(spark):
    model = train_language_model(
        make_labelled_df(spark, [("ab ba", "y"), ("ab ba", "x")]), VOCABULARY, 1
    )
    rows = [*enumerate([*EDGE_CASE_TEXTS, "ab " * 300_000]), (None, "ab"), (None, "ab")]
    expected = [
        (
            (doc_id, "x", 0.5)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in rows
    ]
    assert_rows(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, rows)), model
        ),
        expected,
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(make_labelled_df(spark, []), VOCABULARY)
    assert_rows(
        identify_languages(make_documents_df(spark, [(1, "ab")]), model),
        [(1, "und", 0.0)],
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir)}
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
