"""Identify languages with a unigram model per language over a shared vocabulary of subword pieces.

The probability of a text sums over all its segmentations (Kudo, 2018). No piece spans whitespace,
so the probability factorises over words, and each distinct word is scored only once. Training uses
expectation maximisation (EM) over the corpus's word counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from skylattice.llm.columns import words
from skylattice.llm.segmentations import Lattice, Vocabulary
from skylattice.llm.workers import (
    TEXT_BYTES_PER_BATCH,
    Batches,
    WordCache,
    limit_batch_size,
    get_or_build_cached,
    map_batches,
    chunk_by_size,
)
from skylattice.plans.lineage import materialize_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_CHARS_PER_LATTICE = 1 << 17


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unigram models whose ``log_probabilities`` have a row per piece and a column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def score_words(self, words: pa.Array) -> pa.FixedSizeListArray:
        """Return the log probability of each word in each language, or 0 for an empty word."""
        scores = np.zeros((len(words), len(self.languages)))
        for chunk, lattice in _iter_lattices(
            words, self.vocabulary, len(self.languages)
        ):
            arc_scores = self.log_probabilities.take(lattice.pieces, axis=0)
            scores[chunk] = lattice.log_likelihoods(arc_scores)
        scores[pc.binary_length(words).to_numpy() == 0] = 0
        flat_scores = pa.array(scores.astype(np.float32).ravel())
        return pa.FixedSizeListArray.from_arrays(flat_scores, len(self.languages))


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the ``text, lang`` rows that have a language label and at least one word.

    ``smoothing`` is the probability mass distributed uniformly over all pieces. Only a
    piece-by-language matrix is collected to the driver. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    if not 0 < smoothing < 1:
        raise ValueError(f"smoothing must lie between 0 and 1, not {smoothing}")
    word_counts = materialize_as_parquet(
        docs.filter("lang IS NOT NULL")
        .select(col("lang").cast("string"), explode(words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    languages = sorted(
        row.lang
        for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    shape = (vocabulary.size, len(languages))
    model = LanguageModel(
        vocabulary, languages, np.full(shape, -np.log(vocabulary.size))
    )
    for _ in range(iterations if languages else 0):
        expected = _compute_expected_counts(word_counts, model)
        smoothed = (1 - smoothing) * expected / expected.sum(
            axis=0
        ) + smoothing / vocabulary.size
        model = LanguageModel(vocabulary, languages, np.log(smoothed))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id, lang_pred, score``.

    The score is the language's posterior probability under a uniform prior, with ties broken
    alphabetically. Text that is null or has no letters is labelled ``und`` with score 0, as is all
    text if the model has no languages. IDs are passed through, including nulls and duplicates.
    """
    valid_text = when(col("text").rlike(r"\p{L}"), col("text")).alias("text")
    input_df = docs.select(col("doc_id").cast("long"), valid_text)
    if not model.languages:
        return input_df.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    cache_key = uuid.uuid4()
    labels = [*model.languages, UNDETERMINED]
    num_languages = len(model.languages)

    def predict(batches: Batches) -> Batches:
        score_cache = get_or_build_cached(
            cache_key, lambda: WordCache(broadcast_model.value.score_words)
        )
        for batch in limit_batch_size(
            batches, "text", TEXT_BYTES_PER_BATCH * 4 // max(num_languages, 4)
        ):
            tokens = pc.ascii_split_whitespace(batch["text"].fill_null(""))
            word_scores = (
                score_cache.lookup(tokens.values)
                .flatten()
                .to_numpy()
                .reshape(-1, num_languages)
            )
            doc_scores = np.add.reduceat(
                word_scores, tokens.offsets.to_numpy()[:-1], dtype=np.float64
            )
            posterior = 1 / np.exp(
                doc_scores - doc_scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_text = batch["text"].is_valid().to_numpy(zero_copy_only=False)
            predictions = pa.array(labels).take(
                np.where(has_text, doc_scores.argmax(axis=1), num_languages)
            )
            score = np.where(has_text, posterior, 0.0)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": score}
            )

    return map_batches(input_df, predict, "doc_id long, lang_pred string, score double")


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute the expected count of each piece in each language under ``model`` (the E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(batches: Batches) -> Batches:
        local_model = broadcast_model.value
        scores = local_model.log_probabilities.ravel()
        totals = np.zeros(len(scores))
        for batch in batches:
            language_ids = pc.index_in(
                batch["lang"], pa.array(local_model.languages)
            ).to_numpy()
            for chunk, lattice in _iter_lattices(batch["word"], local_model.vocabulary):
                flat_indices = (
                    lattice.pieces * len(local_model.languages)
                    + language_ids[chunk][lattice.words]
                )
                word_freqs = batch["count"].to_numpy()[chunk][lattice.words]
                np.add.at(
                    totals,
                    flat_indices,
                    word_freqs * lattice.posteriors(scores[flat_indices]),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "uses": totals[totals != 0]}
        )

    aggregated = (
        map_batches(word_counts, accumulate_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    expected = np.zeros(model.log_probabilities.size)
    flat_indices, piece_counts = aggregated.toArrow().columns
    expected[flat_indices.to_numpy()] = piece_counts.to_numpy()
    broadcast_model.destroy()
    return expected.reshape(model.log_probabilities.shape)


def _iter_lattices(
    words: pa.Array, vocabulary: Vocabulary, scores_per_arc: int = 1
) -> Iterator[tuple[slice, Lattice]]:
    """Yield ``(slice, lattice)`` per chunk of lowercased words, sized to fit ``scores_per_arc``."""
    lowercased = pc.utf8_lower(words)
    for chunk in chunk_by_size(
        pc.binary_length(lowercased).to_numpy() + 1,
        _CHARS_PER_LATTICE // scores_per_arc,
    ):
        yield chunk, Lattice(lowercased[chunk].to_pylist(), vocabulary)
