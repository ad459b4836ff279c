"""Document quality classifier that scores surface features of the full text with an additive lookup-table model.

The text is scanned once. Only the extracted features, a few dozen bytes per document, are joined or sampled.
Null text is treated as empty, and empty text is scored like any other. Each input row gets a score, including duplicate
rows and null ids. Other columns are ignored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metamart.llm.additive_model import AdditiveModel, BoostingParams, fit
from metamart.llm.characters import (
    CodePointBuffer,
    run_start_mask,
    span_hasher,
    count_values_per_group,
    text_chunks,
)
from metamart.llm.frames import binary_labels, texts, training_sample
from metamart.storage.scratch import materialize

MAX_TRAINING_ROWS = 100_000

FEATURES = (
    "words",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "echo_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def classify_quality(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train on ``(doc_id, label)`` rows and return ``(doc_id, score)``, where the score is the probability of label 1."""
    features_df = materialize(text_features(documents))
    return score_quality(
        features_df, train_quality_model(features_df, labels, max_training_rows)
    )


def text_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` columns. No feature depends on a language-specific vocabulary."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            features = _compute_features(CodePointBuffer(chunk["text"]))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **{f: features[f].astype(np.float32) for f in FEATURES},
                }
            )

    return texts(documents).mapInArrow(
        extract_features,
        ", ".join(["doc_id long", *(f"{name} float" for name in FEATURES)]),
    )


def train_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit the model on up to ``max_training_rows`` labelled documents, sampled by id hash. Null labels are ignored."""
    sample = training_sample(
        features_df.join(binary_labels(labels), "doc_id"), max_training_rows
    ).toArrow()
    return fit(_feature_matrix(sample), sample["label"].to_numpy(), params)


def score_quality(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``(doc_id, score)``, computed by summing one lookup-table entry per model term."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.probabilities(_feature_matrix(batch)),
                }
            )

    return features_df.mapInArrow(score_batches, "doc_id long, score double")


def _feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in FEATURES], np.float64).T


def _compute_features(buffer: CodePointBuffer) -> dict[str, np.ndarray]:
    def count_per_row(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=buffer.count)

    def count_chars(predicate) -> np.ndarray:
        return buffer.total(buffer.test(predicate))

    def duplicate_ratio(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            count_per_row(row_indices)
            - count_per_row(count_values_per_group(row_indices, hashes)[0]),
            count_per_row(row_indices),
        )

    hash_spans = span_hasher(buffer.codes)
    is_non_space = ~buffer.test(np.char.isspace)
    word_rows, word_starts, word_ends = buffer.runs(is_non_space)
    line_rows, line_starts, line_ends = buffer.runs(buffer.codes != ord("\n"))
    word_hashes = hash_spans(word_starts, word_ends)
    distinct_word_rows, _, word_frequencies = count_values_per_group(
        word_rows, word_hashes
    )
    max_word_frequency = np.zeros(buffer.count, np.int64)
    np.maximum.at(max_word_frequency, distinct_word_rows, word_frequencies)
    trigram_indices = np.flatnonzero(word_rows[:-2] == word_rows[2:])

    n_word_chars = buffer.total(is_non_space)
    n_words = count_per_row(word_rows)
    n_letters = count_chars(np.char.isalpha)
    n_digits = count_chars(np.char.isdigit)
    n_punctuation = count_chars(lambda chars: np.isin(chars, list(".,;:'\"()-。、")))
    n_exclamations = count_chars(lambda chars: np.isin(chars, list("!?！？")))
    return {
        "words": n_words,
        "mean_word_length": _safe_ratio(n_word_chars, n_words),
        "words_per_line": _safe_ratio(n_words, count_per_row(line_rows)),
        "letter_share": _safe_ratio(n_letters, n_word_chars),
        "capital_share": _safe_ratio(count_chars(np.char.isupper), n_letters),
        "digit_share": _safe_ratio(n_digits, n_word_chars),
        "punctuation_share": _safe_ratio(n_punctuation, n_word_chars),
        "exclamation_share": _safe_ratio(n_exclamations, n_word_chars),
        "symbol_share": _safe_ratio(
            n_word_chars - n_letters - n_digits - n_punctuation - n_exclamations,
            n_word_chars,
        ),
        "short_word_share": _safe_ratio(
            count_per_row(word_rows[word_ends - word_starts <= 3]), n_words
        ),
        "long_word_share": _safe_ratio(
            count_per_row(word_rows[word_ends - word_starts >= 15]), n_words
        ),
        "distinct_word_share": _safe_ratio(count_per_row(distinct_word_rows), n_words),
        "top_word_share": _safe_ratio(max_word_frequency, n_words),
        "echo_word_share": _safe_ratio(
            count_per_row(word_rows[~run_start_mask(word_rows, word_hashes)]), n_words
        ),
        "repeated_trigram_share": duplicate_ratio(
            word_rows[trigram_indices],
            hash_spans(word_starts[trigram_indices], word_ends[trigram_indices + 2]),
        ),
        "repeated_line_share": duplicate_ratio(
            line_rows, hash_spans(line_starts, line_ends)
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
