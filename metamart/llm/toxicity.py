"""Detect toxic passages as maximal scoring segments of per-word log-odds.

1. ``train_lexicon`` selects words and stems over-represented in toxic documents, by log-odds under a Dirichlet prior.
2. ``find_passages`` scans each text for all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).
3. ``calibrate`` fits the null distribution of segment scores on clean text as an exponential tail with a per-word
   rate, so the maximum score of a text is Gumbel distributed (Karlin and Altschul, 1990).
4. ``score_passages`` computes each passage's E-value and combines the significant ones into a probability.

A word is a lower-cased run of letters. Null text is treated as empty: it has no passages and scores as clean text.
Each input row produces one output row, including duplicate rows and rows with null ids. Other columns are ignored.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    exp,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from metamart.distributed.joins import lookup_join
from metamart.llm.characters import (
    CodePointBuffer,
    run_start_mask,
    span_hasher,
    count_values_per_group,
    text_chunks,
)
from metamart.llm.frames import binary_labels, broadcast_if_small, texts
from metamart.storage.scratch import materialize, materialize_result

# Lexicons up to this size are sent to every task; larger ones are joined. The limit does not affect the result.
MAX_TERMS = 100_000
MIN_LOG_ODDS = 2.0
MAX_E_VALUE = 0.1
STEM_LENGTHS = (7, 5, 4)

# Fallback log-odds for out-of-vocabulary words if no negative value is learned. Passages would never end otherwise.
_DEFAULT_BACKGROUND_LOG_ODDS = -0.05
_SCAN_CHUNK_BYTES = 1 << 20
_MAX_WORDS_PER_CHUNK = 1_000_000
_PASSAGES_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())])
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for words and stems (written as ``stem*``), with a ``background`` value for out-of-vocabulary words.

    A lexicon too large to send to every task is held as ``(term, log_odds)`` rows in ``stored`` instead of ``log_odds``.
    """

    log_odds: dict[str, float]
    background: float
    stored: DataFrame | None = None


@dataclass(frozen=True)
class Calibration:
    """Parameters of the null score distribution and the logistic model.

    Clean text has ``rate * exp(-decay * (s - MIN_LOG_ODDS))`` passages per word with a score of at least ``s``.
    A document's logit is ``intercept + slope * evidence``, where evidence is the sum of ``-ln(E-value)``.
    """

    rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0


class Segment(NamedTuple):
    """An index range that starts and ends on a positive score, with the cumulative sums before and after it."""

    first: int
    last: int
    low: float
    high: float
    nearest_lower: int


def classify_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on all ``(doc_id, label)`` rows and return the ``score_passages`` output for all documents."""
    labels = materialize(binary_labels(labels))
    doc_passages = materialize(
        find_passages(documents, train_lexicon(documents, labels))
    )
    return score_passages(doc_passages, calibrate(doc_passages, labels))


def train_lexicon(
    documents: DataFrame, labels: DataFrame, max_terms: int = MAX_TERMS
) -> Lexicon:
    """Learn all terms significantly associated with label 1, kept as a DataFrame if there are over ``max_terms``.

    Expects one non-null label per ``doc_id``. Each word counts once per document, and a cluster of near-duplicates
    counts as one document. Stems generalize to unseen words, so a stem's count excludes its most frequent toxic word.
    The lexicon is empty unless both classes are present.
    """
    word_counts = materialize_result(lambda: _compute_word_counts(documents, labels))
    total_toxic, total_clean, num_tests = word_counts.selectExpr(
        "sum(toxic)", "sum(clean)", "count_if(toxic + clean >= 3)"
    ).first()
    if not total_toxic or not total_clean:
        return Lexicon({}, _DEFAULT_BACKGROUND_LOG_ODDS)

    stem_counts = (
        word_counts.withColumn("length", explode(lit(list(STEM_LENGTHS))))
        .filter(length("term") >= col("length"))
        .groupBy(concat(left("term", "length"), lit("*")).alias("term"))
        .agg(
            (F.sum("toxic") - F.max("toxic")).alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )
    # The prior adds one pseudocount per term, split between the classes in proportion to their size.
    toxic = col("toxic")
    clean = col("clean")
    toxic_prior = total_toxic / (total_toxic + total_clean)
    log_odds = log((toxic + toxic_prior) / total_toxic) - log(
        (clean + 1 - toxic_prior) / total_clean
    )
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / ((toxic + clean) * class_prior))).otherwise(
            0
        )
        for count, class_prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    selected_terms = materialize(
        word_counts.unionByName(stem_counts)
        .withColumn("log_odds", log_odds)
        .filter(
            (col("log_odds") >= MIN_LOG_ODDS)
            & (log_likelihood_ratio >= math.log(max(num_tests, 20)))
        )
    )
    whole_word_sums = (
        zeroifnull(F.sum(when(~col("term").endswith("*"), count)))
        for count in (toxic, clean)
    )
    num_terms, selected_toxic, selected_clean = selected_terms.agg(
        F.count("*"), *whole_word_sums
    ).first()
    oov_toxic_rate = (total_toxic - selected_toxic + toxic_prior) / total_toxic
    oov_clean_rate = (total_clean - selected_clean + 1 - toxic_prior) / total_clean
    oov_log_odds = math.log(oov_toxic_rate / oov_clean_rate)
    terms = selected_terms.select("term", "log_odds")
    background = oov_log_odds if oov_log_odds < 0 else _DEFAULT_BACKGROUND_LOG_ODDS
    return (
        Lexicon(dict(terms.collect()), background)
        if num_terms <= max_terms
        else Lexicon({}, background, terms)
    )


def find_passages(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(doc_id, n_words, passages)`` with ``(start, end, log_odds)`` per maximal segment, in code points."""
    log_odds = lexicon.log_odds
    background = lexicon.background
    use_join = lexicon.stored is not None

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array(list(log_odds), pa.string())
        term_scores = np.array([*log_odds.values(), background])
        for chunk in text_chunks(batches, _SCAN_CHUNK_BYTES):
            if use_join:
                terms, joined_scores = chunk["terms"].flatten().flatten()
                term_scores = np.append(joined_scores.to_numpy(), background)
            row_indices, starts, ends, words = _tokenize_words(chunk["text"])
            scores = term_scores[_match_most_specific_terms(words.dictionary, terms)][
                words.indices.to_numpy()
            ]
            bounds = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
            passages = [
                [
                    (starts[lo + s.first], ends[lo + s.last], s.high - s.low)
                    for s in find_maximal_segments(scores[lo:hi])
                ]
                for lo, hi in pairwise(bounds.tolist())
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(bounds),
                "passages": pa.array(passages, _PASSAGES_TYPE),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
    input_df = (
        _join_matching_terms(texts(documents), lexicon.stored)
        if use_join
        else texts(documents)
    )
    return input_df.mapInArrow(scan_batches, schema)


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments, left to right. The ``nearest_lower`` links keep the running time linear."""
    segments: list[Segment] = []
    positive_indices = np.flatnonzero(scores > 0)
    for last, high in zip(
        positive_indices.tolist(), scores.cumsum()[positive_indices].tolist()
    ):
        first = last
        low = high - scores[last]
        lower_index = len(segments) - 1
        while True:
            while lower_index >= 0 and segments[lower_index].low >= low:
                lower_index = segments[lower_index].nearest_lower
            if lower_index < 0 or segments[lower_index].high >= high:
                break
            merged_segment = segments[lower_index]
            del segments[lower_index:]
            first = merged_segment.first
            low = merged_segment.low
            lower_index = merged_segment.nearest_lower
        segments.append(Segment(first, last, low, high, lower_index))
    return segments


def calibrate(doc_passages: DataFrame, labels: DataFrame) -> Calibration:
    """Fit the exponential tail on passages of all clean documents, then the logistic model on all labelled documents."""
    labelled = doc_passages.join(labels, "doc_id")
    excess = aggregate(
        "passages",
        lit(0.0),
        lambda acc, passage: acc + passage["log_odds"] - MIN_LOG_ODDS,
    )
    sums = (
        labelled.filter("label = 0")
        .agg(F.sum("n_words"), F.sum(size("passages")), F.sum(excess))
        .first()
    )
    num_words, num_passages, total_excess = (value or 0 for value in sums)
    # One pseudo-observation shrinks the decay towards 1, its theoretical value for true log-odds.
    tail_fit = Calibration(
        rate=(num_passages + 1) / (num_words + 1),
        decay=(num_passages + 1) / (total_excess + 1),
    )
    evidence = F.round(
        least(_sum_evidence(_filter_significant_passages(tail_fit)), lit(100.0)), 1
    )
    histogram = labelled.groupBy(evidence).agg(F.sum("label"), F.count("*")).collect()
    return Calibration(tail_fit.rate, tail_fit.decay, *_fit_logistic(sorted(histogram)))


def score_passages(doc_passages: DataFrame, calibration: Calibration) -> DataFrame:
    """Return ``(doc_id, score, passages)``: the probability of label 1 and the significant passages with E-values."""
    logit = calibration.intercept + calibration.slope * _sum_evidence(col("passages"))
    significant = doc_passages.select(
        "doc_id", _filter_significant_passages(calibration).alias("passages")
    )
    return significant.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), "passages"
    )


def _filter_significant_passages(calibration: Calibration) -> Column:
    def with_e_value(passage: Column) -> Column:
        rate_per_word = calibration.rate * exp(
            -calibration.decay * (passage["log_odds"] - MIN_LOG_ODDS)
        )
        return passage.withField(
            "e_value", greatest(col("n_words") * rate_per_word, lit(1e-300))
        )

    return F.filter(
        transform("passages", with_e_value),
        lambda passage: passage["e_value"] <= MAX_E_VALUE,
    )


def _sum_evidence(passages: Column) -> Column:
    return aggregate(
        passages, lit(0.0), lambda acc, passage: acc - log(passage["e_value"])
    )


def _fit_logistic(histogram: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit intercept and slope to ``(evidence, positives, total)`` rows by damped Newton steps with a weak L2 penalty."""
    evidence, positives, totals = np.array(histogram, float).reshape(-1, 3).T
    design = np.stack([np.ones_like(evidence), evidence])
    ridge = np.diag([0.01, 1.0])
    weights = np.zeros(2)
    for _ in range(200):
        fitted = 1 / (1 + np.exp(-(weights @ design).clip(-50, 50)))
        gradient = design @ (positives - totals * fitted) - ridge @ weights
        step = np.linalg.solve(
            (design * totals * fitted * (1 - fitted)) @ design.T + ridge, gradient
        )
        weights += step / max(2.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _join_matching_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Attach the ``terms`` that match each text's words. Texts with equal hashes share terms, which changes no score."""
    hashed = documents.withColumn("text_hash", xxhash64("text"))
    matched_terms = (
        hashed.mapInArrow(_extract_word_forms, "text_hash long, term string")
        .join(terms, "term")
        .distinct()
    )
    terms_by_hash = matched_terms.groupBy("text_hash").agg(
        collect_list(struct("term", "log_odds")).alias("terms")
    )
    return lookup_join(hashed, terms_by_hash, "text_hash", "left")


def _extract_word_forms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _SCAN_CHUNK_BYTES):
        row_indices, _, _, words = _tokenize_words(chunk["text"])
        row_indices, word_ids, _ = count_values_per_group(
            row_indices, words.indices.to_numpy()
        )
        hashes = chunk["text_hash"].take(row_indices)
        for form in _expand_word_forms(words.dictionary):
            yield pa.record_batch({"text_hash": hashes, "term": form.take(word_ids)})


def _compute_word_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(term, toxic, clean)``: the weighted document frequency of each word in each class."""
    labelled = materialize(texts(documents).join(broadcast_if_small(labels), "doc_id"))
    weighted = labelled.join(
        broadcast_if_small(materialize(_compute_cluster_weights(labelled))), "doc_id"
    )
    partial_counts = weighted.mapInArrow(
        _count_words_in_batches, "term string, toxic double, clean double"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _compute_cluster_weights(labelled: DataFrame) -> DataFrame:
    """Return ``(doc_id, toxic, clean)`` with each document's inverse cluster size in the column for its label."""
    members = materialize(
        labelled.mapInArrow(
            _assign_minhash_clusters, "doc_id long, label int, family long"
        )
    )
    weight = 1 / col("count")
    return (
        lookup_join(
            members, members.groupBy("family", "label").count(), ["family", "label"]
        )
        .groupBy("doc_id")
        .agg(
            F.min(weight * col("label")).alias("toxic"),
            F.min(weight * (1 - col("label"))).alias("clean"),
        )
    )


def _assign_minhash_clusters(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set the cluster id (``family``) to the MinHash of three-word shingles, which near-duplicates usually share."""
    for chunk in text_chunks(batches):
        characters = CodePointBuffer(chunk["text"])
        row_indices, starts, ends = characters.runs(characters.test(np.char.isalpha))
        text_ends = np.searchsorted(row_indices, np.arange(len(chunk)), side="right")[
            row_indices
        ]
        last_words = np.arange(len(row_indices)) + 2
        first_words = np.flatnonzero(
            (last_words < text_ends) | run_start_mask(row_indices)
        )
        hashes = span_hasher(characters.codes)(
            starts[first_words],
            ends[np.minimum(last_words, text_ends - 1)[first_words]],
        )
        cluster_ids = np.full(len(chunk), np.iinfo(np.int64).max)
        np.minimum.at(cluster_ids, row_indices[first_words], hashes.view(np.int64))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"].cast(pa.int32()),
                "family": cluster_ids,
            }
        )


def _count_words_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of document weights by word, buffering a bounded number of words between flushes."""
    pending: list[pa.RecordBatch] = []

    def flush() -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(pending).group_by("term", use_threads=False)
        summed = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
        pending.clear()
        return (
            summed.select(["term", "toxic_sum", "clean_sum"])
            .rename_columns(["term", "toxic", "clean"])
            .to_batches()
        )

    for chunk in text_chunks(batches, _SCAN_CHUNK_BYTES):
        row_indices, _, _, words = _tokenize_words(chunk["text"])
        row_indices, word_ids, _ = count_values_per_group(
            row_indices, words.indices.to_numpy()
        )
        sums = {
            name: np.bincount(word_ids, chunk[name].to_numpy()[row_indices]).astype(
                float
            )
            for name in ("toxic", "clean")
        }
        pending.append(pa.record_batch({"term": words.dictionary, **sums}))
        if sum(map(len, pending)) >= _MAX_WORDS_PER_CHUNK:
            yield from flush()
    if pending:
        yield from flush()


def _tokenize_words(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return each word's row index, start and end offsets within its text, and dictionary-encoded value."""
    characters = CodePointBuffer(column, lower=True)
    letter_mask = characters.test(np.char.isalpha)
    row_indices, starts, ends = characters.runs(letter_mask)
    joined_words = characters.squeeze(letter_mask)[0].tobytes().decode("utf-32-le")
    words = pc.split_pattern(pa.array([joined_words]), " ").flatten()[
        : len(row_indices)
    ]
    row_offsets = characters.offsets[row_indices]
    return (
        row_indices,
        starts - row_offsets,
        ends - row_offsets,
        words.dictionary_encode(),
    )


def _match_most_specific_terms(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return each word's index in ``terms``, falling back to its longest matching stem and then to ``len(terms)``."""
    return (
        pc.coalesce(*(pc.index_in(form, terms) for form in _expand_word_forms(words)))
        .fill_null(len(terms))
        .to_numpy()
    )


def _expand_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words followed by their stems, from longest to shortest."""
    return [
        words,
        *(
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
            for n in STEM_LENGTHS
        ),
    ]
