"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are stored
with one bit per language in each slot, so ANDing three slots gives the bitmask of all languages that contain an n-gram.
A text is assigned the language with the most hits after correcting for each filter's expected false positives.

N-grams are extracted from lowercased alphabetic words, padded with one space on each side. Null texts and texts with no
letters get ``und`` with score 0. Ties (e.g. when no n-gram matches) go to the language with the most training text.
Each input row produces one output row, including duplicate rows and null ids. Other columns are ignored.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode, expr, shiftright

from metamart.llm.characters import CodePointBuffer, splitmix64, text_chunks
from metamart.llm.frames import texts, valid_utf8_text
from metamart.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
NGRAM_ORDERS = (3, 4, 5)

# Each probe takes its slot index from a separate bit field of the n-gram's 64-bit hash.
_NUM_PROBES = 3
_SLOT_BITS = 20
_NUM_SLOTS = 1 << _SLOT_BITS
_NGRAMS_PER_FLUSH = 6_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training text size.

    Language ``i`` is stored in bit ``i % 8`` of ``slices[i // 8]``.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def train_language_filters(
    labelled_df: DataFrame, min_share: float = 5e-6, max_ratio: float = 4.0
) -> LanguageFilters:
    """Build the Bloom filters from the n-gram counts of ``(text, lang)`` rows, ignoring rows with a null ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_share``,
    which bounds the fill ratio regardless of corpus size. It is excluded if another language uses it more than
    ``max_ratio`` times as often, which filters out foreign-language quotations.
    """
    training_df = labelled_df.select(
        col("lang").cast("string"), valid_utf8_text()
    ).filter("lang IS NOT NULL")
    partial_counts_df = training_df.mapInArrow(
        _count_ngrams, "lang string, gram long, occurrences long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("occurrences").alias("total"))
    ranked_langs = (
        totals_df.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(ranked_langs) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    indexed_langs = [(index, *row) for index, row in enumerate(ranked_langs)]
    languages_df = broadcast(
        labelled_df.sparkSession.createDataFrame(
            indexed_langs, "number int, lang string, total long"
        )
    )
    share = col("occurrences") / col("total")
    slots = array(
        *(
            shiftright("gram", probe * _SLOT_BITS).bitwiseAND(_NUM_SLOTS - 1)
            for probe in range(_NUM_PROBES)
        )
    )
    slot_masks = (
        counts_df.join(languages_df, "lang")
        .filter(share >= min_share)
        .withColumn("top_share", F.max(share).over(Window.partitionBy("gram")))
        .filter(share * max_ratio >= col("top_share"))
        .select("number", explode(slots).alias("slot"))
        .groupBy(expr("number DIV 8").alias("slice"), "slot")
        .agg(expr("bit_or(shiftleft(1, number % 8))").alias("mask"))
        .toArrow()
    )
    slices = np.zeros((-(-len(ranked_langs) // 8), _NUM_SLOTS), np.uint8)
    slices[slot_masks["slice"].to_numpy(), slot_masks["slot"].to_numpy()] = slot_masks[
        "mask"
    ].to_numpy()
    fill_ratios = np.array(
        [
            np.count_nonzero(slices[i // 8] & (1 << i % 8)) / _NUM_SLOTS
            for i in range(len(ranked_langs))
        ]
    )
    return LanguageFilters(
        tuple(row.lang for row in ranked_langs), slices, fill_ratios**_NUM_PROBES
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each document and return ``(doc_id, lang_pred, score)``.

    The score is the predicted language's share of all hits after false-positive correction. Filters trained on an
    empty dataset predict ``und`` for every document.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*filters.languages, UNDETERMINED])
        for chunk in text_chunks(batches):
            hits, ngram_counts = _count_filter_hits(chunk["text"], filters)
            fp_rates = filters.false_positive_rates
            corrected_hits = np.zeros((len(chunk), len(labels)))
            corrected_hits[:, :-1] = (
                (hits - ngram_counts[:, None] * fp_rates)
                / np.maximum(1 - fp_rates, 1e-9)
            ).clip(0)
            label_indices = np.where(
                ngram_counts > 0, corrected_hits.argmax(axis=1), len(labels) - 1
            )
            scores = corrected_hits.max(axis=1) / np.maximum(
                corrected_hits.sum(axis=1), 1
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": scores,
                }
            )

    return texts(documents).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _hash_ngrams(text_array: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row indices, hashes)`` for each n-gram order. Any text containing a letter has at least one trigram."""
    buffer = CodePointBuffer(text_array, lower=True)
    squeezed_codes, positions = buffer.squeeze(buffer.test(np.char.isalpha))
    row_indices = np.repeat(
        np.arange(buffer.count), np.diff(np.searchsorted(positions, buffer.offsets))
    )
    codes = np.concatenate([[ord(" ")], squeezed_codes]).astype(np.uint64)
    in_word = codes != ord(" ")
    rolling_hashes = codes
    is_valid = np.ones(len(codes), bool)
    for order in range(2, max(NGRAM_ORDERS) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * np.uint64(0x100000001B3) + codes[order - 1 :]
        )
        is_valid = (
            is_valid[:-1] & in_word[order - 2 : -1] if order > 2 else is_valid[:-1]
        )
        if order in NGRAM_ORDERS:
            starts = np.flatnonzero(is_valid)
            yield row_indices.take(starts), splitmix64(
                rolling_hashes.take(starts)
            ).view(np.int64)


def _count_filter_hits(
    text_array: pa.Array, filters: LanguageFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    mask_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    hits = np.zeros((len(text_array), 8 * len(filters.slices)), np.int64)
    ngram_counts = np.zeros(len(text_array), np.int64)
    for row_indices, hashes in _hash_ngrams(text_array):
        ngram_counts += np.bincount(row_indices, minlength=len(text_array))
        slots = [
            (hashes >> probe * _SLOT_BITS) & (_NUM_SLOTS - 1)
            for probe in range(_NUM_PROBES)
        ]
        for slice_index, bit_slice in enumerate(filters.slices):
            masks = np.bitwise_and.reduce(
                [bit_slice.take(probe_slots) for probe_slots in slots]
            )
            mask_counts = np.bincount(
                row_indices * 256 + masks, minlength=256 * len(text_array)
            ).reshape(-1, 256)
            hits[:, 8 * slice_index : 8 * slice_index + 8] += mask_counts @ mask_to_bits
    return hits[:, : len(filters.languages)], ngram_counts


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and n-gram, flushing periodically to bound memory use."""
    hashes_by_lang: dict[str, list[np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while hashes_by_lang:
            lang, hash_arrays = hashes_by_lang.popitem()
            ngrams, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "occurrences": counts,
                }
            )

    num_buffered = 0
    for chunk in text_chunks(batches):
        for lang in chunk["lang"].unique():
            for _, hashes in _hash_ngrams(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            ):
                hashes_by_lang.setdefault(lang.as_py(), []).append(hashes)
                num_buffered += len(hashes)
        if num_buffered >= _NGRAMS_PER_FLUSH:
            num_buffered = 0
            yield from flush()
    yield from flush()
