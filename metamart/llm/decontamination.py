"""Benchmark decontamination: find documents containing a test item within a maximum edit distance, with full recall.

An item that allows k errors is split into k + 1 pieces, so any match contains at least one piece exactly. A single pass
over the text finds the exact hits of all pieces. Most hits are false positives, so each is first verified against its
group of g adjacent pieces with g - 1 errors, and only then against the whole item. By the same pigeonhole argument, a
true match passes for at least one group (Navarro and Baeza-Yates, 1999). Both steps use Myers' bit-parallel algorithm.

Texts and items are lowercased, and each run of non-alphanumeric characters is collapsed to one space. Null texts are
treated as empty and uncontaminated. Items that are null or shorter than ``MIN_ITEM_LENGTH`` are ignored because they
would match by chance. Items are deduplicated. Each document row gets its own result, including duplicates and null ids.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from metamart.functions.collections import array_or_empty
from metamart.llm.characters import (
    CodePointBuffer,
    expand_counts,
    counts_to_offsets,
    text_chunks,
)
from metamart.llm.edit_distance import min_edit_distance, min_edit_distances
from metamart.llm.frames import join_on_text_key, text_key, texts, valid_utf8_text
from metamart.storage.scratch import materialize

ERROR_RATE = 0.1
MIN_ITEM_LENGTH = 20
BLOCK_CHARACTERS = 1_000_000

_PIECES_PER_GROUP = 3
# A group fits in one machine word, and characters are hashed into this many buckets. Collisions only lower a distance.
_WORD_BITS = 64
_HIT_BATCH_SIZE = 8_192
_SCAN_BYTES = 1 << 20
_MATCHES_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return ``(doc_id, matches)`` for every document, listing ``(item_id, distance)`` for each item it contains.

    An item of n characters allows ``floor(error_rate * n)`` errors. The benchmark's ``(item_id, text)`` rows are sent
    to the tasks in blocks of about ``block_characters`` characters, and each block requires one scan of the corpus.
    """
    matches_df = _with_matches(
        documents.select("doc_id", "text"), benchmark, error_rate, block_characters
    )
    return matches_df.select(
        "document.doc_id", sort_array(array_distinct("matches")).alias("matches")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns."""
    return (
        _with_matches(documents, benchmark, error_rate, block_characters)
        .where("size(matches) = 0")
        .select("document.*")
    )


class ItemMatcher:
    """Approximate substring matcher for one block of ``(item_id, text)`` benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str]], error_rate: float):
        _, normalized, offsets = _normalise(
            pa.array([text for _, text in items], pa.string())
        )
        patterns = (
            normalized[start:end].rstrip(" ") for start, end in pairwise(offsets)
        )
        self._items = [
            (item_id, pattern, math.floor(len(pattern) * error_rate))
            for (item_id, _), pattern in zip(items, patterns)
            if len(pattern) >= MIN_ITEM_LENGTH
        ]
        groups = []
        bitmasks = []
        postings = defaultdict(list)
        for item_idx, (_, pattern, max_errors) in enumerate(self._items):
            piece_offsets = [
                len(pattern) * piece_idx // (max_errors + 1)
                for piece_idx in range(max_errors + 2)
            ]
            for group_pieces in np.array_split(
                np.arange(max_errors + 1),
                math.ceil((max_errors + 1) / _PIECES_PER_GROUP),
            ):
                start, end = (
                    piece_offsets[group_pieces[0]],
                    piece_offsets[group_pieces[-1] + 1],
                )
                for piece_idx in group_pieces:
                    postings[
                        pattern[piece_offsets[piece_idx] : piece_offsets[piece_idx + 1]]
                    ].append((len(groups), piece_offsets[piece_idx + 1] - 1 - start))
                # Truncating to one machine word is safe: if a group is within its error limit, so is its prefix.
                prefix = pattern[start:end][:_WORD_BITS]
                groups.append((item_idx, start, len(prefix), len(group_pieces) - 1))
                bitmasks.append(_pattern_bitmasks(prefix))

        self._item, self._start, self._length, self._errors = (
            np.array(groups, np.int64).reshape(-1, 4).T
        )
        self._places = np.array(bitmasks, np.uint64).ravel()
        self._use_counts = np.array(
            [len(posting_list) for posting_list in postings.values()], np.int64
        )
        self._first_use = counts_to_offsets(self._use_counts)
        self._use_group, self._use_end = (
            np.array(list(chain(*postings.values())), np.int64).reshape(-1, 2).T
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_id)
        self._pieces.make_automaton()

    def search(self, column: pa.Array) -> dict[int, list[tuple[int | None, int]]]:
        """Return ``(item_id, distance)`` matches keyed by text index. Texts without matches are omitted."""
        codes, normalized, offsets = _normalise(column)
        windows = defaultdict(list)
        for hit_end, group_idx, group_start in self._likely_hits(codes, normalized):
            item_idx = int(self._item[group_idx])
            text_idx = int(np.searchsorted(offsets, hit_end, side="right")) - 1
            _, pattern, max_errors = self._items[item_idx]
            start = group_start - int(self._start[group_idx])
            window = max(start - max_errors, offsets[text_idx]), min(
                start + len(pattern) + max_errors, offsets[text_idx + 1] - 1
            )
            windows[text_idx, item_idx].append(window)

        matches = defaultdict(list)
        for (text_idx, item_idx), spans in windows.items():
            item_id, pattern, max_errors = self._items[item_idx]
            distance = min(
                min_edit_distance(pattern, normalized[start:end])
                for start, end in _merge_spans(spans)
            )
            if distance <= max_errors:
                matches[text_idx].append((item_id, distance))
        return matches

    def _likely_hits(
        self, codes: np.ndarray, normalized: str
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(hit end, group index, group start assuming no errors)`` for each hit whose group also matches."""
        hits = chain.from_iterable(self._pieces.iter(normalized) if self._items else ())
        hit_ends, piece_ids = np.fromiter(hits, np.int64).reshape(-1, 2).T
        posting_counts = self._use_counts[piece_ids]
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(posting_counts) // _HIT_BATCH_SIZE, prepend=-1)
        )
        for batch_start, batch_end in pairwise([*batch_starts.tolist(), len(hit_ends)]):
            hit_idx, posting_offset = expand_counts(
                posting_counts[batch_start:batch_end]
            )
            hit_end = hit_ends[batch_start + hit_idx]
            posting_idx = (
                self._first_use[piece_ids[batch_start + hit_idx]] + posting_offset
            )
            group_idx = self._use_group[posting_idx]
            group_start = hit_end - self._use_end[posting_idx]
            length = self._length[group_idx]
            max_errors = self._errors[group_idx]
            window_offsets = np.arange((length + 2 * max_errors).max())[:, None]
            char_buckets = (
                codes.take(group_start - max_errors + window_offsets, mode="clip")
                % _WORD_BITS
            )
            is_match = (
                min_edit_distances(
                    self._places.take(group_idx * _WORD_BITS + char_buckets), length
                )
                <= max_errors
            )
            yield from zip(
                hit_end[is_match].tolist(),
                group_idx[is_match].tolist(),
                group_start[is_match].tolist(),
            )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, error_rate: float, block_characters: int
) -> DataFrame:
    """Return each row as a ``document`` struct alongside its ``matches``.

    The first block of items is matched inline, so a single-block benchmark needs no join or shuffle of the corpus.
    Matches from any remaining blocks are materialized and then joined back to the documents.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below one half")
    items_df = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text()
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text") + MIN_ITEM_LENGTH)).first()[0] or 1)
        / block_characters
    )

    def match_block(block: int) -> Column:
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        # Wrap the UDF in a generator to block predicate pushdown, so each text is searched only once.
        return explode(
            array(
                _make_search_udf(list(map(tuple, block_df.collect())), error_rate)(
                    "text"
                )
            )
        ).alias("matches")

    docs_df = texts(documents, struct("*").alias("document"))
    if num_blocks == 1:
        return docs_df.select("document", match_block(0))
    block_match_dfs = (
        docs_df.select("doc_id", text_key().alias("text_key"), match_block(block))
        for block in range(1, num_blocks)
    )
    hits_df = reduce(
        DataFrame.union,
        (
            materialize(df.withColumn("matches", explode("matches")))
            for df in block_match_dfs
        ),
    )
    extra_matches_df = materialize(
        hits_df.groupBy("doc_id", "text_key").agg(
            collect_set("matches").alias("further")
        )
    )
    joined_df = join_on_text_key(docs_df, text_key(), extra_matches_df, "left").select(
        "document", "further", match_block(0)
    )
    return joined_df.select(
        "document", concat("matches", array_or_empty("further")).alias("matches")
    )


def _make_search_udf(
    items: list[tuple[int | None, str]], error_rate: float
) -> Callable[[str], Column]:
    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ItemMatcher(items, error_rate)
        for chunk in text_chunks(
            (pa.record_batch({"text": column}) for column in columns), _SCAN_BYTES
        ):
            matches = matcher.search(chunk["text"])
            yield pa.array(
                [matches.get(i, []) for i in range(len(chunk))], _MATCHES_TYPE
            )

    return search


def _normalise(column: pa.Array) -> tuple[np.ndarray, str, list[int]]:
    """Concatenate all lowercased words, each followed by a space. Return ``(code points, string, text offsets)``."""
    buffer = CodePointBuffer(column, lower=True)
    codes, positions = buffer.squeeze(buffer.test(np.char.isalnum))
    return (
        codes,
        codes.tobytes().decode("utf-32-le"),
        np.searchsorted(positions, buffer.offsets).tolist(),
    )


def _pattern_bitmasks(pattern: str) -> list[int]:
    bitmasks = [0] * _WORD_BITS
    for i, char in enumerate(pattern):
        bitmasks[ord(char) % _WORD_BITS] |= 1 << i
    return bitmasks


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
