"""NumPy helpers for processing whole texts in size-bounded chunks inside Arrow tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

# Fixed per-row overhead, which bounds the row count of a chunk of very short texts.
_ROW_BYTES = 128
_HASH_BASE = 0x9E3779B97F4A7C15


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_bytes`` of ``text``, which must be non-null. Texts are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        chunk_starts = np.flatnonzero(
            run_start_mask(np.cumsum(row_sizes) // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective pseudorandom mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes to ``(group index, index within group)`` for every element."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array in which row ``i`` holds the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def count_values_per_group(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(group id, value, count)`` for each group's distinct values. ``group_ids`` must be ascending."""
    sorted_values = values.copy()
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(group_ids)).tolist(), len(group_ids)]
    ):
        sorted_values[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(group_ids, sorted_values))
    return (
        group_ids[run_starts],
        sorted_values[run_starts],
        np.diff(run_starts, append=len(sorted_values)),
    )


def span_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function mapping start and end arrays to a 64-bit polynomial hash of each ``values[start:end]``."""
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers, out=prefix_sums[1:])
    return lambda starts, ends: splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


class CodePointBuffer:
    """The code points of several non-null texts in one array, with a newline after each text."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        # Arrow lowercases code points one-to-one, so positions still match the original text.
        strings = (pc.utf8_lower(texts) if lower else texts).to_pylist()
        self.count = len(strings)
        self.lengths = np.fromiter(map(len, strings), np.int64, self.count)
        self.offsets = counts_to_offsets(self.lengths + 1)
        self.codes = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )

    def test(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Evaluate a predicate such as ``np.char.isalpha`` at every position, using a code point lookup table."""
        alphabet = np.arange(int(self.codes.max(initial=0)) + 1, dtype=np.uint32).view(
            "U1"
        )
        return predicate(alphabet).take(self.codes)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text index, start, end)`` for each maximal true run. The mask must be false on newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return (
            np.repeat(
                np.arange(self.count), np.diff(np.searchsorted(starts, self.offsets))
            ),
            starts,
            ends,
        )

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Count the true positions of the mask in each text, including its trailing newline."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def squeeze(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of the mask's true runs, each run followed by a space, and their source positions."""
        keep_mask = mask.copy()
        keep_mask[1:] |= mask[:-1]
        positions = np.flatnonzero(keep_mask)
        return (
            np.where(mask, self.codes, np.uint32(ord(" "))).take(positions),
            positions,
        )
