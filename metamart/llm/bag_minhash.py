"""BagMinHash signatures of word shingles (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018).

A shingle of weight w covers weight levels 1 to w. Each level has a unit-rate Poisson process whose points are assigned
to random signature components. Each component keeps its earliest point, so the probability that two bags match in a
component is exactly their weighted Jaccard similarity. Two optimizations make this fast:

* Levels form a binary hierarchy. Each subtree (0, 1], (1, 2], (2, 4], ... is simulated by one process with the summed
  rate, and random bits assign each of its points to a level. A weight therefore needs about log2(w) processes.
* Points are generated in time order, so a process stops early once it passes the largest component time of its bag.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metamart.llm.characters import (
    CodePointBuffer,
    expand_counts,
    run_start_mask,
    splitmix64,
    span_hasher,
    count_values_per_group,
)

_STRIDE = np.uint64(0x9E3779B97F4A7C15)


class Bags(NamedTuple):
    """Distinct elements of several multisets as parallel arrays: bag index (ascending), hash and positive weight."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Build a multiset of lowercased word shingles per text. A short text gives one shingle, or none if it is blank."""
    buffer = CodePointBuffer(texts, lower=True)
    text_ids, starts, ends = buffer.runs(~buffer.test(np.char.isspace))
    hash_shingles = span_hasher(span_hasher(buffer.codes)(starts, ends))
    text_ends = np.searchsorted(text_ids, np.arange(buffer.count), side="right")[
        text_ids
    ]
    window_ends = np.arange(len(text_ids)) + shingle_words
    window_starts = np.flatnonzero(
        (window_ends <= text_ends) | run_start_mask(text_ids)
    )
    return Bags(
        *count_values_per_group(
            text_ids[window_starts],
            hash_shingles(
                window_starts, np.minimum(window_ends, text_ends)[window_starts]
            ),
        )
    )


def occurrences(bags: Bags) -> np.ndarray:
    """Return one hash per unit of weight, in bag order. These sets have the same Jaccard similarity as the bags."""
    element_idx, occurrence_idx = expand_counts(bags.weights)
    return splitmix64(
        bags.elements[element_idx] + occurrence_idx.astype(np.uint64) * _STRIDE
    ).view(np.int64)


def minhash_signatures(bags: Bags, num_bags: int, num_components: int) -> np.ndarray:
    """Return the earliest point's hash per bag and component. All processes advance together in growing batches."""
    element_idx, depth = expand_counts(1 + np.frexp(bags.weights - 1)[1])
    level_offsets = (1 << depth) >> 1
    bag_ids, rates = bags.owners[element_idx], np.maximum(level_offsets, 1)
    covered_levels = np.minimum(bags.weights[element_idx] - level_offsets, rates)
    seeds, last_times = splitmix64(
        bags.elements[element_idx] + depth.astype(np.uint64)
    ), np.zeros(len(element_idx))

    min_times = np.full(num_bags * num_components, np.inf)
    signatures = np.zeros(num_bags * num_components, np.uint64)
    num_drawn = 0
    for iteration in count():
        if not len(seeds):
            return signatures.reshape(num_bags, num_components)
        batch_size = 1 << min(iteration // 2, 8)
        points = splitmix64(
            np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * _STRIDE
            + seeds
        )
        num_drawn += batch_size
        interarrival_times = -np.log(
            ((points >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52
        )
        times = last_times + interarrival_times.cumsum(axis=0) / rates
        random_bits = (splitmix64(points) >> np.uint64(1)).view(np.int64)
        slots = bag_ids * num_components + ((random_bits >> 32) * num_components >> 31)

        candidates = np.flatnonzero(
            ((random_bits & (rates - 1)) < covered_levels)
            & (times < min_times.take(slots))
        )
        candidate_slots = slots.take(candidates)
        candidate_times = times.take(candidates)
        np.minimum.at(min_times, candidate_slots, candidate_times)
        is_min = min_times.take(candidate_slots) == candidate_times
        signatures[candidate_slots[is_min]] = points.take(candidates[is_min])

        active = np.flatnonzero(
            times[-1]
            < min_times.reshape(num_bags, num_components).max(axis=1).take(bag_ids)
        )
        bag_ids, rates, covered_levels, seeds, last_times = (
            values.take(active)
            for values in (bag_ids, rates, covered_levels, seeds, times[-1])
        )


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of adjacent components. A point has one component, so bands never share a key."""
    return splitmix64(
        signatures.reshape(len(signatures), num_bands, -1).sum(axis=2)
    ).view(np.int64)
