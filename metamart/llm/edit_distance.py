"""Bit-parallel minimum edit distance between a pattern and any substring of a text (Myers, 1999)."""

from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum distance for a non-empty pattern of any length, using Python integers as bit vectors."""
    bitmasks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        bitmasks[char] = bitmasks.get(char, 0) | 1 << i
    all_ones = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp = all_ones
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for char in text:
        vp, vn, hp, hn = _next_column(bitmasks.get(char, 0), vp, vn, all_ones)
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def min_edit_distances(match_masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the minimum distances for a batch of patterns of up to 64 characters, each against its own text.

    ``match_masks[j, i]`` has a bit set for every position where pattern ``i`` equals character ``j`` of its text.
    """
    all_ones = ~np.uint64(0)
    last_bit_mask = np.uint64(1) << (lengths - 1).astype(np.uint64)
    vp = np.full(len(lengths), all_ones)
    vn = np.zeros(len(lengths), np.uint64)
    distances = lengths.copy()
    min_distances = lengths.copy()
    for match_mask in match_masks:
        vp, vn, hp, hn = _next_column(match_mask, vp, vn, all_ones)
        distances += (hp & last_bit_mask) != 0
        distances -= (hn & last_bit_mask) != 0
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances


def _next_column(
    match_mask: Bits, vp: Bits, vn: Bits, all_ones: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance the distance matrix by one text character.

    Return ``(vp, vn, hp, hn)``: the bit vectors of positive and negative vertical and horizontal deltas.
    """
    diagonal_zero = ((((match_mask & vp) + vp) & all_ones) ^ vp) | match_mask | vn
    hp = vn | (all_ones ^ (diagonal_zero | vp))
    hn = vp & diagonal_zero
    hp_shifted = (hp + hp) & all_ones
    hn_shifted = (hn + hn) & all_ones
    return (
        hn_shifted | (all_ones ^ (diagonal_zero | hp_shifted)),
        hp_shifted & diagonal_zero,
        hp,
        hn,
    )
