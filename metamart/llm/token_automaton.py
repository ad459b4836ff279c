"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA" (2024). Construction starts from a
single state that accepts all bytes, then applies each merge ``left + right -> merged`` in priority order:

* every state with a ``left`` arc gains a ``merged`` arc, with the same target as the ``right`` arcs;
* ``left`` arcs are redirected to a copy of their target that has no ``right`` arc.

All arcs for a token share one target state. Transition table columns are ordered so that each merge disables one
contiguous range: ``right`` and all tokens later merged from it. Each row is thus a short list of interval bounds.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

_START_STATE = 0
_NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA lookup tables. A state has an arc for a token if an even number of its bounds are <= the token's column."""

    bounds: list[array]
    column: list[int]
    target: list[int]
    length: list[int]
    # Trie of arc labels, mapping ``node + byte`` to the child node. ``longest`` holds each node's longest prefix token.
    trie: dict[int, int]
    longest: list[int]
    shorter: list[int]

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path that matches ``word``.

        Arcs are tried longest label first, with backtracking. At most one path reaches each position, so no position
        is entered twice and the running time is linear in the word length.
        """
        bounds = self.bounds
        column = self.column
        target = self.target
        length = self.length
        get_child = self.trie.get
        longest = self.longest
        shorter = self.shorter
        path: list[int] = []
        position = 0
        end = len(word)
        row = bounds[_START_STATE]
        while position < end:
            node, lookahead = 0, position
            while lookahead < end and (child := get_child(node + word[lookahead])):
                node, lookahead = child, lookahead + 1
            token = longest[node >> 8]
            while token == _NO_TOKEN or bisect_right(row, column[token]) & 1:
                if token == _NO_TOKEN:
                    token = path.pop()
                    position -= length[token]
                    row = bounds[target[path[-1]] if path else _START_STATE]
                token = shorter[token]
            path.append(token)
            position += length[token]
            row = bounds[target[token]]
        return path

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of the bytes it decodes to."""
        state = _START_STATE
        for token in tokens:
            if (
                not self.length[token]
                or bisect_right(self.bounds[state], self.column[token]) & 1
            ):
                return False
            state = self.target[token]
        return True


def compile_merges(
    labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> TokenAutomaton:
    """Build the DFA from ``(left, right, merged)`` token ids in priority order. ``labels`` maps each id to its bytes.

    All 256 bytes must be tokens, and every other token must be produced by exactly one merge before it is used.
    """
    byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
    _validate_merges(byte_tokens, merges)
    width = [1] * len(labels)
    for left, _, merged in reversed(merges):
        width[left] += width[merged]

    # Columns in ``[column[t], range_end[t])`` are reserved for ``t`` and the tokens still to be merged from it.
    column = [0] * len(labels)
    range_end = [0] * len(labels)
    next_column = 0
    for token in byte_tokens:
        column[token] = next_column
        range_end[token] = next_column = next_column + width[token]

    start_row = array("H" if len(labels) < 1 << 16 else "I")
    target_rows = dict.fromkeys(byte_tokens, start_row)
    for left, right, merged in merges:
        disabled_range = column[right], range_end[right]
        range_end[merged] = range_end[left]
        column[merged] = range_end[left] = range_end[left] - width[merged]
        if (
            left in target_rows
            and right in target_rows
            and not bisect_right(target_rows[left], column[right]) & 1
        ):
            target_rows[merged] = target_rows[right]
            target_rows[left] = _remove_arcs(target_rows[left], *disabled_range)

    bounds = [start_row]
    state_ids = {b"": _START_STATE}
    target = [_START_STATE] * len(labels)
    length = [0] * len(labels)
    for token, row in target_rows.items():
        target[token], length[token] = state_ids.setdefault(
            row.tobytes(), len(state_ids)
        ), len(labels[token])
        if target[token] == len(bounds):
            bounds.append(row)
    return TokenAutomaton(
        bounds, column, target, length, *_build_label_trie(labels, list(target_rows))
    )


def _validate_merges(
    byte_tokens: list[int], merges: Sequence[tuple[int, int, int]]
) -> None:
    if len(byte_tokens) != 256:
        raise ValueError("the vocabulary must have one token for each of the 256 bytes")
    defined_tokens = set(byte_tokens)
    for rank, (left, right, merged) in enumerate(merges):
        if (
            left not in defined_tokens
            or right not in defined_tokens
            or merged in defined_tokens
        ):
            raise ValueError(
                f"merge {rank} uses a token before it is made, or makes one a second time"
            )
        defined_tokens.add(merged)


def _remove_arcs(row: array, low: int, high: int) -> array:
    """Return a copy of ``row`` without the arcs in columns ``[low, high)``."""
    first = bisect_left(row, low)
    last = bisect_right(row, high)
    new_bounds = [
        bound for bound, index in ((low, first), (high, last)) if index % 2 == 0
    ]
    return row[:first] + array(row.typecode, new_bounds) + row[last:]


def _build_label_trie(
    labels: Sequence[bytes], tokens: list[int]
) -> tuple[dict[int, int], list[int], list[int]]:
    """Return the trie, the longest prefix token of each node, and the longest proper prefix token of each token.

    Node ids are multiples of 256.
    """
    trie: dict[int, int] = {}
    longest = [_NO_TOKEN]
    shorter = [_NO_TOKEN] * len(labels)
    for token in sorted(tokens, key=lambda token: len(labels[token])):
        node = 0
        for byte in labels[token]:
            if node + byte not in trie:
                trie[node + byte] = len(longest) << 8
                longest.append(longest[node >> 8])
            node = trie[node + byte]
        shorter[token], longest[node >> 8] = longest[node >> 8], token
    return trie, longest, shorter
