"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

T = TypeVar("T")


def merge_sorted(runs: Iterable[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs into one sorted sequence, buffering one item per run. Ties go to the earlier run.

    Each internal node stores the run that lost the comparison at that node. When the winning run advances, only the
    nodes on its path to the root are updated, at one comparison per level. Items must not be ``None``.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def precedes(run: int, other: int) -> bool:
        if heads[run] is None or heads[other] is None:
            return heads[other] is None
        return heads[run] <= heads[other] if run < other else heads[run] < heads[other]

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
