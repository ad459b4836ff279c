"""Minimum-cost repair of chat role sequences, using dynamic programming over a state machine of valid role transitions.

The state is the role of the previous message. A turn can be kept, relabelled, or merged into the previous message,
and empty messages can be inserted. All edits preserve the message text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START_STATE = "start"
FINAL_STATE = "assistant"

# An optional system prompt, then alternating user and assistant turns. The assistant may call tools and must be last.
NEXT_ROLES = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
STATES = tuple(NEXT_ROLES)

# Repairs never synthesize a system prompt or tool result, so each state has exactly one role to insert or relabel to.
_DIALOGUE_ROLE = {
    state: next(r for r in roles if r in ("user", "assistant"))
    for state, roles in NEXT_ROLES.items()
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. ``assign`` is the cost of relabelling a turn whose role is null or unknown."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3
    assign: int = 1


class Edit(NamedTuple):
    """``keep``, ``relabel`` or ``merge`` the next turn, or ``insert`` an empty message; ``role`` is the output role."""

    action: str
    role: str


class Repair(NamedTuple):
    cost: int
    edits: tuple[Edit, ...]


def find_min_cost_repairs(
    roles: Sequence[str | None], entry_state: str, costs: EditCosts
) -> dict[str, Repair]:
    """Return the minimum-cost repair for each end state reachable from ``entry_state``. Ties keep the first found."""
    min_costs, backpointers = {entry_state: 0}, []
    candidates = {
        (state, role): list(_candidate_repairs(state, role, costs))
        for state in STATES
        for role in set(roles)
    }
    for role in roles:
        next_costs, predecessors = {}, {}
        for state, total in min_costs.items():
            for cost, edits in candidates[state, role]:
                next_state = edits[-1].role
                if (
                    next_state not in next_costs
                    or total + cost < next_costs[next_state]
                ):
                    next_costs[next_state], predecessors[next_state] = total + cost, (
                        state,
                        edits,
                    )
        min_costs = next_costs
        backpointers.append(predecessors)

    def backtrack(state: str) -> tuple[Edit, ...]:
        reversed_edits: list[Edit] = []
        for predecessors in reversed(backpointers):
            state, edits = predecessors[state]
            reversed_edits.extend(reversed(edits))
        return tuple(reversed(reversed_edits))

    return {
        state: Repair(total, backtrack(state)) for state, total in min_costs.items()
    }


def closing(state: str, costs: EditCosts) -> Repair:
    """Return the insertions needed to take a conversation from ``state`` to the final state."""
    edits = []
    while state != FINAL_STATE:
        state = _DIALOGUE_ROLE[state]
        edits.append(Edit("insert", state))
    return Repair(len(edits) * costs.insert, tuple(edits))


def find_min_cost_path(
    cost_matrices: Sequence[Sequence[int | None]], costs: EditCosts
) -> list[str]:
    """Return the states before, between and after consecutive conversation chunks in the minimum-cost repair.

    Each chunk is represented by its ``compute_transition_costs`` matrix, so this is the dynamic programme of
    ``find_min_cost_repairs`` applied to chunks instead of turns.
    """
    min_costs, backpointers = {START_STATE: 0}, []
    for matrix in cost_matrices:
        candidates = {next_state: [] for next_state in STATES}
        for state, total in min_costs.items():
            for next_state, cost in zip(
                STATES, matrix[STATES.index(state) * len(STATES) :]
            ):
                if cost is not None:
                    candidates[next_state].append((total + cost, state))
        backpointers.append(
            {
                next_state: min(options)
                for next_state, options in candidates.items()
                if options
            }
        )
        min_costs = {
            next_state: total for next_state, (total, _) in backpointers[-1].items()
        }
    path = [
        min(min_costs, key=lambda state: min_costs[state] + closing(state, costs).cost)
    ]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]][1])
    return path[::-1]


def compute_transition_costs(
    roles: Sequence[str | None], costs: EditCosts
) -> list[int | None]:
    """Return the minimum repair cost for each (entry, end) state pair in row-major order, ``None`` if unreachable."""
    rows = (find_min_cost_repairs(roles, entry_state, costs) for entry_state in STATES)
    return [
        row[end_state].cost if end_state in row else None
        for row in rows
        for end_state in STATES
    ]


def _candidate_repairs(
    state: str, role: str | None, costs: EditCosts
) -> Iterator[Repair]:
    """Yield candidate repairs for one turn, role-preserving ones first. Two insertions suffice to reach any role."""
    paddings = [(state, ())]
    for _ in range(2):
        prev_state, insertions = paddings[-1]
        paddings.append(
            (
                _DIALOGUE_ROLE[prev_state],
                (*insertions, Edit("insert", _DIALOGUE_ROLE[prev_state])),
            )
        )
    if role == state != START_STATE:
        yield Repair(costs.merge, (Edit("merge", state),))
    for prev_state, insertions in paddings:
        if role in NEXT_ROLES[prev_state]:
            yield Repair(
                len(insertions) * costs.insert, (*insertions, Edit("keep", role))
            )

    relabel_cost = (
        costs.relabel if role in NEXT_ROLES and role != START_STATE else costs.assign
    )
    for prev_state, insertions in paddings:
        if role != _DIALOGUE_ROLE[prev_state]:
            yield Repair(
                len(insertions) * costs.insert + relabel_cost,
                (*insertions, Edit("relabel", _DIALOGUE_ROLE[prev_state])),
            )
    if role != state and state in ("user", "assistant"):
        yield Repair(costs.merge + relabel_cost, (Edit("merge", state),))
