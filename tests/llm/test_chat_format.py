"""Tests for chat formatting and role repair. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest

from metamart.llm import queries
from metamart.llm.chat_format import ChatTemplate, format_conversations
from metamart.llm.role_repair import (
    START_STATE,
    EditCosts,
    find_min_cost_repairs,
    closing,
)
from tests.llm.samples import create_dataframe, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")
SHORT_TEMPLATE = ChatTemplate("[{role}]", ";", "+")


def brute_force_min_cost_repair(roles, costs):
    """Return the minimum cost of a valid role sequence, trying every edit with up to two insertions before each turn."""
    padding = ["", "u", "a", "ua", "au"]
    prefix_costs = {"": 0}
    for role in roles:
        change_cost, next_costs = costs.relabel if role else costs.assign, {}
        for prefix, cost in prefix_costs.items():
            candidates = [
                (
                    prefix + pad + letter,
                    cost
                    + len(pad) * costs.insert
                    + (0 if role and role[0] == letter else change_cost),
                )
                for pad in padding
                for letter in {"u", "a", (role or "u")[0]}
            ]
            if role and prefix.endswith(role[0]):
                candidates.append((prefix, cost + costs.merge))
            elif prefix.endswith(("u", "a")):
                candidates.append((prefix, cost + costs.merge + change_cost))
            for sequence, total_cost in candidates:
                if any(
                    VALID_ROLE_SEQUENCE.fullmatch(sequence + pad) for pad in padding
                ):
                    next_costs[sequence] = min(
                        total_cost, next_costs.get(sequence, total_cost)
                    )
        prefix_costs = next_costs
    completions = (
        (prefix + pad, cost + len(pad) * costs.insert)
        for prefix, cost in prefix_costs.items()
        for pad in padding
    )
    return min(
        cost
        for sequence, cost in completions
        if VALID_ROLE_SEQUENCE.fullmatch(sequence)
    )


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(merge=5, insert=1, relabel=4, assign=2),
        EditCosts(insert=9, relabel=1),
    ],
)
def test_min_repair_cost_matches_brute_force(costs):
    for length in range(1, 5):
        for roles in product(
            ["system", "user", "assistant", "tool", None], repeat=length
        ):
            repairs = find_min_cost_repairs(roles, START_STATE, costs)
            actual = min(
                repair.cost + closing(state, costs).cost
                for state, repair in repairs.items()
            )
            assert actual == brute_force_min_cost_repair(roles, costs), roles


def test_formats_edge_case_rows(spark):
    long_text = "é" * 300_000
    rows = [
        *[
            (1, 0, "system", "be brief"),
            (1, 1, " Human", "hi"),
            (1, 2, "user", "there"),
            (1, 3, "gpt", "😀 yes"),
        ],
        *[(2, 0, "assistant", long_text), (2, 0, "assistant", long_text)],
        *[(3, 0, "user", None), (3, None, None, "last")],
        *[(4, 7, "user", "b"), (4, 7, "user", "a")],
        (None, 0, "user", "lost"),
    ]
    actual = (
        format_conversations(
            with_conflicting_columns(create_dataframe(spark, rows, TURNS_SCHEMA)),
            SHORT_TEMPLATE,
        )
        .orderBy("conv_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "[system]be brief;[user]hi+there;[assistant]😀 yes;",
        f"[user];[assistant]{long_text};",
        "[user];[assistant]last;",
        "[user]a+b;[assistant];",
    ]
    edits = [
        (row.n_merges, row.n_relabels, row.n_insertions, row.repair_cost)
        for row in actual
    ]
    assert edits == [(1, 0, 0, 1), (0, 0, 1, 2), (0, 1, 0, 1), (1, 0, 1, 3)]
    assert [
        [row.text[start:end] for start, end in row.assistant_spans] for row in actual
    ] == [["😀 yes"], [long_text], ["last"], []]


def test_splitting_into_parts_preserves_valid_min_cost_repair(spark):
    rng = random.Random(0)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    rows = [
        (size, turn, rng.choice(roles), f"t{turn}")
        for size in [*range(1, 25), 400]
        for turn in range(size)
    ]
    turns_df = create_dataframe(spark, rows, TURNS_SCHEMA)
    unsplit_by_id = {
        row.conv_id: row
        for row in format_conversations(turns_df, SHORT_TEMPLATE).collect()
    }
    parts = (
        format_conversations(turns_df, SHORT_TEMPLATE, part_turns=4)
        .orderBy("part")
        .collect()
    )
    assert max(row.n_turns for row in parts) == 4
    for conv_id, row in unsplit_by_id.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert sum(part.repair_cost for part in conv_parts) == row.repair_cost
        assert re.fullmatch(
            r"(\[\w+\][\w+]*;)+", text
        ) and VALID_ROLE_SEQUENCE.fullmatch("".join(re.findall(r"\[(\w)", text)))
        assert re.findall(r"t\d+", text) == [f"t{turn}" for turn in range(row.n_turns)]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(create_dataframe(spark, [], TURNS_SCHEMA)).collect() == []
    )


def test_query_preserves_all_turns(spark, sample_tables):
    actual = queries.formatted_chats(spark, sample_tables).collect()
    assert (
        sum(row.n_turns for row in actual)
        == queries.read_table(spark, sample_tables, "conversations").count()
    )
    assert all(
        VALID_ROLE_SEQUENCE.fullmatch("".join(role[0] for role in row.roles.split(",")))
        for row in actual
    )
