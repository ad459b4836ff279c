"""Format conversations as training text by repairing roles at minimum cost and applying a chat template.

No task has to hold an arbitrarily long conversation. Conversations with more than ``part_turns`` turns are processed
and returned in parts, whose texts concatenate to the full conversation. The repair is still globally optimal: each part
computes its transition cost between every pair of states, and a pass over these small matrices selects the states at
the part boundaries.

Turns are ordered by ``turn``, role and text, nulls last, and duplicate rows are removed. Null text is treated as empty,
null or unknown roles are inferred, and rows with a null ``conv_id`` are dropped. Other columns are ignored.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_schema

from metamart.distributed.ordering import with_group_row_number
from metamart.llm.frames import broadcast_if_small, valid_utf8_text
from metamart.llm.role_repair import (
    START_STATE,
    EditCosts,
    Edit,
    Repair,
    find_min_cost_repairs,
    find_min_cost_path,
    closing,
    compute_transition_costs,
)
from metamart.storage.scratch import materialize

TURNS_PER_PART = 1_000

# Common aliases mapped to canonical role names.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "developer": "system",
    "function": "tool",
}

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int32(),
        "n_merges": pa.int32(),
        "n_relabels": pa.int32(),
        "n_insertions": pa.int32(),
        "repair_cost": pa.int64(),
        "roles": pa.list_(pa.string()),
        "text": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct([("start", pa.int64()), ("end", pa.int64())])
        ),
    }
)
_PARTS_PER_BATCH = 128
_TURN_ORDER = ("no_turn", "turn", "no_role", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix, message suffix and separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: EditCosts = EditCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into one row per conversation and ``part``.

    Each row has the edit counts and cost, the ``roles`` of the messages that start in the part, the rendered ``text``,
    and the ``assistant_spans`` for loss masking, as code point offsets into that text. Inserted messages have no span.
    """

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_repair = lru_cache(maxsize=4096)(lambda *args: _repair(*args, costs))
        for batch in batches:
            for offset in range(0, len(batch), _PARTS_PER_BATCH):
                rows = []
                for part in batch.slice(offset, _PARTS_PER_BATCH).to_pylist():
                    cost, edits = cached_repair(
                        tuple(part["roles"]), part["entry"], part["exit"]
                    )
                    rendered = _render(
                        part["texts"],
                        edits,
                        template,
                        part["part"] > 0,
                        part["exit"] is None,
                    )
                    rows.append(
                        {
                            "conv_id": part["conv_id"],
                            "part": part["part"],
                            "repair_cost": cost,
                            **rendered,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, _FORMATTED_SCHEMA)

    normalized_role = lower(trim("role")).alias("role")
    turns_df = turns.select(
        col("conv_id").cast("long"), "turn", normalized_role, valid_utf8_text()
    )
    turns_df = turns_df.where("conv_id IS NOT NULL").replace(
        ROLE_ALIASES, subset="role"
    )
    turns_df = turns_df.withColumns(
        {"no_turn": isnull("turn"), "no_role": isnull("role")}
    )
    return _split_conversations(turns_df, costs, part_turns).mapInArrow(
        render_batches, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def _split_conversations(
    turns_df: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    """Group turns into ``(conv_id, part, roles, texts, entry, exit)`` rows of up to ``part_turns`` consecutive turns.

    A count over ``conv_id`` alone identifies the conversations that fit in one part. Their texts are shuffled once and
    never materialized.
    """

    def sorted_roles_and_texts(turns: Column) -> tuple[Column, Column]:
        return sort_array(turns)["role"].alias("roles"), sort_array(turns)[
            "text"
        ].alias("texts")

    def to_single_part(short_df: DataFrame) -> DataFrame:
        state_cols = lit(START_STATE).alias("entry"), lit(None).cast("string").alias(
            "exit"
        )
        part_col = lit(0).cast("long").alias("part")
        return short_df.groupBy("conv_id").agg(
            part_col,
            *sorted_roles_and_texts(collect_set(struct(*_TURN_ORDER))),
            *state_cols,
        )

    long_ids_df = materialize(
        turns_df.groupBy("conv_id").count().where(col("count") > part_turns)
    )
    if long_ids_df.isEmpty():
        return to_single_part(turns_df)
    long_ids_df = broadcast_if_small(long_ids_df)
    long_turns_df = materialize(
        turns_df.join(long_ids_df, "conv_id", "left_semi").distinct()
    )
    parts_df = materialize(
        with_group_row_number(long_turns_df, "conv_id", _TURN_ORDER, "place")
        .groupBy("conv_id", expr(f"(place - 1) DIV {part_turns:d}").alias("part"))
        .agg(*sorted_roles_and_texts(collect_list(struct("place", "role", "text"))))
    )
    boundaries_df = broadcast_if_small(materialize(_boundary_states(parts_df, costs)))
    return to_single_part(
        turns_df.join(long_ids_df, "conv_id", "left_anti")
    ).unionByName(parts_df.join(boundaries_df, ["conv_id", "part"]))


def _boundary_states(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return ``(conv_id, part, entry, exit)`` states for each part of a long conversation. The last exit is null."""

    def add_transition_costs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transition_costs = [
                compute_transition_costs(roles.as_py(), costs)
                for roles in batch["roles"]
            ]
            yield batch.drop_columns("roles").append_column(
                "crossing", pa.array(transition_costs, pa.list_(pa.int64()))
            )

    def select_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, transition_costs in zip(batch["conv_id"], batch["crossings"]):
                entries, exits = zip(
                    *pairwise(
                        [
                            *find_min_cost_path(transition_costs.as_py(), costs)[:-1],
                            None,
                        ]
                    )
                )
                keys = {
                    "conv_id": pa.repeat(conv_id, len(entries)),
                    "part": pa.array(range(len(entries)), pa.int64()),
                }
                yield pa.record_batch(
                    {**keys, "entry": entries, "exit": pa.array(exits, pa.string())}
                )

    return (
        parts_df.select("conv_id", "part", "roles")
        .mapInArrow(
            add_transition_costs, "conv_id long, part long, crossing array<long>"
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(struct("part", "crossing")))["crossing"].alias(
                "crossings"
            )
        )
        .mapInArrow(select_states, "conv_id long, part long, entry string, exit string")
    )


def _repair(
    roles: Sequence[str | None],
    entry_state: str,
    exit_state: str | None,
    costs: EditCosts,
) -> Repair:
    """Return the minimum-cost repair ending in ``exit_state``, or in any valid final state if it is None."""
    repairs = find_min_cost_repairs(roles, entry_state, costs)
    if exit_state:
        return repairs[exit_state]
    candidates = ((repair, closing(state, costs)) for state, repair in repairs.items())
    return min(
        (Repair(a.cost + b.cost, a.edits + b.edits) for a, b in candidates),
        key=lambda repair: repair.cost,
    )


def _render(
    texts: Sequence[str],
    edits: Sequence[Edit],
    template: ChatTemplate,
    is_continuation: bool,
    is_last_part: bool,
) -> dict:
    """Render one part. Except in the last part, the final message stays open so the next part can merge into it."""
    pieces = []
    roles = []
    spans = []
    length = 0
    text_iter = iter(texts)
    for action, role in edits:
        content = "" if action == "insert" else next(text_iter)
        if action == "merge":
            prefix = template.joiner
        else:
            prefix = (
                template.closing if pieces or is_continuation else ""
            ) + template.opening.format(role=role)
            roles.append(role)
        pieces += [prefix, content]
        length += len(prefix) + len(content)
        if role == "assistant" and content:
            spans.append((length - len(content), length))
    action_counts = Counter(action for action, _ in edits)
    return {
        "n_turns": len(texts),
        "n_merges": action_counts["merge"],
        "n_relabels": action_counts["relabel"],
        "n_insertions": action_counts["insert"],
        "roles": roles,
        "text": "".join(pieces) + (template.closing if is_last_part else ""),
        "assistant_spans": spans,
    }
