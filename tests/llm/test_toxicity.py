import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from metamart.llm import queries
from metamart.llm.toxicity import (
    classify_toxicity,
    find_passages,
    find_maximal_segments,
    train_lexicon,
)
from tests.llm.samples import (
    documents,
    create_dataframe,
    holdout_confusion_matrix,
    edge_case_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id long, label int"
# Nonsense words used as placeholders for real insults.
INSULTS = [
    "grobnik",
    "snarfle",
    *(f"vurz{suffix}" for suffix in ("a", "el", "ing", "ok", "ish", "um")),
]


def find_segments_recursively(scores, offset=0):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, start, end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    best = offset + start, offset + end - 1, total
    return [
        *find_segments_recursively(scores[:start], offset),
        best,
        *find_segments_recursively(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    actual = find_maximal_segments(np.array(scores, float))
    assert [
        (s.first, s.last, s.high - s.low) for s in actual
    ] == find_segments_recursively(scores)


@pytest.fixture(scope="module")
def training():
    """Return (rows, labels): every fifth text is toxic, plus toxic near-duplicates that share a unique benign word."""
    rng = random.Random(0)
    vocabulary = random_text(rng, 300).split()
    rows = [
        (
            n,
            " ".join(
                rng.choices(vocabulary, k=60) + rng.choices(INSULTS, k=3 * (n % 5 == 0))
            ),
        )
        for n in range(300)
    ]
    rows += [
        (300 + 5 * n, f"daffodil {rows[0][1]} {random_text(rng, 1)}") for n in range(30)
    ]
    return rows, [(n, int(n % 5 == 0)) for n, _ in rows]


def test_lexicon_includes_insults_and_excludes_terms_unique_to_near_duplicates(
    spark, training
):
    lexicon = train_lexicon(
        documents(spark, training[0]),
        create_dataframe(spark, training[1], LABELS_SCHEMA),
    )
    assert set(lexicon.log_odds) == {*INSULTS, "vurz*", "vurzi*"}
    assert lexicon.background < 0


def test_insults_spaced_as_in_training_data_form_one_passage(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("bcdfhklmpt", k=8)) for _ in range(300)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, 100) + INSULTS[: n % 2]))
        for n in range(200)
    ]
    lexicon = train_lexicon(
        documents(spark, rows),
        create_dataframe(spark, [(n, n % 2) for n, _ in rows], LABELS_SCHEMA),
    )
    assert lexicon.background == pytest.approx(np.log(100 / 101), abs=1e-3)
    text = " ".join([INSULTS[0], *vocabulary[:200], INSULTS[0]])
    [row] = find_passages(documents(spark, [(1, text)]), lexicon).collect()
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (0, len(text))
    ]


def test_background_score_is_negative_with_uninformative_labels(spark):
    rows = [(0, "alike in both"), (1, "alike in both")]
    labels = [(0, 0), (1, 1)]
    assert (
        train_lexicon(
            documents(spark, rows), create_dataframe(spark, labels, LABELS_SCHEMA)
        ).background
        < 0
    )


def test_join_fallback_for_large_lexicon_matches_in_memory_lookup(spark, training):
    training_dfs = documents(spark, training[0]), create_dataframe(
        spark, training[1], LABELS_SCHEMA
    )
    corpus_df = documents(
        spark,
        [
            *training[0],
            *edge_case_documents(),
            (1001, "so vurzesque"),
            (1001, "so vurzesque"),
        ],
    )
    in_memory_lexicon = train_lexicon(*training_dfs)
    join_lexicon = train_lexicon(*training_dfs, max_terms=2)
    expected, actual = (
        sorted(find_passages(corpus_df, lexicon).collect(), key=repr)
        for lexicon in (in_memory_lexicon, join_lexicon)
    )
    assert actual == expected and len(join_lexicon.log_odds) <= 2
    assert find_passages(documents(spark, [(1, None)]), join_lexicon).collect() == [
        (1, 0, [])
    ]


def test_finds_embedded_passages_without_flagging_edge_case_rows(spark, training):
    rng = random.Random(1)
    benign_text = random_text(rng, 3000)
    mixed_text = f"😀 {benign_text} Grobnik, you snarfle vurzesque! {benign_text} snarfle grobnik vurza"
    rows = [
        *training[0],
        *edge_case_documents(),
        (1001, mixed_text),
        (1002, benign_text),
    ]
    labels_df = create_dataframe(
        spark,
        [*training[1], (0, 1), (1, None), (None, 1), (9001, 0), (9008, 0)],
        LABELS_SCHEMA,
    )
    actual = classify_toxicity(documents(spark, rows), labels_df).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    toxic_by_id = {row.doc_id: row for row in actual if row.score >= 0.7}
    assert set(toxic_by_id) == {n for n, label in training[1] if label} | {1001}
    passages = [
        mixed_text[passage.start : passage.end]
        for passage in toxic_by_id[1001].passages
    ]
    assert passages == ["Grobnik, you snarfle vurzesque", "snarfle grobnik vurza"]


def test_empty_labels_give_neutral_score_and_empty_input_returns_no_rows(spark):
    empty_labels_df = create_dataframe(spark, [], LABELS_SCHEMA)
    assert classify_toxicity(
        documents(spark, [(1, "a b")]), empty_labels_df
    ).collect() == [(1, 0.5, [])]
    assert classify_toxicity(documents(spark, []), empty_labels_df).collect() == []


def test_holdout_accuracy(spark, sample_tables):
    counts = holdout_confusion_matrix(
        spark, queries.toxicity_scores(spark, sample_tables), sample_tables, "toxic"
    )
    assert counts[1, 1] >= 12 and counts[0, 0] >= 80
    assert counts[1, 0] <= 0.2 * counts[1, 1] and counts[0, 1] <= 0.02 * counts[0, 0]
