import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from metamart.llm import queries
from metamart.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    find_contamination,
)
from metamart.llm.edit_distance import min_edit_distance, min_edit_distances
from tests.llm.samples import (
    documents,
    create_dataframe,
    edge_case_documents,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    code_points = np.array([ord(c) for c in text], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for row_index, character in enumerate(pattern, 1):
        row = np.concatenate(
            [
                [row_index],
                np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
            ]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def normalised(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def inject_typos(rng, text, count):
    """Corrupt test text with `count` random character deletions, substitutions or insertions."""
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)
    prefix = pattern[:64]
    match_masks = np.array(
        [sum(1 << i for i, p in enumerate(prefix) if p == c) for c in text], np.uint64
    ).reshape(-1, 1)
    assert min_edit_distances(match_masks, np.array([len(prefix)]))[
        0
    ] == reference_edit_distance(prefix, text)


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.25])
def test_matcher_has_no_false_negatives_or_false_positives(error_rate):
    rng = random.Random(0)
    items = [
        (n, random_text(rng, n_words, "abcd"))
        for n, n_words in enumerate([6, 8, 15, 30, 45])
    ]
    texts = []
    for _ in range(60):
        item = rng.choice(items)[1]
        noisy_item = inject_typos(
            rng, item, rng.randint(0, int(1.6 * error_rate * len(item)) + 1)
        )
        texts.append(
            random_text(rng, rng.randint(0, 6), "abcd")
            + noisy_item.upper()
            + random_text(rng, rng.randint(0, 6), "abcd")
        )
    texts += [items[3][1][:80], items[3][1][80:]]
    distances = {
        (n, i, reference_edit_distance(item, normalised(text)))
        for n, text in enumerate(texts)
        for i, item in items
    }
    expected = {
        (n, i, d) for n, i, d in distances if d <= int(error_rate * len(items[i][1]))
    }
    actual = ItemMatcher(items, error_rate).search(pa.array(texts))
    assert {
        (n, *match) for n, matches in actual.items() for match in matches
    } == expected
    assert 15 < len(expected) < 60


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    rng = random.Random(1)
    first_item = random_text(rng, 20)
    second_item = random_text(rng, 25)
    edge_cases = edge_case_documents()
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, edge_cases[7][1]),
        (6, edge_cases[9][1]),
    ]
    items += [(3, None), (4, "?!"), (5, "12 345")]
    rows = [
        *edge_cases,
        (1, f"{edge_cases[5][1]} {first_item[:50]}q{first_item[50:]}"),
        (None, second_item),
    ]
    rows.append((2, f"{second_item}, {first_item}".replace(" ", " -\n")))
    docs_df = documents(spark, rows)
    benchmark_df = create_dataframe(spark, items, ITEMS_SCHEMA)
    actual = find_contamination(docs_df, benchmark_df, block_characters=400).collect()
    assert len(actual) == len(rows)
    assert Counter(
        (row.doc_id, *map(tuple, row.matches)) for row in actual if row.matches
    ) == Counter(
        [
            (1, (1, 1)),
            (2, (1, 0), (2, 0)),
            (None, (2, 0)),
            (9008, (None, 0)),
            (9008, (None, 0)),
            (9009, (6, 0)),
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        row.doc_id for row in actual if not row.matches
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, [(1, "text")]), create_dataframe(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, [])]
    assert (
        find_contamination(
            documents(spark, []), create_dataframe(spark, [(1, "a" * 30)], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_tables):
    items = [
        row.text
        for row in queries.read_table(spark, sample_tables, "benchmark").collect()
    ]
    corpus = queries.read_table(spark, sample_tables, "documents").collect()
    expected_ids = {
        row.doc_id for row in corpus if any(item in row.text for item in items)
    }
    actual = queries.contaminated_documents(spark, sample_tables).collect()
    assert len(actual) == len(corpus) and expected_ids
    assert {row.doc_id for row in actual if row.contaminated} == expected_ids
