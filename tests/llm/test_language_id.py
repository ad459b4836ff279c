import random
from dataclasses import replace
from string import ascii_lowercase

import numpy as np
import pytest

from metamart.llm import queries
from metamart.llm.language_id import identify_languages, train_language_filters
from tests.llm.samples import (
    documents,
    create_dataframe,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

TRAINING_SCHEMA = "text string, lang string"
# Eleven synthetic languages with overlapping alphabets, so the language bitmask needs more than one byte.
ALPHABETS = {f"l{n:02}": ascii_lowercase[2 * n : 2 * n + 5] for n in range(10)} | {
    "ru": "абвгд"
}


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 200, letters), lang)
        for lang, letters in ALPHABETS.items()
        for _ in range(5)
    ]
    rows += [
        (random_text(rng, 3000, ALPHABETS["l03"]), "l03"),
        (None, "l00"),
        ("zzz zzz", None),
        ("123", "digits"),
    ]
    return train_language_filters(
        with_conflicting_columns(create_dataframe(spark, rows, TRAINING_SCHEMA))
    )


def held_out(spark, filters):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 60, letters).upper())
        for n, letters in enumerate(ALPHABETS.values())
    ]
    return [
        row.lang_pred
        for row in identify_languages(documents(spark, rows), filters)
        .orderBy("doc_id")
        .collect()
    ]


def test_identifies_all_trained_languages(spark, filters):
    assert sorted(filters.languages) == list(ALPHABETS)
    assert held_out(spark, filters) == list(ALPHABETS)


def test_corrects_for_false_positives_of_saturated_bloom_filter(spark, filters):
    slices = filters.slices.copy()
    rates = filters.false_positive_rates.copy()
    slices[0] |= 1
    rates[0] = 1.0
    assert set(held_out(spark, replace(filters, slices=slices))) == {"l03"}
    corrected = held_out(
        spark, replace(filters, slices=slices, false_positive_rates=rates)
    )
    assert sum(np.array(corrected) == list(ALPHABETS)) == len(ALPHABETS) - 1


def test_handles_edge_case_rows(spark, filters):
    text_with_long_ru_suffix = (
        random_text(random.Random(2), 20_000, "abcde") + " абв где" * 60_000
    )
    rows = [*edge_case_documents(), (1, "ω"), (2, text_with_long_ru_suffix)]
    actual = identify_languages(documents(spark, rows), filters).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        9004,
    }
    assert (1, "l03", 0.0) in actual
    assert [row.lang_pred for row in actual if row.doc_id == 2] == ["ru"]


def test_handles_empty_inputs(spark, filters):
    untrained_filters = train_language_filters(
        create_dataframe(spark, [], TRAINING_SCHEMA)
    )
    assert identify_languages(
        documents(spark, [(1, "abc")]), untrained_filters
    ).collect() == [(1, "und", 0.0)]
    assert identify_languages(documents(spark, []), filters).collect() == []


def test_holdout_accuracy(spark, sample_tables):
    labels_df = queries.read_table(spark, sample_tables, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, sample_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(predictions) > 300
    assert sum(row.lang == row.lang_pred for row in predictions) >= 0.98 * len(
        predictions
    )
