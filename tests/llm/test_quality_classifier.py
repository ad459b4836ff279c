import random
import zlib

import numpy as np
import pytest

from metamart.llm import queries
from metamart.llm.additive_model import BoostingParams, fit
from metamart.llm.frames import training_sample
from metamart.llm.quality_classifier import classify_quality, text_features
from tests.llm.samples import (
    documents,
    create_dataframe,
    holdout_confusion_matrix,
    edge_case_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def holdout_accuracy(model):
        return ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean()

    pairwise_model = fit(features[:4000], labels[:4000], BoostingParams(pairs=1))
    assert pairwise_model.terms[-1].features == (1, 3)
    assert holdout_accuracy(pairwise_model) > 0.95
    assert (
        holdout_accuracy(fit(features[:4000], labels[:4000], BoostingParams(pairs=0)))
        < 0.6
    )


def test_fit_recovers_shape_function_and_tolerates_constant_features():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.uniform(-3, 3, 20_000), np.ones(20_000)])
    true_probabilities = 1 / (1 + np.exp(-2 * np.sin(2 * features[:, 0])))
    model = fit(features, (rng.random(20_000) < true_probabilities).astype(int))
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.04


def test_features_are_computed_over_full_text(spark):
    rows = [
        (1, "Ab ab ab, 12!\nab ab ab,\nab ab ab,"),
        (2, None),
        (3, "a " * 200_000 + "#" * 200_000),
    ]
    short_row, null_row, long_row = (
        text_features(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert short_row.words == 10
    assert (
        short_row.distinct_word_share,
        short_row.top_word_share,
        short_row.echo_word_share,
    ) == pytest.approx((0.4, 0.5, 0.2))
    assert (
        short_row.repeated_line_share,
        short_row.capital_share,
        short_row.digit_share,
    ) == pytest.approx((1 / 3, 1 / 18, 2 / 24))
    assert set(null_row[1:]) == {0.0}
    assert long_row.symbol_share == 0.5


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(3)
    # Documents with even IDs contain synthetic low-quality text.
    rows = [
        (
            n,
            (
                random_text(rng, 30)
                if n % 2
                else random_text(rng, 30).replace(" ", " $$$ ")
            ),
        )
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (3, None),
        (None, 1),
        (5, 7),
        (777, 0),
    ]
    scored = classify_quality(
        documents(spark, rows + edge_case_documents()),
        create_dataframe(spark, labels, LABELS_SCHEMA),
    ).collect()
    assert len(scored) == len(rows) + len(edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scored)
    assert all(
        (row.score > 0.7) == row.doc_id % 2
        for row in scored
        if row.doc_id in range(80, 120)
    )


def test_empty_labels_give_neutral_score_and_empty_input_returns_no_rows(spark):
    empty_labels_df = create_dataframe(spark, [], LABELS_SCHEMA)
    assert classify_quality(
        documents(spark, [(1, "a b")]), empty_labels_df
    ).collect() == [(1, 0.5)]
    assert classify_quality(documents(spark, []), empty_labels_df).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(3000).toDF("doc_id")
    sample = training_sample(ids_df, 50).collect()
    assert (
        len(sample) == 50
        and sample == training_sample(ids_df.repartition(3), 50).collect()
    )


def test_holdout_accuracy(spark, sample_tables):
    scores_df = queries.quality_scores(spark, sample_tables)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores_df.collect()
    )
    counts = holdout_confusion_matrix(spark, scores_df, sample_tables, "quality")
    assert counts[0, 0] >= 8 and counts[1, 1] >= 60
    assert counts[0, 1] + counts[1, 0] <= 0.04 * sum(counts.values())
