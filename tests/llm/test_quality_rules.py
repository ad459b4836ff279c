import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from metamart.llm import queries
from metamart.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    rule_ablations,
    apply_policy,
    build_quality_metrics,
    compare_policies,
    drop_rejected,
    rule_mask,
    store_quality_metrics,
)
from metamart.llm.query_sql import BASE_MEASUREMENTS
from tests.llm.samples import (
    documents,
    edge_case_documents,
    random_text,
    run_reference_sql,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def keeps(failed_rules, policy):
    return (
        not failed_rules & set(policy.fatal)
        and len(failed_rules & set(policy.minor)) <= policy.tolerated
    )


@pytest.fixture(scope="module")
def cases():
    """Return synthetic texts, most deliberately low quality, paired with the rules each one fails."""
    rng = random.Random(1)
    line = random_text(rng, 3)
    return [
        (random_text(rng, 80), set()),
        (random_text(rng, 9), {"too_few_words"}),
        (f"{random_text(rng, 12)} " * 3, {"repeated_windows"}),
        (random_text(rng, 40).replace(" ", "# "), {"many_symbols"}),
        (random_text(rng, 40).upper(), {"mostly_capitals"}),
        (random_text(rng, 40, "0123456789"), {"few_letters"}),
        (
            " ".join(f"{word} {word}" for word in random_text(rng, 20).split()),
            {"stuttering"},
        ),
        (
            "\n".join(f"{line}\n{random_text(rng, 9)}" for _ in range(6)),
            {"repeated_lines"},
        ),
        (
            " ".join(random_text(rng, 4).replace(" ", "") for _ in range(20)),
            {"odd_word_length"},
        ),
        ("\n".join(f"- {random_text(rng, 9)}" for _ in range(6)), {"mostly_bullets"}),
        (
            "\n".join(f"- {random_text(rng, 9)}... " for _ in range(6)),
            {"mostly_bullets", "trailing_ellipses"},
        ),
        (
            "Do ring us on +1 (555) 010-0199 or at 203.0.113.250 as of 2025-01-01.",
            set(),
        ),
        (random_text(rng, 5).upper(), {"too_few_words", "mostly_capitals"}),
    ]


@pytest.fixture(scope="module")
def ledger(spark, cases, tmp_path_factory):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    return store_quality_metrics(
        documents(spark, rows), str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "😀", "<c>", " ", " ", " ", "\n", "\r\n", "\x0b", "\u00a0"]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    rows += [(200 + n, " ".join(rng.choices("ab", k=n))) for n in range(30)] + [
        (300, "la " * 50_000)
    ]
    actual = (
        build_quality_metrics(documents(spark, rows))
        .select("doc_id", *BASE_METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )


def test_rules_set_failure_bits_that_determine_policy_verdicts(ledger, cases):
    for policy in (BASE_POLICY, CURRENT_POLICY):
        verdicts_df = (
            apply_policy(ledger, policy)
            .orderBy("doc_id")
            .select("failure_bits", "kept", "policy_version")
        )
        assert verdicts_df.collect() == [
            (rule_mask(failed_rules), keeps(failed_rules, policy), policy.version)
            for _, failed_rules in cases
        ]


def test_ablations_match_policy_with_each_rule_removed(ledger, cases):
    for row in rule_ablations(ledger).collect():
        failing_cases = [
            (text, failed_rules)
            for text, failed_rules in cases
            if row.rule in failed_rules
        ]
        recovered_texts = [
            t
            for t, f in failing_cases
            if keeps(f - {row.rule}, CURRENT_POLICY) and not keeps(f, CURRENT_POLICY)
        ]
        assert (row.n_failed, row.n_regained) == (
            len(failing_cases),
            len(recovered_texts),
        )
        assert row.n_words_regained == sum(
            len(text.split()) for text in recovered_texts
        )
        assert row.always_with == rule_mask(
            set.intersection(*(failed_rules for _, failed_rules in failing_cases))
            - {row.rule}
        )
    assert rule_ablations(ledger).count() == len(RULES)


def test_compare_policies_counts_documents_by_verdict(ledger, cases):
    actual = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).collect()
    expected = Counter(
        (keeps(failed_rules, BASE_POLICY), keeps(failed_rules, CURRENT_POLICY))
        for _, failed_rules in cases
    )
    assert {
        (row.kept_before, row.kept_after): row.n_documents for row in actual
    } == expected


def test_rejects_stale_metrics_missing_a_policy_rule(ledger):
    stale_metrics_df = ledger.withColumn(
        "evaluated_bits", col("evaluated_bits").bitwiseAND(rule_mask(BASE_POLICY.fatal))
    )
    assert apply_policy(stale_metrics_df, BASE_POLICY).collect()
    with pytest.raises(PySparkException, match="lacks a rule"):
        apply_policy(stale_metrics_df, CURRENT_POLICY).collect()


def test_filter_preserves_columns_and_computes_metrics_once_without_shuffle_or_udf(
    spark, cases, tmp_path
):
    documents(
        spark, [(n, text) for n, (text, _) in enumerate(cases)] + [(None, None)]
    ).write.parquet(f"{tmp_path}/in")
    docs_df = spark.read.parquet(f"{tmp_path}/in")
    filtered_df = drop_rejected(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n, (_, f) in enumerate(cases) if keeps(f, CURRENT_POLICY)
    }
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    empty_metrics_df = build_quality_metrics(documents(spark, []))
    assert (
        apply_policy(empty_metrics_df).collect()
        == rule_ablations(empty_metrics_df).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_tables):
    actual = queries.quality_verdicts(spark, sample_tables).collect()
    assert sorted(row[:7] for row in actual) == run_reference_sql(
        BASE_MEASUREMENTS, sample_tables, "documents"
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_crc32_collisions_are_not_counted_as_repeated_ngrams(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    rows = [
        (1, "a b plumless c d a b buckeroo c d"),
        (2, "a b plumless c d x a b buckeroo c d y a b plumless c d"),
    ]
    assert dict(
        build_quality_metrics(documents(spark, rows))
        .select("doc_id", "n_repeat_words")
        .collect()
    ) == {1: 0, 2: 10}
