"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import col

from metamart.llm import queries
from metamart.llm.secret_scan import (
    BASE_KINDS,
    bootstrap_samples,
    find_secrets,
    redact_secrets,
    train_randomness_model,
)
from tests.llm.samples import documents, create_dataframe, edge_case_documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SAMPLES_SCHEMA = "sample string, is_random boolean"
WORDS = (
    "user account manager factory request handler buffer stream reader writer config default session timeout value"
    " index table column partition builder service client network socket message queue worker thread memory cache"
    " format"
).split()


def find_base_spans(text, group=2):
    spans = [
        (*m.span(group), 0)
        for m in re.finditer(ASSIGNMENT_PATTERN, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (*m.span(), 1)
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        (*m.span(), 2) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24
    ]
    return tuple(
        (BASE_KINDS[kind], start, end)
        for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2]))
    )


def identifier(rng):
    words = rng.choices(WORDS, k=5)
    return rng.choice(
        [
            "_".join(words),
            "".join(map(str.title, words)),
            "_".join(words).upper(),
            "/".join(words),
        ]
    )


def random_token(rng):
    return "".join(rng.choices(ascii_letters + digits, k=rng.randint(24, 40)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    samples = [(identifier(rng), False) for _ in range(600)] + [
        (random_token(rng), True) for _ in range(600)
    ]
    samples += [(None, True), ("x", None), ("", False), ("é", True)]
    return train_randomness_model(create_dataframe(spark, samples, SAMPLES_SCHEMA))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEFGH12",
        "0123abcdef12",
        *"x 😀",
    ]
    repeated_secrets = "😀 token=abcdef0123456789abcdef0123 " * 2000
    return (
        edge_case_documents()
        + [(1000, repeated_secrets)]
        + [(n, "".join(rng.choices(fragments, k=n % 90))) for n in range(400)]
    )


def test_pattern_spans_match_reference_regexes(spark, model, rows):
    actual = find_secrets(documents(spark, rows), model).collect()
    base_spans = Counter(
        (row.doc_id, tuple(tuple(s) for s in row.secrets if s.kind != "random"))
        for row in actual
    )
    assert base_spans == Counter(
        (doc_id, find_base_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in base_spans for span in spans} == set(BASE_KINDS)


def test_distinguishes_holdout_random_tokens_from_identifiers(spark, model):
    rng = random.Random(2)
    tokens = [random_token(rng) if n % 2 else identifier(rng) for n in range(300)]
    secrets_by_doc = dict(
        find_secrets(
            documents(spark, [(n, f"é {t}.") for n, t in enumerate(tokens)]), model
        ).collect()
    )
    n_correct = sum(
        secrets_by_doc[n] == [("random", 2, 2 + len(token))] * (n % 2)
        for n, token in enumerate(tokens)
    )
    assert n_correct >= 297


def test_redaction_replaces_exactly_the_detected_spans(spark, model, rows):
    docs_df = documents(spark, [(n, text) for n, (_, text) in enumerate(rows)])
    secrets_by_doc = dict(find_secrets(docs_df, model).collect())
    redacted_df = redact_secrets(docs_df, model, "\ue000")
    assert redacted_df.columns == docs_df.columns
    for doc_id, text in redacted_df.select("doc_id", "text").collect():
        original = rows[doc_id][1]
        secret_positions = {
            pos
            for span in secrets_by_doc[doc_id]
            for pos in range(span.start, span.end)
        }
        masked = "".join(
            "\ue000" if pos in secret_positions else c
            for pos, c in enumerate(original or "")
        )
        assert text == (original and re.sub("\ue000+", "\ue000", masked))


def test_handles_empty_inputs(spark):
    untrained_model = train_randomness_model(
        create_dataframe(spark, [], SAMPLES_SCHEMA)
    )
    assert find_secrets(
        documents(spark, [(1, "Zq8rT2vXw9KpL4mNc7YbH3")]), untrained_model
    ).collect() == [(1, [])]
    empty_df = documents(spark, [])
    assert (
        find_secrets(
            empty_df, train_randomness_model(bootstrap_samples(empty_df))
        ).collect()
        == []
    )


def test_query_detects_injected_tokens_without_flagging_prose(
    spark, sample_tables, tmp_path
):
    rng = random.Random(3)
    injected_df = create_dataframe(
        spark,
        [(-n, f"key {random_token(rng)} end") for n in range(1, 101)],
        "doc_id long, text string",
    )
    corpus_df = (
        queries.read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .union(injected_df)
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    actual = (
        result_df.join(corpus_df, "doc_id")
        .withColumn("planted", col("doc_id") < 0)
        .collect()
    )
    for row in actual:
        expected_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in find_base_spans(row.text, group=0)
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            expected_spans.count(kind) for kind in BASE_KINDS
        ]
        assert row.planted or row.spans == expected_spans
    assert sum(row.n_random for row in actual if row.planted) >= 98


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f'😀 Token = "{"0a" * 12}" passwd:short api_key=AKIA{"Z" * 16}'
    create_dataframe(spark, [(1, text)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    [row] = queries.secret_spans(spark, str(tmp_path)).collect()
    expected_spans = "assign:2:35,hex:11:35,assign:50:78,access:58:78"
    assert row[:6] == (
        1,
        2,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
