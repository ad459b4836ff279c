"""Tests for column expressions. The malformed documents in this module are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    parse_json,
    repeat,
    to_json,
    variant_get,
)
from metamart.functions.text import (
    UNICODE_SPACES,
    fold,
    non_blank,
    tokens,
    trim_spaces,
    words,
)
from metamart.functions.time import utc_date, utc_month
from metamart.functions.toml import toml_to_json
from metamart.functions.variant import exact_text, kind, parse_object
from metamart.operators.columns import parse_index
from tests.support import plain
from tests.support.tables import create_dataframe


def evaluate_expression(spark, expression, values, value_type="string"):
    """Return a dict mapping each input value to the expression's result."""
    df = create_dataframe(spark, [(value,) for value in values], f"value {value_type}")
    return dict(
        zip(
            values,
            df.select(expression(col("value")).alias("result"))
            .toArrow()["result"]
            .to_pylist(),
        )
    )


def assert_evaluates_to(spark, expression, expected, value_type="string"):
    assert (
        evaluate_expression(spark, expression, list(expected), value_type) == expected
    )


def test_parse_object_accepts_only_single_complete_object(spark):
    valid = ["{}", " {\n} \r\n", '{"a": {"b": "}"}}', '{"é": "😀"}\t']
    invalid = [
        None,
        "",
        " ",
        "}",
        "[]",
        "[{}]",
        '"{}"',
        "null",
        "{} x",
        "{}{}",
        '{"a": 1}, {"b": 2}',
        '{"a": {}',
        "{}}",
    ]
    invalid += [
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "}',
        "\ufeff{}",
        "{}\u3000",
        "{,}",
    ]
    valid += ['{"seal": "1"}', '{"__end_of_document__": true}']
    invalid += [
        '{},{"seal":"0"}]',
        '{"__end_of_document__":true} junk }',
        '{"a": 1, "b": [}',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    for sections in ([], ["a"]):
        assert_evaluates_to(
            spark,
            lambda body: parse_object(body, sections, lit("name")).isNotNull(),
            expected,
        )


def test_parse_object_handles_very_long_strings(spark):
    def parse_template(template):
        prefix, suffix = map(lit, template.split("@"))
        body_df = spark.range(0, 1, 1, 1).select(
            concat(prefix, repeat(col("id").cast("string"), 20_000_001), suffix)
        )
        return body_df.toDF("body").select(
            parse_object(col("body"), ["nodes"], lit("big_one")).alias("document")
        )

    length = F.length(variant_get("document", "$.nodes.m", "string"))
    assert (
        parse_template('{"docs": "@", "nodes": {"m": "x"}}').select(length).first()[0]
        == 1
    )
    assert (
        parse_template('{"nodes": {"m": "@"}}').select(length).first()[0] == 20_000_001
    )
    assert (
        parse_template('{"nodes": {"m": "@"}} junk').select(length).first()[0] is None
    )
    with pytest.raises(Exception, match="too large to hold: big_one"):
        parse_template('{"nodes": {"m": "@", "m": 1}}').select(length).first()


def test_combined_section_size_over_limit_raises_with_document_name(spark):
    section_value = repeat(col("id").cast("string"), (64 << 20) + 1)
    body = concat(
        lit('{"nodes": "'),
        section_value,
        lit('", "sources": "'),
        section_value,
        lit('"}'),
    ).alias("body")
    document = parse_object(col("body"), ["nodes", "sources"], lit("big_one"))
    with pytest.raises(Exception, match="too large to hold: big_one"):
        spark.range(0, 1, 1, 1).select(body).select(document.isNull()).first()


_JSON_KEYS = st.text(max_size=3)
_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**18), 10**18) | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_JSON_KEYS, children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=15, deadline=None, database=None)
@given(value=_JSON_VALUES, escaped=st.booleans(), indent=st.sampled_from([None, 2]))
def test_parse_object_round_trips_and_rejects_truncated_json(
    spark, value, escaped, indent
):
    body = json.dumps({"value": value}, ensure_ascii=escaped, indent=indent)
    prefixes = [body[:length] for length in range(len(body) + 1)]
    parsed = evaluate_expression(
        spark,
        lambda text: to_json(variant_get(parse_object(text), "$.value", "variant")),
        prefixes,
    )
    assert json.loads(parsed.pop(body)) == value
    assert set(parsed.values()) == {None}


def test_kind_returns_json_type(spark):
    json_types = {
        "{}": "object",
        "[]": "array",
        "[1, {}]": "array",
        '"[]"': "string",
        "1.5": "number",
        "1e99": "number",
    }
    assert_evaluates_to(
        spark,
        lambda text: kind(parse_json(text)),
        json_types | {"true": "boolean", "null": None, None: None},
    )


def test_parse_index_accepts_only_plain_32_bit_integers(spark):
    valid = {"3": 3, '"3"': 3, '"-007"': -7, "2147483647": 2**31 - 1}
    invalid = [
        "3.0",
        "1e2",
        "2147483648",
        '"+3"',
        '" 3"',
        '"3\\n"',
        '"３"',
        "true",
        "[3]",
        "null",
    ]
    assert_evaluates_to(
        spark,
        lambda text: parse_index(exact_text(parse_json(text))),
        valid | dict.fromkeys(invalid),
    )


def test_toml_to_json_normalizes_syntax_and_returns_null_if_invalid(spark):
    styles = [
        "[a.b]\r\nc = 'x' # note",
        'a.b."c" = "\\u0078"',
        "a = { b = { c = '''\nx''' } }",
    ]
    edge_cases = {
        "d = 2025-01-02\nt = 03:04:05\nn = nan": '{"d": "2025-01-02", "t": "03:04:05", "n": "NaN"}',
        "#": "{}",
    }
    invalid = [None, "[]", "a = 1\na = 2", 'a = "cut', "a = " + "[" * 5000]
    assert_evaluates_to(
        spark,
        toml_to_json,
        dict.fromkeys(styles, '{"a": {"b": {"c": "x"}}}')
        | edge_cases
        | dict.fromkeys(invalid),
    )


def test_fold_lowercases_only_ascii(spark):
    assert_evaluates_to(spark, fold, {"AbÉİＡ": "abÉİＡ", None: None})


def test_non_blank_and_words_handle_whitespace(spark):
    assert_evaluates_to(
        spark,
        non_blank,
        {" \t\r\n\u00a0\u3000": None, "": None, " x": " x", "\u2003": "\u2003"},
    )
    assert_evaluates_to(spark, words, {" a\u3000b%  c\n": ["a", "b%", "c"], " ": []})


def test_trim_spaces_removes_unicode_spaces_but_not_line_breaks(spark):
    assert UNICODE_SPACES == plain.SPACE_CHARS
    assert_evaluates_to(
        spark,
        trim_spaces,
        {"\u3000 a b\u00a0": "a b", "\u3000": None, "\n": "\n", " \ta ": "\ta"},
    )


def test_tokens_splits_ascii_words_and_cjk_bigrams(spark):
    expected = {
        "City_code2 city": ["city", "code2", "city"],
        "東京都・の x人": ["東京", "京都", "の", "x", "人"],
        "データ😀Café ＡＢ": ["デー", "ータ", "caf"],
        "": [],
    }
    assert_evaluates_to(spark, tokens, expected)


def test_date_truncation_uses_utc(spark):
    month_end = datetime(2025, 1, 31, 23, 59, 59, 999_999, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    assert_evaluates_to(
        spark,
        utc_date,
        {month_end: date(2025, 1, 31), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    assert_evaluates_to(
        spark,
        utc_month,
        {month_end: date(2025, 1, 1), pre_epoch: date(1969, 12, 1)},
        "timestamp",
    )
