import hashlib
import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from metamart.llm import bpe, queries
from metamart.llm.token_automaton import compile_merges
from tests.llm.samples import documents, edge_case_documents


@pytest.fixture(scope="module")
def tokenizer():
    return queries.default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    tokens = [97, 98]
    merges = []
    for _ in range(12):
        left, right = rng.choices(tokens[: rng.randint(2, len(tokens))], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            tokens.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_merges(vocab, merges)
    for word in (
        bytes(letters)
        for length in range(9)
        for letters in product(b"ab", repeat=length)
    ):
        assert automaton.encode(word) == apply_merges_sequentially(word, merges)
    for path in product(tokens, repeat=3):
        decoded = b"".join(vocab[token] for token in path)
        assert automaton.accepts(path) == (
            list(path) == apply_merges_sequentially(decoded, merges)
        )


def test_encode_matches_reference_tokenizer_and_round_trips(spark, tokenizer, library):
    rng = random.Random(0)
    fragments = [
        "<|endoftext|>",
        "<|end",
        "'s",
        "'LL",
        "  ",
        "the",
        "42",
        *" \n\t\x1c\x85\N{IDEOGRAPHIC SPACE}²é語",
    ]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(400)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 3)]
    rows.append((500, "".join(f"{chr(code)}'s " for code in code_points)))
    encoded_df = bpe.encode(documents(spark, rows), tokenizer).cache()
    expected = Counter(
        (n, tuple(library.encode(text or "", add_special_tokens=False).ids))
        for n, text in rows
    )
    assert (
        not Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_df.collect())
        - expected
    )
    assert Counter(map(tuple, bpe.decode(encoded_df, tokenizer).collect())) == Counter(
        (n, text or "") for n, text in rows
    )
    encoded_df.unpersist()


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, tokenizer, library
):
    rng = random.Random(1)
    rows = [
        (n, rng.choices([*range(94, 190), 50256, 60_000, 1000], k=n % 9))
        for n in range(300)
    ]
    edge_cases = [(300, None), (301, [None, -1, 64])]
    tokens_df = spark.createDataFrame(
        [(*row, 0) for row in rows + edge_cases],
        "doc_id long, token_ids array<int>, text int",
    )
    decoded = dict(bpe.decode(tokens_df.coalesce(1), tokenizer).collect())
    assert decoded == {
        n: library.decode(ids, skip_special_tokens=False) for n, ids in rows
    } | {300: "", 301: "a"}


def test_round_trip_replaces_invalid_utf8(spark, tokenizer):
    # Synthetic test data containing an invalid UTF-8 byte.
    corrupted_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(unhex('61FF62')) AS text"
    )
    assert (
        bpe.round_trip(corrupted_df, tokenizer).first().decoded
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.round_trip(documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    with pytest.raises(ValueError, match="before it is made"):
        compile_merges(
            [*(bytes([byte]) for byte in range(256)), b"ab", b"abc"],
            [(256, 99, 257), (97, 98, 256)],
        )


def test_query_digests_match_reference_tokenizer(spark, sample_tables, library):
    def compute_digests(text):
        ids = library.encode(text, add_special_tokens=False).ids
        serialized_ids = ",".join(map(str, ids))
        decoded = library.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            hashlib.sha256(serialized_ids.encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    corpus = queries.read_table(spark, sample_tables, "documents").collect()
    actual = queries.token_digests(spark, sample_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (row.doc_id, *compute_digests(row.text)) for row in corpus
    )
