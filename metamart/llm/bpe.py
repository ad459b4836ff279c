"""Byte-level BPE encoding and decoding of a corpus with a tokenization automaton.

The automaton is compiled once and serialized with the tasks; its size depends only on the vocabulary. No shuffle is
needed. Null text is treated as empty and has no tokens. Each input row produces one output row, including duplicate
rows and null ids. Other columns are dropped.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from metamart.llm.characters import to_list_array, text_chunks
from metamart.llm.frames import texts
from metamart.llm.token_automaton import TokenAutomaton, compile_merges

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other characters, whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
# Letters and digits added after Unicode 16. The tokenizers library classifies them as other characters.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""

_CACHE_MAX_WORDS = 500_000
_CACHE_MAX_WORD_LENGTH = 32


@dataclass(frozen=True)
class Tokenizer:
    """A compiled automaton, the bytes for each token id, and the ids of special tokens, which are never split."""

    automaton: TokenAutomaton
    labels: pa.Array
    special_ids: dict[str, int]


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load and compile a byte-level BPE ``tokenizers`` JSON file. Raise ValueError for other tokenizer types."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    vocabulary = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = [b""] * (max([*vocabulary.values(), *special_ids.values()]) + 1)
    for token, token_id in vocabulary.items():
        if token not in special_ids:
            token_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    automaton = compile_merges(
        token_bytes,
        [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs],
    )
    for content, token_id in special_ids.items():
        token_bytes[token_id] = content.encode()
    return Tokenizer(automaton, pa.array(token_bytes, pa.binary()), special_ids)


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each document as ``(doc_id, token_ids)``, without adding special tokens, truncating or padding."""
    return texts(documents).mapInArrow(
        lambda batches: _encode_batches(batches, tokenizer),
        "doc_id long, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``(doc_id, token_ids)`` rows to ``(doc_id, text)``.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _join_arc_labels(batch["token_ids"], tokenizer.labels),
                }
            )

    token_ids = coalesce(col("token_ids").cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    return encoded_df.select(col("doc_id").cast("long"), token_ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass to audit a tokenizer, returning ``(doc_id, token_ids, decoded)``."""

    def encode_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _encode_batches(batches, tokenizer):
            yield batch.append_column(
                "decoded", _join_arc_labels(batch["token_ids"], tokenizer.labels)
            )

    return texts(documents).mapInArrow(
        encode_and_decode, "doc_id long, token_ids array<int>, decoded string"
    )


class _WordCache(dict):
    """Bounded cache of packed token ids for short words. Most words repeat, so this avoids re-encoding them."""

    def __init__(self, automaton: TokenAutomaton):
        self._encode = automaton.encode

    def __missing__(self, word: str) -> bytes:
        packed_ids = array("i", self._encode(word.encode())).tobytes()
        if len(self) >= _CACHE_MAX_WORDS:
            self.clear()
        if len(word) <= _CACHE_MAX_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


def _word_splitter() -> Callable[[str], list[str]]:
    """Build the pre-tokenizer. The Unicode 16 pattern is slower, so it is only used on texts with newer characters."""
    newer_chars = "".join(
        re.sub(r"\w+", lambda match: chr(int(match[0], 16)), span)
        for span in _NEWER_CODE_POINTS.split()
    )
    char_classes = {"letter": r"\p{L}", "digit": r"\p{N}"}
    unicode16_classes = {
        name: f"[{char_class}--[{newer_chars}]]"
        for name, char_class in char_classes.items()
    }
    default_pattern = regex.compile(_WORD_PATTERN.format(**char_classes))
    unicode16_pattern = regex.compile(
        _WORD_PATTERN.format(**unicode16_classes), regex.V1
    )
    has_only_low_chars = re.compile(r"[\x00-\u0557]*+").fullmatch
    has_newer_chars = re.compile(f"[{newer_chars}]").search
    return lambda text: (
        default_pattern
        if has_only_low_chars(text) or not has_newer_chars(text)
        else unicode16_pattern
    ).findall(text, concurrent=False)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    encode_word = _WordCache(tokenizer.automaton).__getitem__
    split_words = _word_splitter()
    special_pattern = "|".join(
        map(regex.escape, sorted(tokenizer.special_ids, key=len, reverse=True))
    )
    split_special_tokens = regex.compile(f"({special_pattern or '(?!)'})").split

    def encode_text(text: str) -> bytes:
        return b"".join(
            (
                array("i", [tokenizer.special_ids[part]])
                if i % 2
                else b"".join(map(encode_word, split_words(part)))
            )
            for i, part in enumerate(split_special_tokens(text))
        )

    for chunk in text_chunks(batches):
        ids = [
            np.frombuffer(encode_text(text), np.int32)
            for text in chunk["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "token_ids": to_list_array(np.concatenate(ids), list(map(len, ids))),
            }
        )


def _join_arc_labels(token_ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Concatenate each row's token bytes (the automaton's arc labels) and decode them as UTF-8."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    pieces = token_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    ).fill_null(b"")
    joined = pc.binary_join(
        to_list_array(pieces, token_ids.value_lengths().to_numpy()), b""
    )
    return pa.array(
        [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, dropout, affixes or stripping"
        )
