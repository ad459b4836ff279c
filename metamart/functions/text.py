"""Locale-independent text expressions that support both Latin and Japanese text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
    translate,
    when,
)

# Word separators. A string containing only these characters is blank.
WHITESPACE_CHARS = " \t\r\n\u00a0\u3000"
# Unicode space separators (category Zs), which exclude tabs and line breaks.
UNICODE_SPACES = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# Hiragana, katakana, the prolonged sound mark and the common kanji.
_JAPANESE_CHAR_CLASS = "[\u3041-\u30fa\u30fc\u4e00-\u9fff]"
# The zero-width lookahead allows Japanese bigrams to overlap.
_TOKEN_PATTERN = f"(?=((?<![a-z0-9])[a-z0-9]+|{_JAPANESE_CHAR_CLASS}{{2}}|(?<!{_JAPANESE_CHAR_CLASS}){_JAPANESE_CHAR_CLASS}))"


def fold(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def or_empty(text: Column | str) -> Column:
    """Return the text, or an empty string if it is null."""
    return coalesce(text, lit(""))


def non_blank(text: Column) -> Column:
    """Return the text, or null if it is blank."""
    return when(text.rlike(f"[^{WHITESPACE_CHARS}]"), text)


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing Unicode spaces, returning null if the result is empty."""
    return nullif(btrim(text, lit(UNICODE_SPACES)), lit(""))


def words(text: Column | str) -> Column:
    """Split the text on whitespace into non-empty words."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize the text for search, preserving order and duplicates.

    A run of ASCII letters and digits is one lowercase token. Japanese has no spaces, so it is split into overlapping
    character bigrams, and an isolated character becomes a unigram.
    """
    return regexp_extract_all(fold(text), lit(_TOKEN_PATTERN), 1)
