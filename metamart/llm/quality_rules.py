"""Quality rules as a ledger: texts are measured once, and every later decision is arithmetic on failure bits.

``build_ledger`` reads the texts. Its result is small enough to keep, and ``apply_policy``, ``ablations`` and
``compare_policies`` work on it alone. All of it is built-in functions; only the two reports shuffle, and only counts.

A word is a run of characters other than ASCII white space. A null text is empty: it measures zero throughout and
fails ``too_few_words``. Every input row gives one ledger row, repeated rows and null ids included.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    raise_error,
    regexp_count,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from metamart.llm.frames import index_range, let, text_or_empty

WINDOW_WORDS = 5

# When each rule fails. A rule's place is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_non_letters > 70 * word_chars",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Small enough that a polynomial in the 32-bit checksums of a window's words fits a long.
_CHECKSUM_BASE = 181


def rule_mask(names: Iterable[str]) -> int:
    """The bits of the named rules. An unknown name is a ``ValueError``."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        minor_failures = bit_count(bits.bitwiseAND(rule_mask(self.minor)))
        return (bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_windows"))
CURRENT_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "mostly_capitals",
        "few_letters",
        "stuttering",
    ),
    minor=("repeated_lines", "odd_word_length", "mostly_bullets", "trailing_ellipses"),
    tolerated=1,
)


def build_quality_metrics(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, ``failure_bits`` and ``evaluated_bits``, which tells the rules that were run."""
    return _evaluate_rules(documents, col("doc_id"))


def store_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write the ledger as a new Parquet table and read it back, to try policies on without reading a text again."""
    ledger = build_quality_metrics(documents)
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """The ledger with ``policy_version`` and ``kept``. A ledger older than one of the policy's rules fails the job."""
    return ledger.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": policy.keeps(_checked_failure_bits(policy)),
        }
    )


def drop_rejected(documents: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """The rows that the policy keeps, with all their columns and without a shuffle."""
    ledger = _evaluate_rules(documents, struct("*").alias("document"))
    return apply_policy(ledger, policy).filter("kept").select("document.*")


def rule_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Per rule: how many documents fail it, and how many documents and words the policy would gain without it.

    ``always_with`` has the bits of the other rules that fail whenever this one does. An empty ledger gives no rows.
    """
    patterns = ledger.groupBy(_checked_failure_bits(policy).alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(name).alias("rule"), _long_lit(rule_mask([name])).alias("mask"))
            for name in RULES
        )
    )
    bits = col("bits")
    others = bits.bitwiseAND(bitwise_not("mask"))
    failed = bits != others
    regained = policy.keeps(others) & ~policy.keeps(bits)
    return (
        patterns.select("*", inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(when(failed, col("documents")).otherwise(0)).alias("n_failed"),
            F.sum(when(regained, col("documents")).otherwise(0)).alias("n_regained"),
            F.sum(when(regained, col("words")).otherwise(0)).alias("n_words_regained"),
            coalesce(bit_and(when(failed, others)), _long_lit(0)).alias("always_with"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Documents and words by the verdicts ``(kept_before, kept_after)``, with all failure bits seen among them."""
    verdicts = old.keeps(_checked_failure_bits(old)).alias("kept_before"), new.keeps(
        _checked_failure_bits(new)
    ).alias("kept_after")
    return ledger.groupBy(*verdicts).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_words").alias("n_words"),
        bit_or("failure_bits").alias("seen_bits"),
    )


def _evaluate_rules(documents: DataFrame, carried: Column) -> DataFrame:
    # No filter is pushed through a generator, so that no rule on top of it measures the text again.
    measured = documents.select(carried, inline(array(_text_metrics(text_or_empty()))))
    bits = (
        when(expr(failure), _long_lit(rule_mask([name]))).otherwise(0)
        for name, failure in RULES.items()
    )
    failure_bits = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return measured.withColumns(
        {"failure_bits": failure_bits, "evaluated_bits": _long_lit(rule_mask(RULES))}
    )


def _checked_failure_bits(policy: Policy) -> Column:
    needed = rule_mask(policy.fatal + policy.minor)
    outdated = raise_error(
        f"the ledger lacks a rule of policy {policy.version}; build it again"
    )
    return when(
        col("evaluated_bits").bitwiseAND(needed) == needed, col("failure_bits")
    ).otherwise(outdated)


def _text_metrics(text: Column) -> Column:
    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^a-z\x20\p{L}\p{M}\x09-\x0D]")),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: measure(words, lines))
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _words_in_repeated_windows(words: Column) -> Column:
    """Only windows that share a checksum are spelled out and compared, so a collision costs time but changes nothing.

    In text order, each repeated window then adds the words that the one before left out.
    """

    def spelled(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("window"),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(fresh, lit(0), lambda total, count: total + count)

    checksums = let(transform(words, lambda word: crc32(word)), _window_checksums)
    suspects = transform(let(checksums, _duplicate_checksum_positions), spelled)
    return let(
        sort_array(
            _filter_duplicate_keys(suspects, lambda suspect: suspect["window"])["start"]
        ),
        covered,
    )


def _window_checksums(of_words: Column) -> Column:
    def checksum(start: Column) -> Column:
        terms = (of_words[start + place] for place in range(WINDOW_WORDS))
        return reduce(lambda total, term: total * _CHECKSUM_BASE + term, terms)

    return transform(index_range(size(of_words) - (WINDOW_WORDS - 1)), checksum)


def _duplicate_checksum_positions(checksums: Column) -> Column:
    """32 bits of a checksum and its place are packed into one number, which sorts much faster than a struct."""
    packed = transform(
        checksums, lambda checksum, place: shiftleft(checksum, 32) + place
    )
    shared = _filter_duplicate_keys(packed, lambda entry: shiftright(entry, 32))
    places = transform(
        shared, lambda entry: pmod(entry, _long_lit(1 << 32)).cast("int")
    )
    return when(size(array_distinct(checksums)) < size(checksums), places).otherwise(
        array()
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose key another one has too. They must sort by their key first."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                *(key(get(ordered, i + step)) for step in (-1, 1))
            ),
        )

    return let(sort_array(entries), beside_a_twin)


def _long_lit(value: int) -> Column:
    return lit(value).cast("long")
