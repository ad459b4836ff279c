"""Detect and redact secrets in text using three fixed regex patterns and a randomness model for long tokens.

Two first-order character Markov models, one for random strings and one for ordinary identifiers, are trained on
labelled samples. A token's score is the log-likelihood ratio of its transitions. Training is a single grouped count;
scanning and redaction use built-in row-level expressions and need no shuffle.

Offsets are in code points, with exclusive ends. Null text has no secrets and stays null when redacted. Each input row
produces one output row, including duplicate rows and rows with null ids.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from metamart.llm.frames import (
    index_range,
    let,
    running,
    texts,
    training_sample,
    text_or_empty,
)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
MAX_SAMPLE_DOCUMENTS = 1_000
PLACEHOLDER = "[SECRET]"

# Patterns for credential assignments (name and value), cloud access keys, long hex strings, and tokens to score.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_TOKEN_PATTERN = r"[a-zA-Z0-9+/_-]{20,}"

# Markov states are ASCII codes, with 0 marking the start of a token. The token alphabet has 66 characters.
_NUM_STATES = 128
_TOKEN_ALPHABET_SIZE = 66
_NUM_RANDOM_SAMPLES = 2_000


@dataclass(frozen=True)
class RandomnessModel:
    """Character transition log-likelihood ratios, and the score threshold for flagging a token as a secret.

    ``log_ratios[128 * a + b]`` is ``ln P(b | a, random) - ln P(b | a, ordinary)``.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 0.5

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character of a non-empty ASCII token."""
        # Encode the table as a string so only one literal is built; the optimizer constant-folds it into an array.
        ratio_table = split(
            lit(",".join(f"{ratio:.3g}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, i: acc + ratio_table[i]
        ) / length(token)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train on all ``(sample, is_random)`` rows, skipping nulls and characters outside the token alphabet.

    Counts use add-one smoothing, so with no samples the two models are identical and no token is flagged as random.
    """
    sample = regexp_replace("sample", r"[^a-zA-Z0-9+/_-]", "")
    transitions = samples.filter(sample != "").select(
        "is_random", explode(_transition_indices(sample)).alias("step")
    )
    transition_counts = Counter()
    state_counts = Counter()
    for is_random, index, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        transition_counts[is_random, index] = count
        state_counts[is_random, index // _NUM_STATES] += count

    def log_prob(is_random: bool, index: int) -> float:
        return math.log(
            (transition_counts[is_random, index] + 1)
            / (state_counts[is_random, index // _NUM_STATES] + _TOKEN_ALPHABET_SIZE)
        )

    return RandomnessModel(
        tuple(
            log_prob(True, index) - log_prob(False, index)
            for index in range(_NUM_STATES**2)
        )
    )


def bootstrap_samples(
    documents: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic ``(sample, is_random)`` training rows for a corpus with no labelled secrets.

    Ordinary samples are identifiers in common naming styles, built from words in at most ``max_documents`` documents.
    Random samples are digests encoded as hex and Base64, including upper-case and lower-case variants.
    """
    sampled_ids = training_sample(texts(documents).select("doc_id"), max_documents)
    words = regexp_extract_all(
        "text", lit(r"(?<![A-Za-z0-9])[A-Z]?[a-z]++(?![A-Z0-9])"), 0
    )
    triples = let(words, _split_into_triples)
    triple = col("triple")
    triple_hash = pmod(xxhash64("triple"), lit(1 << 20))
    styles = [
        *(array_join(triple, separator) for separator in ("", "_", "-", "/")),
        array_join(transform(triple, lambda word: initcap(word)), ""),
        upper(array_join(triple, "_")),
        concat(
            triple[0],
            lit("-"),
            triple[1],
            (triple_hash % 10).cast("string"),
            initcap(triple[2]),
        ),
        concat_ws(
            "/",
            triple[0],
            (triple_hash % 9973).cast("string"),
            concat_ws("-", triple_hash % 97, triple[1]),
        ),
    ]
    ordinary_samples = (
        texts(documents)
        .join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select(explode(triples).alias("triple"))
        .select(
            elt(((triple_hash / 10) % len(styles)).cast("int") + 1, *styles).alias(
                "sample"
            ),
            lit(False),
        )
    )
    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    url_safe = translate(base64, "+/", "-_")
    encodings = array(
        digest,
        upper(digest),
        base64,
        url_safe,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    random_samples = documents.sparkSession.range(_NUM_RANDOM_SAMPLES).select(
        explode(encodings), lit(True)
    )
    return ordinary_samples.union(random_samples).toDF("sample", "is_random")


def find_secrets(
    documents: DataFrame, model: RandomnessModel, whole_assignments: bool = False
) -> DataFrame:
    """Return ``(doc_id, secrets)`` with a ``(kind, start, end)`` span per secret, sorted by start, then ``KINDS`` order.

    Spans of different kinds may overlap. A random token is dropped only if a fixed pattern matches the exact same span.
    An assignment's span covers its value or, with ``whole_assignments``, runs from its name to the end of its value.
    """
    secrets = _detect_secrets(text_or_empty(), model, whole_assignments)
    # The generator blocks filter and projection pushdown, so each text is scanned only once.
    return documents.select("doc_id", explode(array(secrets)).alias("secrets"))


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each group of overlapping secrets in ``text`` with one placeholder, preserving all rows and columns."""
    text = col("text")

    def redact(spans: Column) -> Column:
        def rebuild_text(characters: Column, offsets: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return array_join(F.slice(characters, start + 1, end - start), "")

            def replace_span(span: Column, i: Column) -> Column:
                starts_group = (i == 0) | (span["start"] > offsets[i])
                return when(
                    starts_group,
                    concat(slice_text(offsets[i], span["start"]), lit(placeholder)),
                )

            return concat_ws(
                "",
                transform(spans, replace_span),
                slice_text(offsets[size(spans)], size(characters)),
            )

        running_max_ends = concat(array(lit(0)), running(spans["end"], greatest))
        redacted = let(
            split(text, ""),
            lambda characters: let(
                running_max_ends, lambda offsets: rebuild_text(characters, offsets)
            ),
        )
        return when(size(spans) == 0, text).otherwise(redacted)

    row = struct("*").withField(
        "text", let(_detect_secrets(text_or_empty(), model), redact)
    )
    return documents.select(inline(array(row)))


def _detect_secrets(
    text: Column, model: RandomnessModel, whole_assignments: bool = False
) -> Column:
    def assignment_span_length(match: Column) -> Column:
        value_length = length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return when(
            value_length >= _MIN_VALUE_LENGTH,
            length(match) if whole_assignments else value_length,
        )

    def random_span_length(token: Column) -> Column:
        return when(model.score(token) >= model.threshold, length(token))

    def deduplicate_and_label(sorted_spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            def is_duplicate(other: Column) -> Column:
                return other["start"].eqNullSafe(span["start"]) & other[
                    "end"
                ].eqNullSafe(span["end"])

            return (span["kind"] < len(BASE_KINDS)) | ~(
                is_duplicate(get(sorted_spans, i - 1))
                | is_duplicate(get(sorted_spans, i - 2))
            )

        def with_kind_name(span: Column) -> Column:
            kind = lit(list(KINDS))[span["kind"]]
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return transform(F.filter(sorted_spans, should_keep), with_kind_name)

    # Each pre-check is a necessary condition for the patterns it guards, and lets most texts skip those regex scans.
    assignment_spans = when(
        text.contains("=") | text.contains(":"),
        _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, assignment_span_length),
    )
    token_spans = when(
        text.rlike(_TOKEN_PATTERN),
        concat(
            _find_match_spans(text, "access", _ACCESS_KEY_PATTERN, length),
            _find_match_spans(text, "hex", _HEX_PATTERN, length),
            _find_match_spans(text, "random", _TOKEN_PATTERN, random_span_length),
        ),
    )
    return let(
        sort_array(flatten(array_compact(array(assignment_spans, token_spans)))),
        deduplicate_and_label,
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, span_length: Callable[[Column], Column]
) -> Column:
    """Return ``(start, kind index, end)`` for the last ``span_length`` characters of each match, skipping null lengths.

    The text is a concatenation of gaps and matches, so each match's end offset is the cumulative sum of their lengths.
    """

    def compute_spans(matches: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            start = end - span_length(match)
            return struct(
                start.alias("start"),
                lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
            )

        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        spans = F.filter(
            zip_with(matches, ends, build_span), lambda span: span["start"].isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), compute_spans)


def _split_into_triples(words: Column) -> Column:
    return transform(
        index_range((size(words) / 3).cast("int")),
        lambda i: F.slice(words, 3 * i + 1, 3),
    )


def _transition_indices(token: Column) -> Column:
    def to_indices(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: coalesce(get(codes, i - 1), lit(0)) * _NUM_STATES + code,
        )

    return let(
        transform(split(token, ""), lambda character: F.ascii(character)), to_indices
    )
