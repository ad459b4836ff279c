"""Entity matching: find differently named entities that likely refer to the same key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    desc,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from metamart.analytics.join_graph import typed_key_columns
from metamart.distributed.joins import tiled_join
from metamart.distributed.ordering import top_per_group
from metamart.functions.text import fold, non_blank, tokens
from metamart.operators.nodes import NODE_KEY
from metamart.storage.scratch import materialize

# Stop words that mark a column as a key without saying what it identifies.
KEY_WORDS = ("id", "key", "code", "cd", "no", "num", "number", "pk", "fk", "sk", "uuid")
# Feature weights for the match score; they sum to 1.
WEIGHTS = {"meaning": 0.4, "name": 0.2, "column": 0.2, "type": 0.2}
MIN_SCORE = 0.5

# Matches the non-column parts of a key expression: function names, table qualifiers, strings and numbers.
_NON_COLUMN_PATTERN = r"(?U)\w+\s*[(.]|'[^']*'|\b\d+\b"
_PLURAL_SUFFIX_PATTERN = r"(?<=ss|x|ch|sh)es\z|(?<=.[^siu])s\z"

# Each rule lists the blocking key fields, the other fields that affect the score, and the features that can contribute.
# The last two apply only to pairs not covered by an earlier rule. ``word`` is any single word of the stem.
_BLOCKING_RULES = (
    (("stem",), ("key_column", "data_type"), ("meaning", "name", "column", "type")),
    (
        ("subject", "word"),
        ("stem", "subject_share", "key_column", "data_type"),
        ("meaning", "name", "column", "type"),
    ),
    (
        ("subject",),
        ("subject_share", "key_column", "data_type"),
        ("meaning", "column", "type"),
    ),
    (("key_column", "word"), ("stem", "data_type"), ("name", "column", "type")),
    (("word",), ("stem", "data_type"), ("name", "type")),
    (("key_column",), ("data_type",), ("column", "type")),
    ((), ("data_type",), ("type",)),
)


def suggest_entity_matches(
    entities: DataFrame, catalogs: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Suggest a more widely used name that each entity name could be merged into, with a score from 0 to 1.

    Each name has a *stem* (its singularized words minus ``KEY_WORDS``) and a *subject*, taken from its most common key
    column: ``city_id``, ``t.city_code`` and ``left(city, 2)`` all have the subject ``city``, and a plain ``id`` falls
    back to the stem. The score rewards a matching stem or subject, word overlap, and the same most common key column
    and physical type. Candidates are names used on more tables, or on as many and sorting earlier, so n synonyms give
    n - 1 suggestions. The highest score wins, with ties broken by the most widely used name.

    The result is equivalent to scoring all pairs, but blocking limits the comparisons. Among names in a block that
    agree on every field affecting the score, only the most widely used can win, so it is the only candidate kept.
    """
    profiles = materialize(_profiles(entities, catalogs))
    block_members = profiles.select("*", inline(_blocking_keys(min_score)))
    candidates = top_per_group(
        block_members, ["block", "traits"], [desc("table_count"), "entity_name"], 1
    )
    candidates = materialize(
        candidates.select("block", struct(*profiles.columns).alias("match"))
    )
    pairs = tiled_join(block_members.drop("traits"), candidates, ["block"]).filter(
        "match.table_count > table_count or (match.table_count = table_count and match.entity_name < entity_name)"
    )
    name_words = _split_words("stem"), _split_words("match.stem")
    same_type = col("data_type") == col("match.data_type")
    subject_score = when(
        col("subject") == col("match.subject"),
        col("subject_share") * col("match.subject_share"),
    )
    features = {
        "meaning": when(col("stem") == col("match.stem"), 1.0).otherwise(subject_score),
        "name": try_divide(
            size(array_intersect(*name_words)), size(array_union(*name_words))
        ),
        "column": when(
            col("key_column") == col("match.key_column"), expr("if(is_plain, 0.5D, 1D)")
        ),
        "type": coalesce(same_type.cast("int"), lit(0.5)),
    }
    score = F.round(
        sum(WEIGHTS[name] * zeroifnull(value) for name, value in features.items()), 6
    )
    scored = pairs.select(
        "entity_name",
        col("match.entity_name").alias("matched_entity_name"),
        "subject",
        "key_column",
        col("match.key_column").alias("matched_key_column"),
        same_type.alias("types_match"),
        "table_count",
        col("match.table_count").alias("matched_table_count"),
        score.alias("score"),
    )
    rank_order = [desc("score"), desc("matched_table_count"), "matched_entity_name"]
    return top_per_group(
        scored.filter(col("score") >= min_score), ["entity_name"], rank_order, 1
    ).drop("rank")


def _blocking_keys(min_score: float) -> Column:
    """Build a profile's ``(block, traits)`` structs for each blocking rule whose features can reach ``min_score``."""

    def build_rule_keys(
        rule_id: int, key_fields: tuple[str, ...], score_fields: tuple[str, ...]
    ) -> Column:
        def build_key(word: Column) -> Column:
            block = array(
                lit(str(rule_id)),
                *(word if name == "word" else col(name) for name in key_fields)
            )
            return struct(
                to_json(block).alias("block"),
                to_json(struct(*score_fields)).alias("traits"),
            )

        return transform(
            _split_words("stem") if "word" in key_fields else lit([""]), build_key
        )

    keys_per_rule = (
        build_rule_keys(rule_id, key_fields, score_fields)
        for rule_id, (key_fields, score_fields, features) in enumerate(_BLOCKING_RULES)
        if round(sum(WEIGHTS[name] for name in features), 6) >= min(min_score, 1)
    )
    return concat(*keys_per_rule)


def _profiles(entities: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Profile each entity name: its stem, most common subject, and that subject's table share, top key and type."""
    subject = _stem_name(regexp_replace("column_name", _NON_COLUMN_PATTERN, " "))
    data_type = non_blank(fold("catalog_type"))
    key = struct(
        subject.alias("subject"),
        fold("column_name").alias("key_column"),
        data_type.alias("data_type"),
    )
    top_key = F.min(
        struct(isnull("data_type"), -col("count"), "key_column", "data_type")
    ).alias("key")
    top_subject = F.min(
        struct(col("subject") == "", -col("tables"), "subject", "tables", "key")
    ).alias("usual")
    stem = coalesce(nullif(_stem_name("entity_name"), lit("")), fold("entity_name"))
    is_generic_key = col("usual.subject") == ""
    tables_with_subject = F.sum(when(col("subject") != "", col("tables")))
    return (
        typed_key_columns(entities, catalogs)
        .groupBy("entity_name", *NODE_KEY)
        .agg(F.max(key).alias("key"))
        .groupBy("entity_name", "key.subject", "key.key_column", "key.data_type")
        .count()
        .groupBy("entity_name", "subject")
        .agg(F.sum("count").alias("tables"), top_key)
        .groupBy("entity_name")
        .agg(
            F.sum("tables").alias("table_count"),
            tables_with_subject.alias("telling"),
            top_subject,
        )
        .select(
            "entity_name",
            "table_count",
            "usual.key.key_column",
            "usual.key.data_type",
            stem.alias("stem"),
            is_generic_key.alias("is_plain"),
            when(is_generic_key, stem).otherwise(col("usual.subject")).alias("subject"),
            coalesce(col("usual.tables") / col("telling"), lit(1.0)).alias(
                "subject_share"
            ),
        )
    )


def _stem_name(name: Column | str) -> Column:
    """Tokenize a snake_case or camelCase name, strip English plural suffixes and drop ``KEY_WORDS``."""
    words = tokens(regexp_replace(name, "(?<=[a-z])(?=[A-Z])", " "))
    ies_replaced = transform(
        words, lambda word: regexp_replace(word, r"(?<=..)ies\z", "y")
    )
    singular_words = transform(
        ies_replaced, lambda word: regexp_replace(word, _PLURAL_SUFFIX_PATTERN, "")
    )
    return array_join(array_except(singular_words, lit(list(KEY_WORDS))), " ")


def _split_words(stem: str) -> Column:
    return array_remove(split(stem, " "), "")
