"""Indexing, matching and ranking over the search entries (see ``build_keyed_search_entries``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    forall,
    get,
    lit,
    log,
    regexp_extract_all,
    struct,
    substring,
)

from metamart.distributed.joins import lookup_join
from metamart.distributed.ordering import top_per_group
from metamart.functions.text import WHITESPACE_CHARS, fold, tokens, words
from metamart.operators.nodes import NODE_KEY
from metamart.storage.scratch import materialize

ENTRY_KEY = [*NODE_KEY, "entry_type", "column_name"]
# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalisation.
BM25_K1, BM25_B = 1.2, 0.75


def build_inverted_index(entries: DataFrame) -> DataFrame:
    """Build an inverted index with one row per token and entry, counting the token's ``occurrences`` in that entry."""
    entry_tokens = entries.select(
        explode(tokens("search_text")).alias("token"), *ENTRY_KEY
    )
    return entry_tokens.groupBy("token", *ENTRY_KEY).agg(
        count("*").alias("occurrences")
    )


def token_statistics(index: DataFrame) -> DataFrame:
    """Return occurrence, entry and datasource counts for each token in the output of ``build_inverted_index``."""
    return index.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("entry_count"),
        count_if(col("entry_type") == "table").alias("table_entry_count"),
        count_distinct("datasource").alias("datasource_count"),
    )


def prefix_completions(
    entries: DataFrame, top_k: int = 5, max_prefix_length: int = 4
) -> DataFrame:
    """Return the top autocomplete tokens for each prefix, ranked by the number of entries that contain them."""
    vocabulary = (
        entries.select(explode(array_distinct(tokens("search_text"))).alias("token"))
        .filter(col("token").rlike("^[a-z]"))
        .groupBy("token")
        .agg(count("*").alias("entry_count"))
    )
    prefixes = array_distinct(
        array(*(substring("token", 1, n) for n in range(1, max_prefix_length + 1)))
    )
    candidates = vocabulary.withColumn("prefix", explode(prefixes))
    top_completions = top_per_group(
        candidates, ["prefix"], [desc("entry_count"), "token"], top_k
    )
    return top_completions.select("prefix", "rank", "token", "entry_count")


def search_phrases(entries: DataFrame, phrases: DataFrame) -> DataFrame:
    """Summarise the hits for each phrase. An entry matches if its text contains all the words, ignoring ASCII case.

    A match must contain every character n-gram of the phrase. One n-gram is used as the join key, so each phrase is
    compared only with the entries that contain that n-gram.
    """
    join_ngram = coalesce(
        get(_char_ngrams("phrase", 3), 0), get(_char_ngrams("phrase", 1), 0)
    )
    queries = phrases.withColumn("phrase", fold("phrase")).select(
        "phrase_id", words("phrase").alias("words"), join_ngram.alias("fragment")
    )
    entry_ngrams = explode(
        array_union(_char_ngrams("text", 3), _char_ngrams("text", 1))
    )
    hits = (
        entries.select(
            "entry_type", "datasource", "href", fold("search_text").alias("text")
        )
        .withColumn("fragment", entry_ngrams)
        .join(queries, "fragment")
        .filter(forall("words", lambda word: contains("text", word)))
        .groupBy("phrase_id")
        .agg(
            count_if(col("entry_type") == "table").alias("table_hits"),
            count_if(col("entry_type") == "column").alias("column_hits"),
            count_distinct("datasource").alias("datasource_count"),
            F.min("href").alias("first_href"),
        )
    )
    return phrases.select("phrase_id").join(hits, "phrase_id", "left").fillna(0)


def rank_tables_bm25(
    entries: DataFrame, phrases: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the top published tables by BM25 score for each phrase, treating a table's entries as one document."""
    query_terms = phrases.select(
        "phrase_id", explode(array_distinct(tokens("phrase"))).alias("term")
    )
    # Tokens that appear in no phrase only affect document length, so they are counted together under a null term.
    frequencies = materialize(
        entries.select(*NODE_KEY, explode_outer(tokens("search_text")).alias("token"))
        .join(
            query_terms.select("term").distinct(), col("token") == col("term"), "left"
        )
        .groupBy(*NODE_KEY, "term")
        .agg(count("token").alias("frequency"))
        .withColumn("length", F.sum("frequency").over(Window.partitionBy(*NODE_KEY)))
    )
    lengths = frequencies.select(*NODE_KEY, "length").distinct()
    corpus = lengths.agg(
        struct(count("*").alias("tables"), avg("length").alias("mean_length"))
    ).scalar()
    doc_freq = col("count")
    weights = query_terms.join(frequencies.groupBy("term").count(), "term").select(
        "phrase_id",
        "term",
        log(1 + (corpus["tables"] - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity"),
        corpus["mean_length"].alias("mean_length"),
    )
    term_freq = col("frequency")
    relative_length = col("length") / col("mean_length")
    saturation = (
        (BM25_K1 + 1)
        * term_freq
        / (term_freq + BM25_K1 * (1 - BM25_B + BM25_B * relative_length))
    )
    # Decimal addition is order-independent, so identical phrases get identical scores.
    score = F.sum((col("rarity") * saturation).cast("decimal(28,24)")).cast("double")
    scores = (
        lookup_join(frequencies, weights, "term")
        .groupBy("phrase_id", *NODE_KEY)
        .agg(score.alias("score"))
    )
    top_tables = top_per_group(
        scores, ["phrase_id"], [F.round("score", 6).desc(), *NODE_KEY], top_k
    )
    return top_tables.select("phrase_id", "rank", *NODE_KEY, "score")


def _char_ngrams(text_col: str, length: int) -> Column:
    """Extract all overlapping character n-grams of the given length that contain no whitespace."""
    return regexp_extract_all(
        text_col, lit(f"(?=([^{WHITESPACE_CHARS}]{{{length}}}))"), 1
    )
