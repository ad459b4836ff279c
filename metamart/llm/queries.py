"""Queries that run the text operators on a directory of Parquet tables. Each takes ``(spark, tables_dir)``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from metamart.llm import bpe
from metamart.llm.capture_index import index_archives
from metamart.llm.chat_format import format_conversations
from metamart.llm.decontamination import find_contamination
from metamart.llm.language_id import identify_languages, train_language_filters
from metamart.llm.near_duplicates import find_duplicate_clusters
from metamart.llm.quality_classifier import classify_quality
from metamart.llm.quality_rules import BASE_POLICY, apply_policy, build_quality_metrics
from metamart.llm.secret_scan import (
    BASE_KINDS,
    bootstrap_samples,
    find_secrets,
    train_randomness_model,
)
from metamart.llm.toxicity import classify_toxicity
from metamart.llm.warc import write_archives
from metamart.storage.filesystem import HadoopFolder
from metamart.storage.scratch import new_scratch_path

DECISION_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50,257-token byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with the quality classifier. A quarter of the documents are held out to measure accuracy."""
    is_held_out = _in_fold(2, of=4)
    labels = _read_training_labels(spark, tables_dir, "quality", is_held_out)
    return _select_predictions(
        classify_quality(read_table(spark, tables_dir, "documents"), labels),
        is_held_out,
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's metrics and failure bits, whether it fails the base policy, and the current policy's result."""
    results_df = apply_policy(
        build_quality_metrics(read_table(spark, tables_dir, "documents"))
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed")
    return results_df.select(
        *base_cols, base_failed, "kept", *results_df.drop(*base_cols, "kept").columns
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of the pattern-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    documents = read_table(spark, tables_dir, "documents")
    model = train_randomness_model(bootstrap_samples(documents))
    return find_secrets(documents, model, whole_assignments=True).select(
        "doc_id",
        *map(count_secrets, BASE_KINDS),
        sha2(
            _format_entries(filter_by_kind(*BASE_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_entries("secrets", "kind", "start", "end").alias("spans"),
        count_secrets("random"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of each document. A third of the documents are held out from training."""
    documents = read_table(spark, tables_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = identify_languages(
        documents, train_language_filters(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory, read them back and return the sorted index."""
    archive_dir = new_scratch_path(spark, "warc")
    manifest = write_archives(read_table(spark, tables_dir, "pages"), archive_dir)
    HadoopFolder(spark, archive_dir).remove_on_exit()
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_archives(manifest).select(
        *record_cols, "url_key", "timestamp", "key_range", "position"
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its minimum id, and the cluster size."""
    return find_duplicate_clusters(read_table(spark, tables_dir, "documents"))


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each conversation as ChatML with repaired roles, including the edits and assistant ``start:end`` spans."""
    return format_conversations(
        read_table(spark, tables_dir, "conversations")
    ).withColumns(
        {
            "roles": array_join("roles", ","),
            "assistant_spans": _format_entries("assistant_spans", "start", "end"),
        }
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches as ``item_id:distance``, and minimum distance."""
    matches_df = find_contamination(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        _format_entries("matches", "item_id", "distance").alias("items"),
        array_min("matches.distance").alias("distance"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, tables_dir, "documents"), default_tokenizer()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score and the ``start:end`` spans of its significant passages.

    A third of the documents are held out from training.
    """
    is_held_out = _in_fold(1, of=3)
    labels = _read_training_labels(spark, tables_dir, "toxic", is_held_out)
    scores_df = classify_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return _select_predictions(
        scores_df,
        is_held_out,
        _format_entries("passages", "start", "end").alias("passages"),
    )


def _format_entries(entries: Column | str, *fields: str) -> Column:
    return array_join(
        transform(
            entries, lambda entry: concat_ws(":", *(entry[name] for name in fields))
        ),
        ",",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, tables_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    return (
        read_table(spark, tables_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scores_df: DataFrame, is_held_out: Column, *extra_cols: Column | str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
