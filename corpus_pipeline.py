"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its result is
written as Parquet to the cluster's shared storage before the next stage reads it, so losing an executor recomputes at
most part of one stage. All stages except the last preserve the columns of ``docs``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size
from pyspark.sql.types import StructType

from metamart.llm import bpe
from metamart.llm.decontamination import drop_contaminated
from metamart.llm.near_duplicates import drop_near_duplicates
from metamart.llm.quality_rules import drop_rejected
from metamart.llm.queries import default_tokenizer, read_table
from metamart.llm.secret_scan import (
    bootstrap_samples,
    redact_secrets,
    train_randomness_model,
)
from metamart.session import create_session
from metamart.storage.scratch import materialize_result, scratch_scope
from metamart.storage.table import StoredTable


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted = redact_secrets(docs, train_randomness_model(bootstrap_samples(docs)))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens)`` for every document."""
    return bpe.encode(docs, default_tokenizer()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table and return the final result.

    Each intermediate table is deleted once the next one is written, so shared storage holds at most two at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_resumably(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage to the table ``<output>/<name>`` and return the results by stage name.

    Completed stages are skipped, so an interrupted job resumes where it stopped. Use a new ``output`` when the input
    tables have changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if committed_paths := StoredTable(spark, path, StructType()).folders_in_use():
            docs = spark.read.parquet(*committed_paths)
        else:
            with scratch_scope():
                docs = StoredTable.save(stage(spark, docs, sf_dir), path)
        results[name] = docs
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line, and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn a table of raw documents into token ids."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' tables; give it again to resume",
    )
    args = parser.parse_args(argv)
    for name, docs in run_resumably(create_session(), args.tables, args.output).items():
        print(f"{name}: {docs.count()} documents")


if __name__ == "__main__":
    main()
