"""Metadata suggestions learned from other datasets. Each query logs its hit rate on the held-out datasets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from metamart.analytics import suggestions
from metamart.operators.columns import COLUMN_KEY
from metamart.operators.nodes import NODE_KEY
from metamart.sources.uploads import read_documents
from metamart.storage.scratch import new_scratch_path
from metamart.storage.table import StoredTable

log = logging.getLogger(__name__)


def predict_column_types(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict a data type for each declared column and return it with the observed type, if any."""
    documents = read_documents(spark, tables)
    suggestions_df = suggestions.suggest_column_types(
        documents.manifests, documents.catalogs
    )
    return _select_known_and_predicted(
        _write_and_score_suggestions(suggestions_df, "column-types", output), "type"
    )


def predict_semantic_roles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict each model column's role (entity, dimension or measure) and return it with the known role, if any."""
    documents = read_documents(spark, tables)
    suggestions_df = suggestions.suggest_semantic_roles(
        documents.manifests, documents.catalogs
    )
    return _select_known_and_predicted(
        _write_and_score_suggestions(suggestions_df, "semantic-roles", output), "role"
    )


def suggest_table_tags(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Suggest three tags for each published table."""
    suggestions_df = suggestions.suggest_table_tags(
        read_documents(spark, tables).manifests
    )
    return _write_and_score_suggestions(suggestions_df, "table-tags", output).select(
        *NODE_KEY,
        size("labels").cast("long").alias("known_tag_count"),
        col("suggestions").alias("suggested_tags"),
    )


def _write_and_score_suggestions(
    suggestions_df: DataFrame, task_name: str, output: str | None
) -> DataFrame:
    """Write the suggestions to ``<output>/suggestions`` and their held-out score to ``<output>/score``."""
    output = output or new_scratch_path(suggestions_df.sparkSession, task_name)
    saved_df = StoredTable.save(suggestions_df, f"{output}/suggestions")
    score = StoredTable.save(
        suggestions.held_out_score(saved_df), f"{output}/score"
    ).first()
    log.info(
        "%s: %d of %d held-out examples are right (%s)",
        task_name,
        score.hits,
        score.labelled,
        score.hit_rate,
    )
    return saved_df


def _select_known_and_predicted(suggestions_df: DataFrame, label: str) -> DataFrame:
    return suggestions_df.select(
        *COLUMN_KEY,
        get("labels", 0).alias(f"known_{label}"),
        get("suggestions", 0).alias(f"predicted_{label}"),
    )
