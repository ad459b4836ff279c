"""Queries that find which tables and datasets can be joined or unioned."""

from pyspark.sql import DataFrame, SparkSession

from metamart.analytics import (
    entity_matches,
    join_graph,
    key_domains,
    related,
    similarity,
)
from metamart.queries.marts import semantic_entities
from metamart.sources.uploads import read_documents, read_key_profiles


def entity_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Return usage counts and the number of links generated for each entity name."""
    return join_graph.entity_fanout(semantic_entities(spark, tables))


def foreign_key_joins(spark: SparkSession, tables: str) -> DataFrame:
    """List the many-to-one joins between tables and whether their join key types match."""
    return join_graph.foreign_key_joins(
        semantic_entities(spark, tables), read_documents(spark, tables).catalogs
    )


def join_graph_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the join graph, in which tables are linked by shared entities."""
    return join_graph.join_graph_components(semantic_entities(spark, tables))


def join_paths_to_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Find the shortest join path from each table to the most widely used entity."""
    return join_graph.join_paths_to_hub(semantic_entities(spark, tables))


def related_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five joinable datasets for each dataset, ranked by number of shared entities."""
    return related.related_datasets(semantic_entities(spark, tables))


def similar_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Find published tables in different datasets that have nearly identical columns."""
    return similarity.similar_tables(read_documents(spark, tables).manifests)


def suggest_entity_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest missed joins between differently named entities that likely refer to the same key."""
    catalogs = read_documents(spark, tables).catalogs
    return entity_matches.suggest_entity_matches(
        semantic_entities(spark, tables), catalogs
    )


def match_entities_by_values(spark: SparkSession, tables: str) -> DataFrame:
    """Match entities by the values in their key columns to find joins that name matching misses."""
    return key_domains.match_entities_by_values(
        semantic_entities(spark, tables), read_key_profiles(spark, tables)
    )
