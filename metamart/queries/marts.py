"""Queries that compute the ten marts and their intermediate tables directly from the current documents."""

from pyspark.sql import DataFrame, SparkSession

from metamart.operators import columns, datasets, lineage, nodes, search, semantics
from metamart.sources.uploads import read_documents


def mart_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the datasets with their descriptor fields and latest build metadata."""
    documents = read_documents(spark, tables)
    return datasets.datasets(documents.descriptors, documents.manifests)


def mart_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Return the schemas declared in each descriptor, with their titles."""
    return datasets.schemas(read_documents(spark, tables).descriptors)


def mart_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return all manifest nodes with inherited licenses and a deterministic index."""
    documents = read_documents(spark, tables)
    return nodes.nodes(documents.manifests, documents.descriptors)


def mart_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return all declared columns, with the physical type and position of those that exist in the database."""
    documents = read_documents(spark, tables)
    return columns.columns(documents.manifests, documents.catalogs)


def mart_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw sources declared by each dataset."""
    return lineage.sources(read_documents(spark, tables).manifests)


def mart_lineage_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the direct child-to-parent dependencies within each dataset."""
    return lineage.extract_lineage_edges(read_documents(spark, tables).manifests)


def mart_semantic_models(spark: SparkSession, tables: str) -> DataFrame:
    """Return the semantic models with their underlying tables and member lists."""
    return semantics.semantic_models(read_documents(spark, tables).manifests)


def mart_column_semantics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the semantic roles of columns: entity, dimension or measure."""
    return semantics.column_semantics(read_documents(spark, tables).manifests)


def mart_entity_links(spark: SparkSession, tables: str) -> DataFrame:
    """Return the join graph: links between tables that share an entity name, within or across datasets."""
    return semantics.build_entity_links(semantic_entities(spark, tables))


def mart_search_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the search corpus: one entry for each published table and each of its columns."""
    return search.search_entries(read_documents(spark, tables).manifests)


def table_search_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the search entries for published tables."""
    return search.table_search_entries(read_documents(spark, tables).manifests)


def column_search_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the search entries for the columns of published tables."""
    return search.column_search_entries(read_documents(spark, tables).manifests)


def physical_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return all columns in each dataset's database, including undeclared ones."""
    return columns.physical_columns(read_documents(spark, tables).catalogs)


def semantic_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Return the entities (join keys) of every semantic model."""
    return semantics.semantic_entities(read_documents(spark, tables).manifests)


def semantic_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dimensions (grouping attributes) of every semantic model."""
    return semantics.semantic_dimensions(read_documents(spark, tables).manifests)


def semantic_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the measures of every semantic model with their aggregation labels."""
    return semantics.semantic_measures(read_documents(spark, tables).manifests)
