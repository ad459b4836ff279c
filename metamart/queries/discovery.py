"""Queries for searching and browsing the catalog."""

from pyspark.sql import DataFrame, SparkSession

from metamart.analytics import browse, search, topics
from metamart.operators.search import build_keyed_search_entries
from metamart.schemas import parse_schema
from metamart.sources.uploads import read_documents
from metamart.storage.scratch import new_scratch_path
from metamart.storage.table import StoredTable

PHRASE_SCHEMA = parse_schema("phrase_id:long phrase")


def search_token_index(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index of the search entries and return token frequencies."""
    index = StoredTable.save(
        search.build_inverted_index(_load_search_entries(spark, tables)),
        output or new_scratch_path(spark, "index"),
    )
    return search.token_statistics(index)


def search_completions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five autocomplete suggestions for each search prefix."""
    return search.prefix_completions(_load_search_entries(spark, tables))


def search_phrase_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tables, columns and datasets that match each search phrase."""
    return search.search_phrases(
        _load_search_entries(spark, tables), _read_search_phrases(spark, tables)
    )


def search_ranked_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten published tables for each search phrase, ranked by BM25."""
    return search.rank_tables_bm25(
        _load_search_entries(spark, tables), _read_search_phrases(spark, tables)
    )


def table_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return one record per published table with all the data for its detail page."""
    documents = read_documents(spark, tables)
    return browse.table_pages(
        documents.manifests, documents.catalogs, documents.descriptors
    )


def tag_facets(spark: SparkSession, tables: str) -> DataFrame:
    """Count the datasets and published tables per tag."""
    documents = read_documents(spark, tables)
    return browse.tag_facets(documents.manifests, documents.descriptors)


def column_glossary(spark: SparkSession, tables: str) -> DataFrame:
    """List the column names across datasets with their most common title and type."""
    documents = read_documents(spark, tables)
    return browse.column_glossary(documents.manifests, documents.catalogs)


def cluster_datasets_by_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the datasets into twenty topics based on their text."""
    documents = read_documents(spark, tables)
    return topics.cluster_datasets_by_topic(documents.descriptors, documents.manifests)


def _load_search_entries(spark: SparkSession, tables: str) -> DataFrame:
    return build_keyed_search_entries(read_documents(spark, tables).manifests)


def _read_search_phrases(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(PHRASE_SCHEMA).parquet(f"{tables}/search_phrases.parquet")
