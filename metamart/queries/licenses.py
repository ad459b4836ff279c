"""Queries on the licenses of published tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metamart.analytics import licenses
from metamart.queries.defaults import PREVIOUS_BUILD_TIME
from metamart.sources.documents import DESCRIPTOR, MANIFEST
from metamart.sources.uploads import UploadLog, read_documents


def published_table_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """List the published tables and their licenses."""
    documents = read_documents(spark, tables)
    return licenses.published_table_licenses(documents.manifests, documents.descriptors)


def inherited_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's license and URLs with the level (node, schema or dataset) that set them."""
    documents = read_documents(spark, tables)
    return licenses.inherited_attributes(documents.manifests, documents.descriptors)


def license_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Count the published tables and their columns by license and by the level that set it."""
    documents = read_documents(spark, tables)
    return licenses.license_rollup(documents.manifests, documents.descriptors)


def license_changes(
    spark: SparkSession, tables: str, since: datetime = PREVIOUS_BUILD_TIME
) -> DataFrame:
    """Find published tables whose effective license has changed since an earlier build."""
    previous, current = UploadLog(spark, tables).documents_then_and_now(
        since, MANIFEST, DESCRIPTOR
    )
    return licenses.license_changes(
        previous.manifests, previous.descriptors, current.manifests, current.descriptors
    )


def upstream_license_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find published tables that depend on upstream nodes with a different license."""
    documents = read_documents(spark, tables)
    return licenses.upstream_license_conflicts(
        documents.manifests, documents.descriptors
    )
