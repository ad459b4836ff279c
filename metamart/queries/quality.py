"""Data quality queries covering documentation, tests, consistency and freshness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metamart.analytics import quality
from metamart.queries.defaults import REPORT_DATE
from metamart.queries.marts import mart_datasets
from metamart.sources.uploads import read_documents


def documentation_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the documented models and columns in each dataset."""
    return quality.documentation_coverage(read_documents(spark, tables).manifests)


def model_test_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tested models and untested published tables in each dataset."""
    return quality.model_test_coverage(read_documents(spark, tables).manifests)


def column_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile declared and physical columns to show mismatches that the columns mart does not expose."""
    documents = read_documents(spark, tables)
    return quality.column_reconciliation(documents.manifests, documents.catalogs)


def dangling_references(spark: SparkSession, tables: str) -> DataFrame:
    """Find ids and names that the marts reference but that do not exist."""
    documents = read_documents(spark, tables)
    return quality.dangling_references(documents.manifests, documents.descriptors)


def dataset_freshness(
    spark: SparkSession, tables: str, today: date = REPORT_DATE
) -> DataFrame:
    """Check whether each dataset's latest build is up to date with its declared schedule."""
    return quality.dataset_freshness(mart_datasets(spark, tables), today)
