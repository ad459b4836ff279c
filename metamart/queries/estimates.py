"""Approximate statistics for capacity planning and naming standards."""

from pyspark.sql import DataFrame, SparkSession

from metamart.analytics import sketches
from metamart.sources.documents import CATALOG, MANIFEST
from metamart.sources.registry import filter_to_registered
from metamart.sources.uploads import UploadLog, read_documents


def approx_distinct_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct counts of tables, columns and column names in the catalogs, per month and overall."""
    return sketches.approx_distinct_columns(UploadLog(spark, tables).uploads(CATALOG))


def approx_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of manifest size and table width."""
    log = UploadLog(spark, tables)
    return sketches.approx_size_quantiles(
        filter_to_registered(log.latest(MANIFEST), log.registry)
    )


def approx_frequent_column_names(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the most frequent column names across all datasets."""
    return sketches.approx_frequent_column_names(read_documents(spark, tables).catalogs)
