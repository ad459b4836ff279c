"""Queries that track dataset changes across uploads."""

from pyspark.sql import DataFrame, SparkSession

from metamart.analytics import history
from metamart.sources.documents import CATALOG, MANIFEST
from metamart.sources.uploads import UploadLog
from metamart.storage.scratch import new_scratch_path
from metamart.storage.table import StoredTable


def model_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each model with its validity interval."""
    log = UploadLog(spark, tables)
    versions = history.model_history(log.uploads(MANIFEST), log.registry)
    return StoredTable.save(
        versions, output or new_scratch_path(spark, "model-history")
    )


def physical_schema_changes(spark: SparkSession, tables: str) -> DataFrame:
    """List the columns that were added, dropped or changed type between a dataset's consecutive catalogs."""
    log = UploadLog(spark, tables)
    return history.physical_schema_changes(log.uploads(CATALOG), log.registry)


def catalog_manifest_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each catalog upload came from the same run as the manifest that was current at the time."""
    log = UploadLog(spark, tables)
    return history.catalog_manifest_alignment(
        log.uploads(MANIFEST), log.uploads(CATALOG), log.registry
    )


def monthly_catalog_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return the catalog size at the end of each month."""
    log = UploadLog(spark, tables)
    return history.monthly_catalog_growth(log.uploads(MANIFEST), log.registry)
