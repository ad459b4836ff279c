"""Queries for ingesting and validating dataset uploads."""

from pyspark.sql import DataFrame, SparkSession

from metamart.operators import validation
from metamart.plans import intake
from metamart.session import map_concurrently
from metamart.sources.descriptors import DEFAULT_TARGET, DeploymentTarget
from metamart.sources.documents import ARTIFACTS
from metamart.sources.uploads import UploadLog, read_documents
from metamart.storage.scratch import new_scratch_path


def prepare_descriptors(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    target: DeploymentTarget = DEFAULT_TARGET,
) -> DataFrame:
    """Normalise each registered dataset's TOML descriptor and store it as a twelve-field record."""
    documents = UploadLog(spark, tables).documents(target)
    return intake.prepare_descriptors(
        documents, output or new_scratch_path(spark, "descriptors")
    )


def storage_inventory(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """List the files currently in storage with their state and whether their dataset is registered."""
    return intake.build_inventory(
        UploadLog(spark, tables), output or new_scratch_path(spark, "inventory")
    )


def registry_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find datasets that have duplicate registry entries, are registered without uploads, or upload unregistered."""
    log = UploadLog(spark, tables)
    return validation.registry_audit(log.registry, log.labelled_uploads(*ARTIFACTS))


def quarantine_bad_uploads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine empty or unreadable uploads and return each with the timestamp of the next readable upload."""
    return intake.quarantine_bad_uploads(
        UploadLog(spark, tables), output or new_scratch_path(spark, "intake")
    )


def missing_artifacts(spark: SparkSession, tables: str) -> DataFrame:
    """List each registered dataset's missing or unusable documents and when each was last readable."""
    log = UploadLog(spark, tables)
    states = map_concurrently(
        spark, lambda artifact: validation.get_upload_states(log, artifact), ARTIFACTS
    )
    return validation.missing_artifacts(
        log.registry, dict(zip(ARTIFACTS, states)), absent="never_uploaded"
    )


def strict_value_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Find the invalid published flags, tags and column indexes that would fail a strict build."""
    documents = read_documents(spark, tables)
    return validation.strict_value_violations(documents.manifests, documents.catalogs)


def skipped_collections(spark: SparkSession, tables: str) -> DataFrame:
    """Find the malformed sections and lists that a build silently skips."""
    documents = read_documents(spark, tables)
    return validation.find_skipped_collections(documents.manifests, documents.catalogs)
