"""Queries that export the five serving tables and publish them to a serving store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metamart.operators import export
from metamart.operators.columns import columns
from metamart.operators.nodes import nodes
from metamart.plans.build import build_catalog
from metamart.plans.publish import (
    PUBLISHED_MARTS,
    dry_run,
    publish,
    publish_changes,
    sync_table,
)
from metamart.queries import marts
from metamart.queries.defaults import PREVIOUS_BUILD_TIME
from metamart.schemas import (
    SERVED_COLUMNS,
    SERVED_NODES,
    SERVED_SCHEMAS,
    SERVED_SEMANTICS,
)
from metamart.sources.documents import Documents
from metamart.sources.uploads import UploadLog, read_documents
from metamart.storage.marts import MartStore
from metamart.storage.scratch import new_scratch_path
from metamart.storage.serving import FileServingStore, ServingStore


def export_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the datasets serving table."""
    return export.to_dataset_rows(marts.mart_datasets(spark, tables))


def export_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Return the schemas serving table, deduplicated by id."""
    return export.last_write_wins(
        export.to_schema_rows(marts.mart_schemas(spark, tables)), SERVED_SCHEMAS
    )


def export_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the models serving table, deduplicated by id."""
    return _build_serving_nodes(read_documents(spark, tables))


def export_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the model columns serving table, deduplicated by id."""
    documents = read_documents(spark, tables)
    columns_df = export.to_column_rows(
        columns(documents.manifests, documents.catalogs, "resource_type")
    )
    return export.last_write_wins(columns_df, SERVED_COLUMNS)


def export_column_semantics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the column semantic roles serving table, deduplicated by id."""
    return export.last_write_wins(
        export.to_semantic_rows(marts.mart_column_semantics(spark, tables)),
        SERVED_SEMANTICS,
    )


def export_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the serving keys shared by multiple rows, along with the dataset whose row is kept."""
    return export.find_key_collisions(
        export.extract_serving_keys(read_documents(spark, tables).manifests)
    )


def publish_serving_tables(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    serving: ServingStore | None = None,
) -> DataFrame:
    """Build the published marts, fully reload the serving store from them, and return its row counts."""
    output = output or new_scratch_path(spark, "publish")
    serving = serving or FileServingStore(spark, f"{output}/serving")
    publish(_build_mart_store(UploadLog(spark, tables), output), serving)
    return serving.row_counts()


def publish_dry_run(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the statements a publish would execute, in order and by batch. Their values are saved for review."""
    output = output or new_scratch_path(spark, "dry-run")
    return dry_run(
        _build_mart_store(UploadLog(spark, tables), output), f"{output}/statements"
    ).drop("values")


def publish_changed_rows(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    since: datetime = PREVIOUS_BUILD_TIME,
) -> DataFrame:
    """Publish the catalog as of ``since``, incrementally update all five tables, and return the change counts."""
    upload_log = UploadLog(spark, tables)
    output = output or new_scratch_path(spark, "publish")
    serving = FileServingStore(spark, f"{output}/serving")
    publish(_build_mart_store(upload_log.as_of(since), output), serving)
    return publish_changes(_build_mart_store(upload_log, output), serving)


def upsert_serving_nodes(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    since: datetime = PREVIOUS_BUILD_TIME,
) -> DataFrame:
    """Load the models as of ``since``, sync them to the current state, and return the applied changes."""
    upload_log = UploadLog(spark, tables)
    serving = FileServingStore(spark, output or new_scratch_path(spark, "serving"))
    serving.load(
        SERVED_NODES, _build_serving_nodes(upload_log.as_of(since).documents())
    )
    changes_df = sync_table(
        serving, SERVED_NODES, _build_serving_nodes(upload_log.documents())
    )
    return changes_df.select("unique_id", "action", "datasource", "changed_columns")


def _build_serving_nodes(documents: Documents) -> DataFrame:
    return export.last_write_wins(
        export.to_node_rows(nodes(documents.manifests, documents.descriptors)),
        SERVED_NODES,
    )


def _build_mart_store(upload_log: UploadLog, output: str) -> MartStore:
    store = MartStore(upload_log.spark, f"{output}/marts")
    build_catalog(upload_log.documents(), store, marts=PUBLISHED_MARTS)
    return store
