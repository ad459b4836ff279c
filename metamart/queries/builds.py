"""Full and incremental builds of the stored marts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from metamart.analytics.overview import link_changes, table_sizes
from metamart.analytics.report import REPORTED_MARTS, dataset_report
from metamart.operators.nodes import NODE_KEY
from metamart.plans import build
from metamart.plans.intake import store_raw_layer
from metamart.plans.merge import IncrementalLinksMart, IncrementalNodesMart
from metamart.queries.defaults import PREVIOUS_BUILD_TIME
from metamart.sources.raw import RAW_TABLES, RawLayer
from metamart.sources.uploads import UploadLog
from metamart.storage.marts import OWNER_COLUMNS, MartStore
from metamart.storage.scratch import new_scratch_path


def build_catalog(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build, validate and write all ten marts, and return the row counts per dataset."""
    store = MartStore(spark, output or new_scratch_path(spark, "marts"))
    build.build_catalog(UploadLog(spark, tables).documents(), store, strict=strict)
    return store.row_counts()


def build_from_raw_layer(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the current documents to three raw tables, build the ten marts from them, and return all table sizes."""
    output = output or new_scratch_path(spark, "layers")
    raw = RawLayer(spark, f"{output}/raw")
    store = MartStore(spark, f"{output}/marts")
    store_raw_layer(UploadLog(spark, tables).documents(), raw)
    build.build_from_raw(raw, store)
    return table_sizes(
        *(
            ("raw", name, raw.table(artifact).read().select("datasource"))
            for artifact, name in RAW_TABLES.items()
        ),
        *(
            ("mart", name, store.read(name).select(owner_col))
            for name, owner_col in OWNER_COLUMNS.items()
        ),
    )


def dataset_report_from_marts(
    spark: SparkSession, tables: str, marts: MartStore | None = None
) -> DataFrame:
    """Return search, lineage and license metrics per dataset from ``marts``, building the marts first if not given."""
    if marts is None:
        marts = MartStore(spark, new_scratch_path(spark, "marts"))
        build.build_catalog(
            UploadLog(spark, tables).documents(), marts, marts=REPORTED_MARTS
        )
    return dataset_report(marts)


def merge_changed_datasets(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    since: datetime = PREVIOUS_BUILD_TIME,
) -> DataFrame:
    """Build the nodes mart as of ``since``, merge in later uploads, and return the nodes with a ``refreshed`` flag."""
    log = UploadLog(spark, tables)
    mart = IncrementalNodesMart(spark, output or new_scratch_path(spark, "nodes"))
    mart.merge(log.as_of(since).labelled_uploads(*mart.artifacts), log.registry)
    refreshed = mart.merge(log.uploads_since(since, *mart.artifacts), log.registry)
    return (
        mart.table.read()
        .join(refreshed.withColumn("refreshed", lit(True)), "datasource", "left")
        .select(
            *NODE_KEY,
            "name",
            "is_published",
            "license",
            "node_index",
            "manifest_upload_id",
            "refreshed",
        )
        .fillna(False, "refreshed")
    )


def merge_entity_links(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    since: datetime = PREVIOUS_BUILD_TIME,
) -> DataFrame:
    """Build the entity links mart as of ``since``, merge in later uploads, and count the changed links."""
    log = UploadLog(spark, tables)
    mart = IncrementalLinksMart(spark, output or new_scratch_path(spark, "links"))
    mart.merge(log.as_of(since).labelled_uploads(*mart.artifacts), log.registry)
    previous_links = mart.table.read()
    mart.merge(log.uploads_since(since, *mart.artifacts), log.registry)
    return link_changes(previous_links, mart.table.read())
