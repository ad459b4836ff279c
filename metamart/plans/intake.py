"""Ingestion jobs that classify, normalise and store dataset uploads before a build."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)

from metamart.distributed.ordering import min_after, with_running_aggregates
from metamart.plans.reports import report_missing
from metamart.session import map_concurrently, temporary_settings
from metamart.sources.descriptors import from_stored_records, to_stored_records
from metamart.sources.documents import (
    ARTIFACTS,
    DESCRIPTOR,
    SECTIONS,
    Documents,
    parse_bodies,
    to_raw_sections,
)
from metamart.sources.raw import RawLayer
from metamart.sources.registry import filter_to_registered
from metamart.sources.uploads import UPLOAD_ORDER, UploadLog, upload_hour
from metamart.storage.table import StoredTable

_UPLOAD_KEY = ["artifact", "upload_id"]
# Disable variant shredding: section keys are ids that differ in every document, so there is no common schema to infer.
_NO_SHREDDING_CONF = {"spark.sql.variant.inferShreddingSchema": "false"}


def prepare_descriptors(documents: Documents, output: str) -> DataFrame:
    """Write the normalised descriptors to ``<output>/records`` as JSON files and read them back.

    Datasets whose descriptor is missing or invalid are skipped, and listed in ``<output>/missing_artifacts``.
    """
    with documents.cached(DESCRIPTOR):
        report_missing(documents, output, DESCRIPTOR)
        records = StoredTable.save(
            to_stored_records(documents.descriptors), f"{output}/records", "json"
        )
    return from_stored_records(records)


def store_raw_table(documents: Documents, artifact: str, output: str) -> DataFrame:
    """Write the sections of the current manifests or catalogs to ``<output>/raw`` and read them back.

    Files that are missing or unreadable are listed in ``<output>/missing_artifacts``.
    """
    with documents.cached(artifact):
        report_missing(documents, output, artifact)
        with temporary_settings(documents.registry.sparkSession, _NO_SHREDDING_CONF):
            return StoredTable.save(
                to_raw_sections(documents.live(artifact), artifact), f"{output}/raw"
            )


def store_raw_layer(
    documents: Documents, raw: RawLayer, descriptors: DataFrame | None = None
) -> None:
    """Overwrite the three raw tables with the current documents, using prepared ``descriptors`` if given.

    Documents that are missing or unreadable are listed in ``<raw>/missing_artifacts``.
    """
    artifacts = ARTIFACTS if descriptors is None else tuple(SECTIONS)
    with documents.cached(*artifacts):
        report_missing(documents, raw.path, *artifacts)
        records = (
            documents.descriptors
            if descriptors is None
            else filter_to_registered(descriptors, documents.registry)
        )
        writes = [
            *(
                (
                    raw.table(artifact),
                    to_raw_sections(documents.live(artifact), artifact),
                )
                for artifact in SECTIONS
            ),
            (raw.table(DESCRIPTOR), records),
            (raw.registry_table, documents.registry.distinct()),
        ]
        with raw.journal.recording(), temporary_settings(raw.spark, _NO_SHREDDING_CONF):
            map_concurrently(
                raw.spark, lambda write: StoredTable.replace(*write), writes
            )


def build_inventory(log: UploadLog, output: str) -> DataFrame:
    """Write each datasource's latest uploads, including bodies, to ``output`` and return their metadata."""
    latest = StoredTable.save(
        _union_uploads_with_state(
            {artifact: log.latest(artifact) for artifact in ARTIFACTS}
        ),
        output,
    )
    grouped_uploads = log.labelled_uploads(*ARTIFACTS).groupBy("artifact", "datasource")
    return (
        latest.join(
            grouped_uploads.agg(count_distinct("upload_id").alias("upload_count")),
            ["artifact", "datasource"],
        )
        .join(
            log.registry.distinct().withColumn("is_registered", lit(True)),
            "datasource",
            "left",
        )
        .select(
            "artifact",
            "datasource",
            "upload_id",
            "uploaded_at",
            "state",
            "body_bytes",
            "upload_count",
            isnotnull("is_registered").alias("is_registered"),
        )
    )


def quarantine_bad_uploads(log: UploadLog, output: str) -> DataFrame:
    """Split all uploads into ``<output>/quarantine`` (empty or unreadable) and ``<output>/accepted``.

    Returns the quarantined uploads, each with the timestamp of the next readable upload as ``repaired_at``.
    """
    classified = _union_uploads_with_state(
        {artifact: log.uploads(artifact) for artifact in ARTIFACTS}
    )
    invalid_uploads = classified.filter(
        "state in ('empty', 'unreadable')"
    ).dropDuplicates(_UPLOAD_KEY)
    quarantined = StoredTable.save(invalid_uploads, f"{output}/quarantine")
    # The remaining uploads are either readable or deletions (null body), so they can be classified without reparsing.
    valid_uploads = (
        log.labelled_uploads(*ARTIFACTS)
        .dropDuplicates(_UPLOAD_KEY)
        .join(quarantined, _UPLOAD_KEY, "left_anti")
        .withColumns(
            {
                "state": when(isnull("body"), "deleted").otherwise("ok"),
                "body_bytes": _body_bytes(),
            }
        )
    )
    accepted = StoredTable.save(
        valid_uploads.select(*quarantined.columns), f"{output}/accepted"
    )
    timeline = with_running_aggregates(
        quarantined.union(accepted).drop("body"),
        ["artifact", "datasource"],
        upload_hour(),
        UPLOAD_ORDER,
        repaired_at=min_after(when(col("state") == "ok", col("uploaded_at"))),
    )
    return timeline.filter("state in ('empty', 'unreadable')").select(
        *_UPLOAD_KEY, "datasource", "uploaded_at", "state", "body_bytes", "repaired_at"
    )


def _union_uploads_with_state(uploads_by_artifact: dict[str, DataFrame]) -> DataFrame:
    """Union the uploads of all artifacts, adding ``artifact``, ``state`` and ``body_bytes`` columns."""
    classified_dfs = (
        parse_bodies(uploads, artifact)
        .drop("document")
        .withColumn("artifact", lit(artifact))
        for artifact, uploads in uploads_by_artifact.items()
    )
    return reduce(DataFrame.union, classified_dfs).withColumn(
        "body_bytes", _body_bytes()
    )


def _body_bytes() -> Column:
    return octet_length("body").cast("long")
