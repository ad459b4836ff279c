"""The upload log, with one row per reported write of a dataset's manifest, catalog or descriptor.

Events may be duplicated or arrive out of order. The latest write is determined solely by *upload order*:
``uploaded_at``, then ``upload_id``. A null body is a tombstone that marks a deletion.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import ArrayType, StringType

from metamart.functions.time import HOUR, time_bucket
from metamart.schemas import parse_schema
from metamart.sources.descriptors import DEFAULT_TARGET, DeploymentTarget
from metamart.sources.documents import Documents
from metamart.sources.raw import RawLayer
from metamart.sources.registry import read_registry, filter_to_registered

UPLOAD_SCHEMA = parse_schema(
    "upload_id:long datasource uploaded_at:timestamp received_at:timestamp body"
)
COMPILED_FILE_SCHEMA = parse_schema("file_id:long datasource unique_id body")
KEY_PROFILE_SCHEMA = parse_schema("datasource unique_id column_name").add(
    "key_values", ArrayType(StringType())
)
UPLOAD_ORDER = ("uploaded_at", "upload_id")


def upload_table_path(folder: str, artifact: str) -> str:
    """Return the path of an artifact's upload table under ``folder``."""
    return f"{folder}/{artifact}_uploads.parquet"


def upload_sort_key() -> Column:
    """Return a struct column that sorts in upload order."""
    return struct(*UPLOAD_ORDER)


def upload_hour() -> Column:
    """Return an upload's hourly bucket. Buckets follow upload order and stay small even for the busiest datasource."""
    return time_bucket("uploaded_at", HOUR)


def get_latest_uploads(uploads_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row in upload order for each combination of datasource and ``keys``.

    Partial aggregation drops superseded bodies before the shuffle, so even a hot key shuffles only one body per task.
    """
    group_cols = ["datasource", *keys]
    value_cols = [name for name in uploads_df.columns if name not in group_cols]
    latest = max_by(struct(*value_cols), upload_sort_key()).alias("latest")
    return uploads_df.groupBy(*group_cols).agg(latest).select(*group_cols, "latest.*")


@dataclass(frozen=True)
class UploadLog:
    """A folder that holds ``dataset_registry.parquet`` and one ``<artifact>_uploads.parquet`` per artifact."""

    spark: SparkSession
    folder: str
    received_before: datetime | None = None

    def as_of(self, cutoff: datetime) -> UploadLog:
        """Return a point-in-time view of the uploads received before ``cutoff``, using the current registry."""
        return replace(self, received_before=cutoff)

    @cached_property
    def registry(self) -> DataFrame:
        """The names of the datasets to read. May contain duplicates."""
        return read_registry(self.spark, f"{self.folder}/dataset_registry.parquet")

    def uploads(self, artifact: str) -> DataFrame:
        """Return all uploads of an artifact, including duplicates."""
        df = self.spark.read.schema(UPLOAD_SCHEMA).parquet(
            upload_table_path(self.folder, artifact)
        )
        return (
            df
            if self.received_before is None
            else df.filter(col("received_at") < self.received_before)
        )

    def labelled_uploads(self, *artifacts: str) -> DataFrame:
        """Union the ``uploads`` of several artifacts, adding an ``artifact`` column to identify each."""
        return reduce(
            DataFrame.union,
            (
                self.uploads(name).withColumn("artifact", lit(name))
                for name in artifacts
            ),
        )

    def uploads_since(self, cutoff: datetime, *artifacts: str) -> DataFrame:
        """Return the ``labelled_uploads`` received at or after ``cutoff``, which ``as_of(cutoff)`` excludes."""
        return self.labelled_uploads(*artifacts).filter(col("received_at") >= cutoff)

    def latest(self, artifact: str) -> DataFrame:
        """Return the latest upload for each datasource, including unregistered ones."""
        return get_latest_uploads(self.uploads(artifact))

    def documents(self, target: DeploymentTarget = DEFAULT_TARGET) -> Documents:
        """Return the current documents, with no fallback to an older upload if the latest is unreadable or deleted."""
        return Documents(self.registry, self.latest, target)

    def documents_then_and_now(
        self, cutoff: datetime, *artifacts: str
    ) -> tuple[Documents, Documents]:
        """Return the previous and current documents of datasets that uploaded any of ``artifacts`` since ``cutoff``."""
        updated_datasources_df = (
            self.uploads_since(cutoff, *artifacts).select("datasource").distinct()
        )
        registered_df = filter_to_registered(updated_datasources_df, self.registry)
        return Documents(registered_df, self.as_of(cutoff).latest), Documents(
            registered_df, self.latest
        )


def read_documents(spark: SparkSession, folder: str) -> Documents | RawLayer:
    """Read the live documents from the folder's ``RawLayer`` if it exists, otherwise from its ``UploadLog``."""
    raw_layer = RawLayer(spark, folder)
    return raw_layer if raw_layer.exists() else UploadLog(spark, folder).documents()


def read_compiled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the compiled model SQL files from each dataset's latest build. Newer files have a higher ``file_id``."""
    return spark.read.schema(COMPILED_FILE_SCHEMA).parquet(
        f"{folder}/compiled_files.parquet"
    )


def read_key_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the values that dataset builds profiled from their models' key columns."""
    return spark.read.schema(KEY_PROFILE_SCHEMA).parquet(
        f"{folder}/key_profiles.parquet"
    )
