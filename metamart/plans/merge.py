"""Incremental marts that recompute only the datasets whose documents changed."""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from metamart.distributed.joins import split_by_key_hash
from metamart.operators.nodes import nodes
from metamart.operators.search import build_keyed_search_entries
from metamart.operators.semantics import (
    aggregate_link_endpoints,
    join_link_endpoints,
    semantic_entities,
)
from metamart.schemas import MART_SCHEMAS, parse_schema
from metamart.sources.descriptors import normalise_descriptors
from metamart.sources.documents import DESCRIPTOR, MANIFEST, parse_readable_files
from metamart.sources.registry import filter_to_registered
from metamart.sources.uploads import get_latest_uploads, upload_sort_key
from metamart.storage.scratch import materialize
from metamart.storage.table import StoredTable

_PROVENANCE_SCHEMA = parse_schema("manifest_upload_id:long descriptor_upload_id:long")
# The nodes mart schema plus the ids of the uploads that each row was built from.
TRACKED_NODES_SCHEMA = StructType([*MART_SCHEMAS["mart_nodes"], *_PROVENANCE_SCHEMA])
_LATEST_UPLOADS_SCHEMA = parse_schema(
    "datasource artifact upload_id:long uploaded_at:timestamp body"
)
_LINK_ENDPOINT_SCHEMA = parse_schema(
    "datasource table_unique_id entity_name entity_type expr copies:long"
)


def build_tracked_nodes(
    manifest_uploads: DataFrame, descriptor_uploads: DataFrame
) -> DataFrame:
    """Build ``TRACKED_NODES_SCHEMA`` rows from each datasource's latest manifest and descriptor uploads."""

    def parse_with_provenance(uploads: DataFrame, artifact: str) -> DataFrame:
        upload_id_col = col("upload_id").alias(f"{artifact}_upload_id")
        return parse_readable_files(
            uploads.select("datasource", "body", upload_id_col), artifact
        )

    descriptors = normalise_descriptors(
        parse_with_provenance(descriptor_uploads, DESCRIPTOR)
    )
    return nodes(
        parse_with_provenance(manifest_uploads, MANIFEST),
        descriptors,
        *_PROVENANCE_SCHEMA.names,
    )


class IncrementalMart(ABC):
    """Base class for a mart stored in ``<folder>/mart``, with its latest processed uploads in ``<folder>/uploads``."""

    artifacts: tuple[str, ...]
    schema: StructType
    owners: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, f"{folder}/mart", self.schema, self.owners)
        self._latest = StoredTable(
            spark, f"{folder}/uploads", _LATEST_UPLOADS_SCHEMA, ["datasource"]
        )

    def merge(self, uploads: DataFrame, registry: DataFrame) -> DataFrame:
        """Merge labelled uploads, which may be out of order or duplicated, and return the changed datasources.

        Rows of datasets that are no longer registered are deleted. The upload state is committed last, so the merge is
        idempotent: rerunning an interrupted merge detects the same changes, and rerunning a completed one is a no-op.
        """
        processed = self._latest.read()
        incoming = uploads.filter(col("artifact").isin(*self.artifacts)).select(
            *_LATEST_UPLOADS_SCHEMA.names
        )
        # Change detection needs only the sort keys, so no bodies are read unless a dataset has changed.
        combined = processed.withColumn("is_known", lit(True)).union(
            incoming.withColumn("is_known", lit(False))
        )
        sort_key = struct(upload_sort_key(), "is_known")
        known_flags = (
            F.max(when(col("artifact") == artifact, sort_key))["is_known"]
            for artifact in self.artifacts
        )
        updated = (
            combined.groupBy("datasource")
            .agg(array_min(array(*known_flags)).alias("is_known"))
            .filter("not is_known")
        )
        deregistered = (
            processed.select("datasource")
            .join(registry, "datasource", "left_anti")
            .distinct()
        )
        changed = materialize(
            filter_to_registered(updated.select("datasource"), registry).union(
                deregistered
            )
        )
        if changed.isEmpty():
            return changed

        def get_latest_for_changed(df: DataFrame) -> DataFrame:
            # Deduplicating each artifact separately leaves the bodies partitioned by datasource, which is the join key.
            registered_changed = filter_to_registered(changed, registry)
            latest_dfs = (
                get_latest_uploads(df.filter(col("artifact") == artifact))
                for artifact in self.artifacts
            )
            return reduce(
                DataFrame.union,
                (
                    filter_to_registered(latest, registered_changed)
                    for latest in latest_dfs
                ),
            )

        if len(self.artifacts) == 1:
            # With a single artifact, a new upload is enough to rebuild its dataset, so the state can omit the bodies.
            latest, new_state = get_latest_for_changed(
                incoming
            ), get_latest_for_changed(
                incoming.withColumn("body", lit(None).cast("string"))
            )
        else:
            candidates, _ = split_by_key_hash(
                processed.union(incoming),
                ["datasource"],
                changed.select(xxhash64("datasource")),
            )
            latest = new_state = materialize(get_latest_for_changed(candidates))
        self._redo(changed, latest)
        self._latest.merge(new_state, remove=changed)
        return changed

    @abstractmethod
    def _redo(self, changed: DataFrame, latest: DataFrame) -> None:
        """Recompute and replace the rows of the changed datasources, given all their latest uploads."""


class IncrementalNodesMart(IncrementalMart):
    """Incremental nodes mart. A new manifest or descriptor replaces all of the dataset's rows."""

    artifacts = (MANIFEST, DESCRIPTOR)
    schema = TRACKED_NODES_SCHEMA
    owners = ("datasource",)

    def _redo(self, changed: DataFrame, latest: DataFrame) -> None:
        manifests, descriptors = (
            latest.filter(col("artifact") == artifact) for artifact in self.artifacts
        )
        self.table.merge(build_tracked_nodes(manifests, descriptors), remove=changed)


class IncrementalSearchEntriesMart(IncrementalMart):
    """Incremental search entries mart. Each entry includes its table id and source manifest upload id."""

    artifacts = (MANIFEST,)
    schema = StructType(
        [
            *MART_SCHEMAS["mart_search_entries"],
            *parse_schema("unique_id upload_id:long"),
        ]
    )
    owners = ("datasource",)

    def _redo(self, changed: DataFrame, latest: DataFrame) -> None:
        manifests = parse_readable_files(
            latest.select("datasource", "upload_id", "body"), MANIFEST
        )
        self.table.merge(
            build_keyed_search_entries(manifests, "upload_id"), remove=changed
        )


class IncrementalLinksMart(IncrementalMart):
    """Incremental entity links mart. Links between two unchanged datasets are not recomputed or rewritten."""

    artifacts = (MANIFEST,)
    schema = MART_SCHEMAS["mart_entity_links"]
    owners = ("from_datasource", "to_datasource")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ends = StoredTable(
            spark, f"{folder}/entities", _LINK_ENDPOINT_SCHEMA, ["datasource"]
        )

    def _redo(self, changed: DataFrame, latest: DataFrame) -> None:
        manifests = parse_readable_files(latest.select("datasource", "body"), MANIFEST)
        self._ends.merge(
            aggregate_link_endpoints(semantic_entities(manifests)), remove=changed
        )
        endpoints = materialize(
            self._ends.read().join(
                changed.withColumn("is_new", lit(True)), "datasource", "left"
            )
        )
        updated, unchanged = (
            endpoints.filter(condition).drop("is_new")
            for condition in ("is_new", "is_new is null")
        )
        self.table.merge(
            join_link_endpoints(updated, endpoints.drop("is_new")).union(
                join_link_endpoints(unchanged, updated)
            ),
            remove=changed,
        )
