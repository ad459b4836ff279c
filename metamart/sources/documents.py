"""Parsing of each registered dataset's manifest, catalog and descriptor."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    struct,
    to_variant_object,
    try_parse_json,
)

from metamart.functions.toml import toml_to_json
from metamart.functions.variant import get, parse_object
from metamart.session import map_concurrently, estimate_partitions, temporary_settings
from metamart.sources.descriptors import (
    DEFAULT_TARGET,
    DeploymentTarget,
    normalise_descriptors,
)
from metamart.sources.registry import filter_to_registered

MANIFEST = "manifest"
CATALOG = "catalog"
DESCRIPTOR = "descriptor"
ARTIFACTS = (MANIFEST, CATALOG, DESCRIPTOR)

# The top-level sections that the catalog reads from each JSON document.
SECTIONS = {
    MANIFEST: ("nodes", "sources", "parent_map", "metadata", "semantic_models"),
    CATALOG: ("nodes", "sources"),
}
_DOCUMENTS_PER_PARTITION = 2000
_STATE_EXPR = """
    case when body is null then 'deleted' when body = '' then 'empty'
    when document is null then 'unreadable' else 'ok' end
"""


def parse_bodies(files: DataFrame, artifact: str) -> DataFrame:
    """Parse ``body`` into a nullable ``document`` column and add ``state``: 'deleted', 'empty', 'unreadable' or 'ok'."""
    document = (
        try_parse_json(toml_to_json(col("body")))
        if artifact == DESCRIPTOR
        else _parse_json_document(artifact)
    )
    # Spark pushes filters down through a projection but not a generator, so explode ensures each body is parsed once.
    return files.withColumn("document", explode(array(document))).withColumn(
        "state", expr(_STATE_EXPR)
    )


def parse_readable_files(files: DataFrame, artifact: str) -> DataFrame:
    """Parse the files and keep those with state 'ok', replacing ``body`` with ``document``."""
    return parse_bodies(files, artifact).filter("state = 'ok'").drop("body", "state")


def to_raw_sections(documents_df: DataFrame, artifact: str) -> DataFrame:
    """Select ``datasource`` and one VARIANT column per document section, dropping other top-level keys."""
    sections = (
        get("document", name, "variant").alias(name) for name in SECTIONS[artifact]
    )
    return documents_df.select("datasource", *sections)


def from_raw_sections(raw_df: DataFrame) -> DataFrame:
    """Rebuild ``document`` from ``to_raw_sections`` output so that operators can use a raw table without reparsing."""
    sections = (name for name in raw_df.columns if name != "datasource")
    return raw_df.select(
        "datasource", to_variant_object(struct(*sections)).alias("document")
    )


class Documents:
    """The current documents of the registered datasets, independent of the underlying source.

    ``files`` takes an artifact and returns at most one ``(datasource, body)`` row per datasource. It is called lazily,
    only for the artifacts a job uses. A document is *live* if its datasource is registered and its state is 'ok'.
    """

    def __init__(
        self,
        registry: DataFrame,
        files: Callable[[str], DataFrame],
        target: DeploymentTarget = DEFAULT_TARGET,
    ):
        self.registry = registry.select("datasource")
        self._files = files
        self._target = target
        self._parsed: dict[str, DataFrame] = {}

    def parsed(self, artifact: str) -> DataFrame:
        """Return ``(datasource, state, document)`` for each registered datasource that has this artifact."""
        if artifact not in self._parsed:
            registered_df = filter_to_registered(self._files(artifact), self.registry)
            self._parsed[artifact] = parse_bodies(registered_df, artifact).select(
                "datasource", "state", "document"
            )
        return self._parsed[artifact]

    def live(self, artifact: str) -> DataFrame:
        """Return ``(datasource, document)`` for each live document."""
        return self.parsed(artifact).filter("state = 'ok'").drop("state")

    @cached_property
    def manifests(self) -> DataFrame:
        """The live manifests, which contain each dataset's declared metadata."""
        return self.live(MANIFEST)

    @cached_property
    def catalogs(self) -> DataFrame:
        """The live physical catalogs, which describe the objects in each dataset's database."""
        return self.live(CATALOG)

    @cached_property
    def descriptors(self) -> DataFrame:
        """The live descriptors as normalised records."""
        return normalise_descriptors(self.live(DESCRIPTOR), self._target)

    @contextmanager
    def cached(self, *artifacts: str) -> Iterator[None]:
        """Cache the parsed artifacts for the duration of the block. Lost partitions are recomputed."""
        spark = self.registry.sparkSession
        cache_settings = {
            "spark.sql.shuffle.partitions": str(
                estimate_partitions(self.registry, _DOCUMENTS_PER_PARTITION)
            ),
            # Keep batches small: each cached batch is held in a single buffer, and each row is a whole document.
            "spark.sql.inMemoryColumnarStorage.batchSize": "500",
        }
        with temporary_settings(spark, cache_settings):
            persisted_dfs = [
                df.persist() for df in map(self.parsed, artifacts) if not df.is_cached
            ]
        try:
            map_concurrently(spark, lambda df: df.count(), persisted_dfs)
            yield
        finally:
            for df in persisted_dfs:
                df.unpersist()


@cache
def _parse_json_document(artifact: str) -> Column:
    """Build the JSON parsing expression. Memoised because nearly every plan uses it and it takes hundreds of JVM calls."""
    document_label = concat(lit(f"the {artifact} of "), "datasource")
    return parse_object(
        col("body"), sorted({*SECTIONS[artifact], "metadata"}), document_label
    )
