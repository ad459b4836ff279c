"""The raw layer, which stores parsed live documents for reuse by later builds and queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from metamart.schemas import parse_schema
from metamart.sources.descriptors import RECORD_SCHEMA
from metamart.sources.documents import (
    CATALOG,
    DESCRIPTOR,
    MANIFEST,
    SECTIONS,
    from_raw_sections,
)
from metamart.storage.journal import SUCCEEDED, Journal
from metamart.storage.table import StoredTable

RAW_TABLES = {
    MANIFEST: "raw_manifests",
    CATALOG: "raw_catalogs",
    DESCRIPTOR: "raw_descriptors",
}

_SCHEMAS = {
    MANIFEST: parse_schema(
        "datasource" + "".join(f" {section}:variant" for section in SECTIONS[MANIFEST])
    ),
    CATALOG: parse_schema(
        "datasource" + "".join(f" {section}:variant" for section in SECTIONS[CATALOG])
    ),
    DESCRIPTOR: parse_schema(" ".join(RECORD_SCHEMA.names)),
}


class IncompleteRawLayerError(RuntimeError):
    """Raised when the raw tables were never written or the last load did not complete."""


class RawLayer:
    """The three ``RAW_TABLES`` and their registry under ``path``. Operators can use it in place of ``Documents``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.journal = Journal(spark, f"{path}/_loads", tuple(RAW_TABLES))
        self.registry_table = StoredTable(
            spark, f"{path}/registry", parse_schema("datasource")
        )

    def exists(self) -> bool:
        return self.journal.status() is not None

    def table(self, artifact: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/{RAW_TABLES[artifact]}", _SCHEMAS[artifact]
        )

    @cached_property
    def registry(self) -> DataFrame:
        return self._read(self.registry_table)

    @cached_property
    def manifests(self) -> DataFrame:
        return self._documents(MANIFEST)

    @cached_property
    def catalogs(self) -> DataFrame:
        return self._documents(CATALOG)

    @cached_property
    def descriptors(self) -> DataFrame:
        return self._read(self.table(DESCRIPTOR))

    def _documents(self, artifact: str) -> DataFrame:
        # The explode acts as an optimizer barrier, so each document is assembled once rather than per field access.
        documents_df = from_raw_sections(self._read(self.table(artifact)))
        return documents_df.withColumn("document", explode(array("document")))

    def _read(self, table: StoredTable) -> DataFrame:
        if self.journal.status() != SUCCEEDED:
            raise IncompleteRawLayerError(
                f"the raw tables in {self.path} are not complete; store them again"
            )
        return table.read()
