"""The mart store: ten schema-validated tables and a journal of the builds that wrote them."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from metamart.schemas import MART_SCHEMAS
from metamart.storage.journal import SUCCEEDED, Journal
from metamart.storage.table import StoredTable

# The column that identifies a row's owning datasource in each mart. Links are owned by the datasource they start from.
OWNER_COLUMNS = dict.fromkeys(MART_SCHEMAS, "datasource") | {
    "mart_entity_links": "from_datasource"
}


class IncompleteBuildError(RuntimeError):
    """Raised when a build did not finish, so the marts may come from different builds."""


class MissingMartError(LookupError):
    """Raised when a mart has never been written to this store."""


class MartStore:
    """Stores each mart as a ``StoredTable`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.journal = Journal(spark, f"{path}/_builds", tuple(MART_SCHEMAS))

    def table(self, mart: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{mart}", MART_SCHEMAS[mart])

    def replace(self, mart: str, df: DataFrame) -> None:
        """Overwrite a mart. Raises ``SchemaMismatchError`` without writing if ``df`` does not match its schema."""
        self.table(mart).replace(df)

    def read(self, mart: str) -> DataFrame:
        """Read a mart with its declared schema."""
        table = self.table(mart)
        if not table.version():
            raise MissingMartError(f"{mart} is not in {self.path}")
        return table.read()

    def row_counts(self) -> DataFrame:
        """Return ``(mart, datasource, row_count)``, grouping each mart by its column in ``OWNER_COLUMNS``."""
        mart_dfs = (
            self.read(mart).select(
                lit(mart).alias("mart"), col(owner_column).alias("datasource")
            )
            for mart, owner_column in OWNER_COLUMNS.items()
        )
        return (
            reduce(DataFrame.union, mart_dfs)
            .groupBy("mart", "datasource")
            .agg(count("*").alias("row_count"))
        )

    def last_build(self, marts: Collection[str] | None = None) -> str | None:
        """Return the ``Journal.status`` of the given marts (default: all), ignoring builds of other marts."""
        return self.journal.status(marts)

    def require_finished(self, marts: Collection[str]) -> None:
        """Raise ``IncompleteBuildError`` if the last build of any of these marts did not finish."""
        if (status := self.last_build(marts)) not in (None, SUCCEEDED):
            raise IncompleteBuildError(
                f"a build of {self.path} is marked as {status}; run it again before using its marts"
            )
