"""The serving store: the five tables read by the catalog website."""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from metamart.schemas import SERVING_TABLES, ServingTable
from metamart.storage.table import StoredTable

# Maximum number of rows per batch written to a serving store.
BATCH_SIZE = 200


class ServingStore(ABC):
    """Interface for publish destinations. Executors write rows directly to the store."""

    @abstractmethod
    def read(self, table: ServingTable) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it has never been loaded."""

    @abstractmethod
    def clear(self, table: ServingTable) -> None:
        """Truncate the table, creating it if it does not exist."""

    @abstractmethod
    def load(
        self, table: ServingTable, df: DataFrame, batch_size: int = BATCH_SIZE
    ) -> None:
        """Load ``df`` into a cleared table in batches of at most ``batch_size`` rows. Keys must be unique."""

    @abstractmethod
    def upsert(
        self,
        table: ServingTable,
        df: DataFrame,
        deletes_df: DataFrame,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        """Atomically upsert ``df`` by key and delete the keys in ``deletes_df``, in batches of up to ``batch_size``."""

    def keys(self) -> DataFrame:
        """Return ``(serving_table, datasource, row_key)`` for every row in the store."""
        key_dfs = (
            self.read(table).select(lit(table.name), "datasource", table.key)
            for table in SERVING_TABLES
        )
        return reduce(
            DataFrame.union,
            (df.toDF("serving_table", "datasource", "row_key") for df in key_dfs),
        )

    def row_counts(self) -> DataFrame:
        """Return ``(serving_table, datasource, row_count)`` for the store's current contents."""
        return (
            self.keys()
            .groupBy("serving_table", "datasource")
            .agg(count("*").alias("row_count"))
        )


class FileServingStore(ServingStore):
    """Serving store backed by Parquet files, with no database server required.

    Each batch is written as a row group, the unit that readers fetch, so small batches do not produce small files.
    """

    # Limits each file's footer, which lists its row groups, to a few megabytes.
    _BATCHES_PER_FILE = 2000

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, table: ServingTable) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/{table.name}", table.schema, owners=[table.key]
        )

    def read(self, table: ServingTable) -> DataFrame:
        return self.table(table).read()

    def clear(self, table: ServingTable) -> None:
        self.table(table).clear()

    def load(
        self, table: ServingTable, df: DataFrame, batch_size: int = BATCH_SIZE
    ) -> None:
        self.table(table).replace(df, **self._batches_of(batch_size))

    def upsert(
        self,
        table: ServingTable,
        df: DataFrame,
        deletes_df: DataFrame,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        stale_keys_df = df.select(table.key).union(deletes_df.select(table.key))
        self.table(table).merge(df, stale_keys_df, **self._batches_of(batch_size))

    def _batches_of(self, batch_size: int) -> dict[str, str]:
        return {
            "parquet.block.row.count.limit": str(batch_size),
            "maxRecordsPerFile": str(batch_size * self._BATCHES_PER_FILE),
        }
