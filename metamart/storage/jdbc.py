"""JDBC implementation of the serving store."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64

from metamart.schemas import ServingTable, enforce_schema
from metamart.storage.filesystem import empty_dataframe
from metamart.storage.scratch import materialize
from metamart.storage.serving import BATCH_SIZE, ServingStore

log = logging.getLogger(__name__)

# Key column type for tables created by this store. Many databases cannot compare their unbounded text type.
KEY_TYPE = "VARCHAR(2000)"
MAX_LOAD_ATTEMPTS = 3

_KEYS_PER_RANGE = 32


class JdbcServingStore(ServingStore):
    """Serving store backed by a SQL database.

    The database must be reachable from all executors, and its JDBC driver must be on Spark's classpath.

    Values are bound as parameters, never interpolated into SQL. Executors write to a staging table with no primary key,
    so task retries are safe, and a single transaction then upserts into the target table. Existing tables keep their
    definition and indexes; missing tables are created with a primary key of type ``key_type``. At most ``connections``
    tasks access a table concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        key_type: str = KEY_TYPE,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.key_type = key_type

    def read(self, table: ServingTable) -> DataFrame:
        with self._transaction() as connection:
            if not _table_exists(connection, table.name):
                return empty_dataframe(self.spark, table.schema)
            quoted_key = _quote_identifier(connection, table.key)
        # Each predicate excludes all earlier ranges, so they partition the table under any database collation.
        bounds = self._key_bounds(table)
        lower_filters = [f"{quoted_key} >= '{bound}'" for bound in bounds]
        upper_filters = [f"{quoted_key} < '{bound}'" for bound in bounds]
        predicates = [
            " AND ".join([*lower_filters[:i], upper_filter])
            for i, upper_filter in enumerate([*upper_filters, "1 = 1"])
        ]
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self.properties
        )
        return df.select(
            *(col(field.name).cast(field.dataType) for field in table.schema)
        )

    def clear(self, table: ServingTable) -> None:
        self._create_if_missing(table)
        self._execute(f"DELETE FROM {table.name}")

    def load(
        self, table: ServingTable, df: DataFrame, batch_size: int = BATCH_SIZE
    ) -> None:
        self._create_if_missing(table)
        with self._staged(
            enforce_schema(df, table.schema), table.key, batch_size
        ) as upserts_table:
            self._replace_by_key(table, upserts_table)

    def upsert(
        self,
        table: ServingTable,
        df: DataFrame,
        deletes_df: DataFrame,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        self._create_if_missing(table)
        with (
            self._staged(
                enforce_schema(df, table.schema), table.key, batch_size
            ) as upserts_table,
            self._staged(
                deletes_df.select(table.key), table.key, batch_size
            ) as deletes_table,
        ):
            self._replace_by_key(table, upserts_table, deletes_table)

    def _key_bounds(self, table: ServingTable) -> list[str]:
        """Return sampled key prefixes that split the key index into even ranges. They need no SQL escaping."""
        keys_df = self.spark.read.jdbc(
            self.url, table.name, properties=self.properties
        ).select(table.key)
        sample_df = keys_df.orderBy(xxhash64(table.key)).limit(
            self.connections * _KEYS_PER_RANGE
        )
        prefixes = sorted(
            row[0]
            for row in sample_df.select(
                regexp_extract(table.key, r"\A[\w./]*", 0)
            ).collect()
        )
        return sorted(set(prefixes[_KEYS_PER_RANGE::_KEYS_PER_RANGE]) - {""})

    def _create_if_missing(self, table: ServingTable) -> None:
        with self._transaction() as connection:
            if _table_exists(connection, table.name):
                return
            quoted_key = _quote_identifier(connection, table.key)
        # Spark declares a literal column as NOT NULL, which a primary key requires.
        self._write(
            empty_dataframe(self.spark, table.schema).withColumn(table.key, lit("")),
            table.name,
            table.key,
            "error",
        )
        self._execute(f"ALTER TABLE {table.name} ADD PRIMARY KEY ({quoted_key})")

    def _replace_by_key(
        self, table: ServingTable, upserts_table: str, *deletes_tables: str
    ) -> None:
        with self._transaction() as connection:
            quoted_key = _quote_identifier(connection, table.key)
            columns = ", ".join(
                _quote_identifier(connection, name) for name in table.schema.names
            )
        delete_prefix = f"DELETE FROM {table.name} WHERE {quoted_key} IN"
        delete_statements = (
            f"{delete_prefix} (SELECT {quoted_key} FROM {staging_table})"
            for staging_table in (upserts_table, *deletes_tables)
        )
        self._execute(
            *delete_statements,
            f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {upserts_table}",
        )

    def _fill(
        self, df: DataFrame, table_name: str, key_column: str, batch_size: int
    ) -> None:
        """Load an empty staging table with exactly-once semantics.

        If an executor is lost just after a task commits, the task is retried and inserts duplicate rows. A row count
        check detects this, and the table is then cleared and reloaded.
        """
        materialized_df = materialize(df)
        expected_count = materialized_df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(materialized_df, table_name, key_column, "append", batch_size)
            if (actual_count := self._count(table_name)) == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d; loading it again",
                table_name,
                actual_count,
                expected_count,
            )
            self._execute(f"DELETE FROM {table_name}")
        raise RuntimeError(
            f"could not load {table_name} in {MAX_LOAD_ATTEMPTS} attempts"
        )

    def _write(
        self,
        df: DataFrame,
        table_name: str,
        key_column: str,
        mode: str,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        writer = df.write.options(
            batchsize=batch_size,
            numPartitions=self.connections,
            createTableColumnTypes=f"{key_column} {self.key_type}",
        )
        writer.jdbc(self.url, table_name, mode, self.properties)

    @contextmanager
    def _staged(self, df: DataFrame, key_column: str, batch_size: int) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name, and drop the table on exit."""
        staging_table = f"staged_{uuid.uuid4().hex[:16]}"
        self._write(
            empty_dataframe(self.spark, df.schema), staging_table, key_column, "error"
        )
        try:
            self._fill(df, staging_table, key_column, batch_size)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _count(self, table_name: str) -> int:
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table_name}"
            )
            result.next()
            return result.getLong(1)

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _table_exists(connection: JavaObject, table_name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = (
        table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
    )
    return metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    ).next()


def _quote_identifier(connection: JavaObject, column_name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column_name}{quote}"
