"""Publish the stored marts to the serving store."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, xxhash64

from metamart.distributed.joins import split_by_key_hash
from metamart.operators import export
from metamart.operators.nodes import IS_MODEL, NODE_KEY
from metamart.schemas import (
    MART_SCHEMAS,
    SERVED_COLUMNS,
    SERVED_DATASETS,
    SERVED_NODES,
    SERVED_SCHEMAS,
    SERVED_SEMANTICS,
    ServingTable,
)
from metamart.session import map_concurrently
from metamart.storage.filesystem import empty_dataframe
from metamart.storage.marts import MartStore, MissingMartError
from metamart.storage.scratch import materialize, scratch_scope
from metamart.storage.serving import BATCH_SIZE, ServingStore
from metamart.storage.table import StoredTable

log = logging.getLogger(__name__)

# Marts read by the publish job. Only the last one is optional.
PUBLISHED_MARTS = (
    "mart_datasets",
    "mart_schemas",
    "mart_nodes",
    "mart_columns",
    "mart_column_semantics",
)


def serving_rows(marts: MartStore) -> dict[ServingTable, DataFrame]:
    """Return each serving table's rows before deduplication. Raises if the marts are not ready to publish."""
    marts.require_finished(PUBLISHED_MARTS)
    datasets, schemas, nodes, columns = map(marts.read, PUBLISHED_MARTS[:-1])
    try:
        semantics = marts.read("mart_column_semantics")
    except MissingMartError as error:
        log.warning("%s; publishing without column semantics", error)
        semantics = empty_dataframe(marts.spark, MART_SCHEMAS["mart_column_semantics"])
    return {
        SERVED_DATASETS: export.to_dataset_rows(datasets),
        SERVED_SCHEMAS: export.to_schema_rows(schemas),
        SERVED_NODES: export.to_node_rows(nodes),
        SERVED_COLUMNS: export.to_column_rows(_with_resource_type(columns, nodes)),
        SERVED_SEMANTICS: export.to_semantic_rows(semantics),
    }


def publish(
    marts: MartStore, serving: ServingStore, batch_size: int = BATCH_SIZE
) -> None:
    """Truncate all five serving tables and reload them with one row per key. Rerun the job if it is interrupted."""
    rows_by_table = serving_rows(marts)
    for table in rows_by_table:
        serving.clear(table)

    def load_table(table: ServingTable) -> None:
        with scratch_scope():
            serving.load(
                table, _deduplicate_by_key(rows_by_table[table], table), batch_size
            )

    map_concurrently(marts.spark, load_table, rows_by_table)


def dry_run(marts: MartStore, output: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Write the numbered statements equivalent to a publish to ``output`` for review, and read them back."""
    return StoredTable.save(export.statements(serving_rows(marts), batch_size), output)


def sync_table(
    serving: ServingStore,
    table: ServingTable,
    desired_rows: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Sync a serving table to ``desired_rows`` by applying only the changes, and return the ``diff_rows`` result."""
    changes = materialize(export.diff_rows(serving.read(table), desired_rows, table))
    if not changes.isEmpty():
        upserts = changes.filter("action != 'delete'").select(*table.schema.names)
        serving.upsert(table, upserts, changes.filter("action = 'delete'"), batch_size)
    return changes


def publish_changes(
    marts: MartStore, serving: ServingStore, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Produce the same result as ``publish`` with in-place updates, so readers never see a truncated table.

    Returns counts of the applied changes as ``(serving_table, action, row_count)``.
    """
    rows_by_table = serving_rows(marts)

    def update_table(table: ServingTable) -> DataFrame:
        changes = sync_table(
            serving,
            table,
            export.last_write_wins(rows_by_table[table], table),
            batch_size,
        )
        return changes.select(lit(table.name).alias("serving_table"), "action")

    applied_changes = reduce(
        DataFrame.union, map_concurrently(marts.spark, update_table, rows_by_table)
    )
    return applied_changes.groupBy("serving_table", "action").agg(
        count("*").alias("row_count")
    )


def _with_resource_type(columns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the node's ``resource_type`` to each column, skipping the shuffle where the key matches one model node only."""
    node_types = nodes.select(*NODE_KEY, "resource_type")
    column_node_keys = columns.select(*NODE_KEY, lit(True).alias("is_column"))
    is_irregular = f"count(is_column) > 0 and (count_if(is_column is null) != 1 or count_if({IS_MODEL}) != 1)"
    irregular_keys = (
        column_node_keys.unionByName(
            node_types.dropna(subset=NODE_KEY), allowMissingColumns=True
        )
        .groupBy(*NODE_KEY)
        .agg(expr(is_irregular).alias("is_irregular"))
        .filter("is_irregular")
    )
    columns_to_join, model_columns = split_by_key_hash(
        columns, NODE_KEY, irregular_keys.select(xxhash64(*NODE_KEY))
    )
    return model_columns.withColumn("resource_type", lit("model")).unionByName(
        columns_to_join.join(node_types, NODE_KEY)
    )


def _deduplicate_by_key(df: DataFrame, table: ServingTable) -> DataFrame:
    """Deduplicate stored rows with ``last_write_wins``, shuffling only the rows that may have a duplicate key."""
    duplicate_hashes = (
        df.groupBy(xxhash64(table.key)).count().filter("count > 1").drop("count")
    )
    possible_duplicates, unique_rows = split_by_key_hash(
        df, [table.key], duplicate_hashes
    )
    return unique_rows.union(export.last_write_wins(possible_duplicates, table))
