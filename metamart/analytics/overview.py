"""Summaries of a job's stored output and its changes from the previous state."""

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
    size,
    xxhash64,
)

from metamart.functions.variant import get, key_count
from metamart.operators.nodes import NODE
from metamart.schemas import (
    MART_SCHEMAS,
    SERVED_COLUMNS,
    SERVED_DATASETS,
    SERVED_NODES,
    SERVED_SCHEMAS,
    SERVED_SEMANTICS,
    SERVING_TABLES,
)
from metamart.sources.documents import MANIFEST
from metamart.storage.serving import ServingStore


def section_sizes(raw_df: DataFrame, artifact: str) -> DataFrame:
    """Count each raw document's entries per section, adding run metadata (manifests) or a column count (catalogs)."""
    common_counts = [
        key_count("nodes").alias("node_count"),
        key_count("sources").alias("source_count"),
    ]
    if artifact == MANIFEST:
        return raw_df.select(
            "datasource",
            *(
                get("metadata", name).alias(name)
                for name in ("dbt_version", "invocation_id")
            ),
            *common_counts,
            key_count("parent_map").alias("parent_map_count"),
            key_count("semantic_models").alias("semantic_model_count"),
        )
    node_record = NODE.only("column_names")
    nodes = node_record.structs(get("nodes", as_type=node_record.map_type), "unique_id")
    column_count = size(flatten(nodes["column_names"])).cast("long")
    return raw_df.select(
        "datasource", *common_counts, column_count.alias("column_count")
    )


def served_datasets(serving: ServingStore) -> DataFrame:
    """Return each served dataset with its row counts in the other serving tables."""
    tables_by_metric = {
        "schema_count": serving.read(SERVED_SCHEMAS),
        "model_count": serving.read(SERVED_NODES),
        "published_count": serving.read(SERVED_NODES).filter("is_published = 1"),
        "column_count": serving.read(SERVED_COLUMNS),
        "semantic_count": serving.read(SERVED_SEMANTICS),
    }
    summary = serving.read(SERVED_DATASETS).select(
        "datasource", "title", "ducklake_url", "dbt_version"
    )
    for metric, df in tables_by_metric.items():
        summary = summary.join(
            df.groupBy("datasource").agg(count("*").alias(metric)), "datasource", "left"
        )
    return summary.fillna(0)


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts and datasources per mart between two results of ``MartStore.row_counts``."""
    join_keys = ["mart", "datasource"]
    changes = (
        before.toDF(*join_keys, "before")
        .join(after.toDF(*join_keys, "after"), join_keys, "full")
        .groupBy("mart")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            count_if(isnull("after")).alias("datasources_removed"),
            count_if(isnull("before")).alias("datasources_added"),
        )
    )
    return _fill_missing_tables(changes, list(MART_SCHEMAS))


def link_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the distinct links before, added, removed and after for each entity name.

    Links far outnumber all other rows, so only a 128-bit hash of each is shuffled.
    """
    hash_inputs = [column for name in before.columns for column in (isnull(name), name)]
    combined = before.withColumn("is_after", lit(False)).union(
        after.withColumn("is_after", lit(True))
    )
    in_before, in_after = col("was"), col("now")
    return (
        combined.groupBy(
            "entity_name", *(xxhash64(lit(seed), *hash_inputs) for seed in (1, 2))
        )
        .agg((~F.min("is_after")).alias("was"), F.max("is_after").alias("now"))
        .groupBy("entity_name")
        .agg(
            count_if(in_before).alias("links_before"),
            count_if(in_after & ~in_before).alias("links_added"),
            count_if(in_before & ~in_after).alias("links_removed"),
            count_if(in_after).alias("links_after"),
        )
    )


def served_key_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare keys and row counts per serving table between two results of ``ServingStore.keys``."""
    combined = before.withColumn("is_after", lit(False)).union(
        after.withColumn("is_after", lit(True))
    )
    in_before = col("before") > 0
    in_after = col("after") > 0
    changes = (
        combined.groupBy("serving_table", "row_key")
        .agg(
            count_if(~col("is_after")).alias("before"),
            count_if("is_after").alias("after"),
        )
        .groupBy("serving_table")
        .agg(
            count_if(in_before & in_after).alias("keys_kept"),
            count_if(~in_before).alias("keys_added"),
            count_if(~in_after).alias("keys_removed"),
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
        )
    )
    return _fill_missing_tables(changes, [table.name for table in SERVING_TABLES])


def _fill_missing_tables(counts: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Return one row per table name, with zeros for tables missing from ``counts``, whose first column is the name."""
    name_column = counts.columns[0]
    all_tables = counts.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(table_names))).alias(name_column)
    )
    return all_tables.join(counts, name_column, "left").fillna(0)


def table_sizes(*tables: tuple[str, str, DataFrame]) -> DataFrame:
    """Count rows and distinct datasources for each ``(layer, table_name, single-column DataFrame of datasources)``."""
    sizes = (
        datasources.toDF("owner").agg(
            lit(layer).alias("layer"),
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("owner").alias("datasource_count"),
        )
        for layer, table_name, datasources in tables
    )
    return reduce(DataFrame.union, sizes)
