"""Analyses of the join graph, in which tables are linked by shared entity names.

A name shared by n tables implies n(n-1) links, so these analyses use table-name pairs and never enumerate the links.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from metamart.distributed.graph import connected_components
from metamart.distributed.joins import lookup_join, tiled_join
from metamart.functions.text import fold
from metamart.operators.columns import COLUMN_KEY, extract_observed_columns
from metamart.operators.nodes import NODE_KEY
from metamart.storage.scratch import materialize


def entity_fanout(entities: DataFrame) -> DataFrame:
    """Return usage counts per entity name. ``link_count`` counts ordered pairs of entities in different tables."""
    per_table = (
        entities.filter("entity_name is not null")
        .groupBy("entity_name", "datasource", "table_unique_id")
        .agg(
            count("*").alias("entities"),
            count_if(col("entity_type") == "primary").alias("primaries"),
        )
    )
    total = F.sum("entities")
    return per_table.groupBy("entity_name").agg(
        total.alias("entity_count"),
        F.sum("primaries").alias("primary_count"),
        count("*").alias("table_count"),
        count_distinct("datasource").alias("datasource_count"),
        (total * total - F.sum(col("entities") * col("entities"))).alias("link_count"),
    )


def typed_key_columns(entities: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return entities that have a name and a table id, with the ``catalog_type`` of the column they reference."""
    return (
        entities.filter("entity_name is not null and table_unique_id is not null")
        .withColumnsRenamed({"table_unique_id": "unique_id", "expr": "column_name"})
        .select(*COLUMN_KEY, "entity_name", "entity_type")
        .join(extract_observed_columns(catalogs, "catalog_type"), COLUMN_KEY, "left")
    )


def foreign_key_joins(entities: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return joins from a foreign key to a primary or unique key, flagging whether the column types match."""
    key_columns = materialize(
        typed_key_columns(
            entities.filter("entity_type in ('foreign', 'primary', 'unique')"), catalogs
        )
        .select(
            "entity_name",
            *COLUMN_KEY,
            "catalog_type",
            (col("entity_type") == "foreign").alias("is_foreign"),
        )
        .distinct()
    )

    def select_side(prefix: str, condition: str) -> DataFrame:
        prefixed_columns = (
            f"{prefix}_{column}"
            for column in ("datasource", "unique_id", "column", "data_type")
        )
        return (
            key_columns.filter(condition)
            .drop("is_foreign")
            .toDF("entity_name", *prefixed_columns)
        )

    return (
        tiled_join(
            select_side("from", "is_foreign"),
            select_side("to", "not is_foreign"),
            ["entity_name"],
        )
        .filter("from_datasource != to_datasource or from_unique_id != to_unique_id")
        .select(
            "from_datasource",
            "from_unique_id",
            "from_column",
            "entity_name",
            "to_datasource",
            "to_unique_id",
            "to_column",
            "from_data_type",
            "to_data_type",
            (fold("from_data_type") == fold("to_data_type")).alias("types_match"),
        )
    )


def join_graph_components(entities: DataFrame) -> DataFrame:
    """Return each table's connected component: the tables it can be joined to through any chain of shared entities.

    The vertices are entity names, not tables: each table only adds edges between its smallest name and its other names.
    """
    min_name = F.min("entity_name").over(_table_window())
    memberships = materialize(
        _table_entity_pairs(entities).withColumn("vertex", min_name)
    )
    edges = (
        memberships.filter("entity_name != vertex")
        .select("vertex", "entity_name")
        .toDF("src", "dst")
    )
    tables = materialize(
        memberships.filter("entity_name = vertex")
        .join(connected_components(edges), "vertex", "left")
        .select(*NODE_KEY, coalesce("component", "vertex").alias("component"))
    )
    min_table_key = F.min(struct(*NODE_KEY))
    summaries = tables.groupBy("component").agg(
        min_table_key["datasource"].alias("component_datasource"),
        min_table_key["unique_id"].alias("component_unique_id"),
        count("*").alias("table_count"),
        count_distinct("datasource").alias("datasource_count"),
    )
    return lookup_join(tables, summaries, "component").drop("component")


def join_paths_to_hub(entities: DataFrame) -> DataFrame:
    """Return each table's hop count and first join on a shortest path to a table with the most widely used entity.

    A breadth-first search labels each entity name with the hop count of a path that starts by joining on it, and with
    the next table on that path. Only tables with multiple entity names can extend a path.
    """
    memberships = materialize(
        _table_entity_pairs(entities).withColumn(
            "names", count("*").over(_table_window())
        )
    )
    bridges = memberships.filter("names > 1")
    hub = materialize(
        memberships.groupBy("entity_name")
        .count()
        .orderBy(desc("count"), "entity_name")
        .limit(1)
    )
    null_table = lit(None).cast("struct<datasource:string,unique_id:string>")
    layers = [hub.select("entity_name", lit(0).alias("hops"), null_table.alias("next"))]
    while not layers[-1].isEmpty():
        reached_tables = bridges.join(layers[-1], "entity_name", "left_semi")
        # The graph is undirected, so any neighbor that was already visited is in one of the last two layers.
        visited = reduce(DataFrame.union, layers[-2:])
        neighbors = (
            bridges.join(reached_tables, NODE_KEY, "left_semi")
            .groupBy("entity_name")
            .agg(lit(len(layers)).alias("hops"), F.min(struct(*NODE_KEY)).alias("next"))
        )
        layers.append(materialize(neighbors.join(visited, "entity_name", "left_anti")))
        # After 2, 4, 8... hops, prune the names that were already expanded so that later iterations scan less data.
        if len(layers) > 2 and (len(layers) - 1).bit_count() == 1:
            bridges = materialize(
                bridges.join(
                    reduce(DataFrame.union, layers[:-1]), "entity_name", "left_anti"
                )
            )
    candidate_paths = memberships.join(
        reduce(DataFrame.union, layers), "entity_name", "left"
    )
    shortest_path = F.min(
        when(isnotnull("hops"), struct("hops", "entity_name", "next"))
    ).alias("best")
    return (
        candidate_paths.groupBy(*NODE_KEY)
        .agg(shortest_path)
        .select(
            *NODE_KEY,
            hub.select("entity_name").scalar().alias("hub_entity"),
            "best.hops",
            when(col("best.hops") > 0, col("best.entity_name")).alias("via_entity"),
            col("best.next.datasource").alias("next_datasource"),
            col("best.next.unique_id").alias("next_unique_id"),
        )
    )


def _table_window() -> WindowSpec:
    return Window.partitionBy(*NODE_KEY)


def _table_entity_pairs(entities: DataFrame) -> DataFrame:
    return (
        entities.select(
            "datasource", col("table_unique_id").alias("unique_id"), "entity_name"
        )
        .dropna()
        .distinct()
    )
