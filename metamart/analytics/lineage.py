"""Lineage analyses within each dataset. Paths can pass through ids of any kind, including unknown ones."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    when,
    zeroifnull,
)

from metamart.distributed import walks
from metamart.functions.collections import unpivot_values
from metamart.operators.columns import (
    PHYSICAL_COLUMN,
    build_column_map,
    join_column_maps,
)
from metamart.operators.flatten import (
    join_documents,
    materialize_sections,
    explode_materialized_section,
    extract_parent_map,
)
from metamart.operators.lineage import SOURCE, extract_distinct_edges
from metamart.operators.nodes import IS_MODEL, NODE, NODE_KEY, is_published_model
from metamart.storage.scratch import materialize


def published_model_ids() -> Column:
    """Return the ids of the published models in a materialized ``nodes`` section."""
    return F.filter("nodes", is_published_model)["unique_id"]


def lineage_nodes(manifests: DataFrame) -> DataFrame:
    """Return the vertices of each lineage graph, with their kind and distinct parent and child counts."""
    sections = materialize_sections(
        manifests, nodes=NODE.only("resource_type", "name"), sources=SOURCE.only("name")
    )
    endpoints = unpivot_values(child="child_id", parent="parent_id").alias(
        "role", "unique_id"
    )
    occurrences = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            explode_materialized_section(sections, "nodes").withColumn(
                "role", lit("node")
            ),
            explode_materialized_section(sections, "sources").withColumn(
                "role", lit("source")
            ),
            extract_distinct_edges(sections).select("datasource", endpoints),
        ],
    )
    role = col("role")
    # 'node' sorts before 'source', so an id that is both counts as a node.
    declaration = F.min(
        when(role.isin("node", "source"), struct("role", "resource_type", "name"))
    )
    return occurrences.groupBy(*NODE_KEY).agg(
        coalesce(declaration["role"], lit("unknown")).alias("kind"),
        declaration["resource_type"].alias("resource_type"),
        declaration["name"].alias("name"),
        count_if(role == "child").alias("parent_count"),
        count_if(role == "parent").alias("child_count"),
    )


def lineage_closure(manifests: DataFrame) -> DataFrame:
    """Return the transitive closure: every id paired with each of its ancestors and their shortest-path distance."""
    graphs = manifests.select("datasource", extract_parent_map().alias("parents"))
    ancestors = walks.find_ancestors(graphs.withColumn("starts", map_keys("parents")))
    return ancestors.withColumnsRenamed(
        {"start_id": "unique_id", "reached_id": "ancestor_id"}
    )


def lineage_build_levels(manifests: DataFrame) -> DataFrame:
    """Return each node's topological level. Nodes in or downstream of a cycle are ``blocked`` and have a null level."""
    sections = materialize_sections(manifests, nodes=NODE.only())
    levels = walks.topological_levels(sections).withColumn("has_parents", lit(True))
    level = when(col("has_parents"), col("level")).otherwise(0)
    nodes = explode_materialized_section(sections, "nodes").join(
        levels, NODE_KEY, "left"
    )
    return nodes.select(
        *NODE_KEY, level.alias("build_level"), level.isNull().alias("blocked")
    )


def lineage_cycles(manifests: DataFrame) -> DataFrame:
    """Return the ids that are part of a dependency cycle, grouped by strongly connected component."""
    return walks.find_cycles(
        manifests.select("datasource", extract_parent_map().alias("parents"))
    )


def source_impact(manifests: DataFrame) -> DataFrame:
    """Count the models, published tables and tests downstream of each raw source, at any depth."""
    sections = materialize_sections(
        manifests,
        nodes=NODE.only("resource_type", "is_published"),
        sources=SOURCE.only(),
    )
    impact = _count_downstream_models(
        sections.withColumn("starts", col("sources.unique_id"))
    )
    return (
        explode_materialized_section(sections, "sources")
        .join(impact, NODE_KEY, "left")
        .fillna(0)
    )


def unused_models(manifests: DataFrame) -> DataFrame:
    """Return the models that are neither published nor upstream of a published model."""
    sections = materialize_sections(
        manifests,
        nodes=NODE.only("resource_type", "is_published", "name", "materialized"),
    )
    published_ancestors = walks.find_ancestors_of_any(
        sections.withColumn("starts", published_model_ids())
    )
    child_counts = (
        extract_distinct_edges(sections)
        .groupBy("datasource", col("parent_id").alias("unique_id"))
        .count()
    )
    return (
        explode_materialized_section(sections, "nodes")
        .filter(f"{IS_MODEL} and not is_published")
        .join(published_ancestors, NODE_KEY, "left_anti")
        .join(child_counts, NODE_KEY, "left")
        .select(
            *NODE_KEY, "name", "materialized", zeroifnull("count").alias("child_count")
        )
    )


def breaking_changes(previous_catalogs: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return tables with dropped or retyped columns, for datasets that have a catalog in both snapshots."""
    types = build_column_map(PHYSICAL_COLUMN.only("catalog_type"))
    pairs = join_documents(
        previous_catalogs.select("datasource", types.alias("left")),
        catalogs.select("datasource", types.alias("right")),
    )
    changed_columns = join_column_maps(pairs).filter(
        "left is not null and left is distinct from right"
    )
    return changed_columns.groupBy(*NODE_KEY).agg(
        count_if(isnull("right")).alias("dropped_columns"),
        count("right").alias("retyped_columns"),
    )


def downstream_impact(changed_tables: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add counts of downstream models and downstream published models to each ``(datasource, unique_id)`` row."""
    changed_tables = materialize(changed_tables)
    affected_manifests = manifests.join(changed_tables, "datasource", "left_semi")
    sections = materialize_sections(
        affected_manifests, nodes=NODE.only("resource_type", "is_published")
    )
    # Each list contains ids from a single document, so its size is bounded by that document.
    start_ids = changed_tables.groupBy("datasource").agg(
        collect_list("unique_id").alias("starts")
    )
    impact = _count_downstream_models(sections.join(start_ids, "datasource"))
    return changed_tables.join(impact, NODE_KEY, "left").select(
        *changed_tables.columns,
        zeroifnull("model_count").alias("downstream_models"),
        zeroifnull("published_count").alias("downstream_published"),
    )


def _count_downstream_models(graphs: DataFrame) -> DataFrame:
    def to_label_entry(node: Column) -> Column:
        resource_type = node["resource_type"]
        label = when(is_published_model(node), "published").when(
            resource_type.isin("model", "test"), resource_type
        )
        return struct(node["unique_id"], label)

    def count_by_labels(*labels: str) -> Column:
        return F.sum(when(col("label").isin(*labels), col("id_count")).otherwise(0))

    label_by_id = map_from_entries(transform("nodes", to_label_entry))
    totals = walks.totals_by_label(
        graphs.withColumn("labels", label_by_id), upward=False
    )
    return totals.groupBy("datasource", col("start_id").alias("unique_id")).agg(
        count_by_labels("model", "published").alias("model_count"),
        count_by_labels("published").alias("published_count"),
        count_by_labels("test").alias("test_count"),
        F.max("max_distance").alias("max_distance"),
    )
