"""Analyses of effective licenses: inheritance, rollups, changes and upstream conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_distinct,
    grouping,
    isnull,
    lit,
    map_from_entries,
    nullif,
    size,
    struct,
    when,
    zeroifnull,
)

from metamart.analytics.lineage import published_model_ids
from metamart.distributed import walks
from metamart.operators.flatten import (
    materialize_sections,
    explode_materialized_section,
)
from metamart.operators.nodes import (
    INHERITED_COLUMNS,
    IS_PUBLISHED_MODEL,
    NODE,
    NODE_KEY,
    extract_nodes,
    inherit_attributes,
    add_node_index,
    extract_published_models,
)
from metamart.storage.scratch import materialize

NO_LICENSE, ALL = "(none)", "(all)"


def inherited_attributes(manifests: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Return each node's effective license and URLs, with the level at which each was defined."""
    resolved = inherit_attributes(
        extract_nodes(manifests, "schema_name", *INHERITED_COLUMNS), descriptors
    )
    return resolved.select(
        *NODE_KEY,
        *(column for name in INHERITED_COLUMNS for column in (name, f"{name}_level")),
    )


def published_table_licenses(manifests: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Return published tables with their effective license and their index among all of the dataset's nodes."""
    nodes = extract_nodes(
        manifests,
        "resource_type",
        "is_published",
        "schema_name",
        "name",
        "title",
        "license",
    )
    tables = inherit_attributes(
        add_node_index(nodes).filter(IS_PUBLISHED_MODEL), descriptors
    )
    return tables.select(
        *NODE_KEY, "schema_name", "name", "title", "license", "node_index"
    )


def license_rollup(manifests: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Count published tables and their columns per license and level, per license, and in total."""
    tables = _table_licenses(manifests, descriptors, "column_names").select(
        coalesce(nullif("license", lit("")), lit(NO_LICENSE)).alias("license"),
        "license_level",
        "datasource",
        size("column_names").alias("columns"),
    )
    # A rollup over empty input has no grand total row. This all-null row forces one without affecting any count.
    placeholder = manifests.sparkSession.range(0, 1, 1, 1).drop("id")
    scope = (
        when(isnull("license"), "total")
        .when(isnull("license_level"), "license")
        .otherwise("level")
    )
    return (
        tables.unionByName(placeholder, allowMissingColumns=True)
        .rollup("license", "license_level")
        .agg(
            grouping("license").alias("is_total"),
            count("datasource").alias("table_count"),
            zeroifnull(F.sum("columns")).alias("column_count"),
            count_distinct("datasource").alias("datasource_count"),
        )
        .filter("is_total = 1 or table_count > 0")
        .select(
            scope.alias("scope"),
            "license",
            "license_level",
            "table_count",
            "column_count",
            "datasource_count",
        )
        .fillna(ALL)
    )


def license_changes(
    previous_manifests: DataFrame,
    previous_descriptors: DataFrame,
    manifests: DataFrame,
    descriptors: DataFrame,
) -> DataFrame:
    """Return tables published in both snapshots whose license changed. A change of level alone is ignored."""

    def add_prefix(prefix: str, licenses: DataFrame) -> DataFrame:
        return licenses.withColumnsRenamed(
            {"license": f"{prefix}_license", "license_level": f"{prefix}_level"}
        )

    return (
        add_prefix("old", _table_licenses(previous_manifests, previous_descriptors))
        .join(add_prefix("new", _table_licenses(manifests, descriptors)), NODE_KEY)
        .filter("old_license is distinct from new_license")
        .select(*NODE_KEY, "old_license", "new_license", "old_level", "new_level")
    )


def upstream_license_conflicts(
    manifests: DataFrame, descriptors: DataFrame
) -> DataFrame:
    """Return one row per published table and differing upstream license, with the nearest ancestor that has it."""
    sections = materialize_sections(
        manifests,
        nodes=NODE.only("resource_type", "is_published", "schema_name", "license"),
    )
    resolved = inherit_attributes(
        explode_materialized_section(sections, "nodes"), descriptors
    )
    licenses = materialize(resolved.select(*NODE_KEY, "license"))
    # Each map is bounded by the number of nodes in a single manifest.
    license_by_id = map_from_entries(
        collect_list(struct("unique_id", "license"))
    ).alias("labels")
    labelled = sections.join(
        licenses.groupBy("datasource").agg(license_by_id), "datasource"
    )
    graphs = labelled.withColumn("starts", published_model_ids())
    return (
        walks.totals_by_label(graphs, upward=True)
        .toDF(
            *NODE_KEY,
            "upstream_license",
            "ancestor_count",
            "nearest_ancestor_id",
            "distance",
            "max_distance",
        )
        .join(licenses.hint("merge"), NODE_KEY)
        .filter("upstream_license != '' and license is distinct from upstream_license")
        .select(
            *NODE_KEY,
            "upstream_license",
            "license",
            "ancestor_count",
            "nearest_ancestor_id",
            "distance",
        )
    )


def _table_licenses(
    manifests: DataFrame, descriptors: DataFrame, *extra_columns: str
) -> DataFrame:
    return inherit_attributes(
        extract_published_models(manifests, "schema_name", "license", *extra_columns),
        descriptors,
    )
