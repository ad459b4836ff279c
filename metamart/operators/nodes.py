"""Nodes: the models, tests, seeds, snapshots and operations that a manifest declares."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    nullif,
    row_number,
    struct,
    try_element_at,
    when,
)

from metamart.functions.collections import keys, present_elements
from metamart.functions.text import fold, or_empty, trim_spaces
from metamart.functions.variant import (
    KEYS_ONLY_SCHEMA,
    Field,
    Record,
    exact_text,
    raw_json_field,
)
from metamart.operators.datasets import parse_schema_entries
from metamart.operators.flatten import join_documents, explode_section
from metamart.schemas import MART_SCHEMAS
from metamart.sources.descriptors import RECORD_SCHEMA

NODE_KEY = ["datasource", "unique_id"]

# Accepted values of a boolean flag, after case folding.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")
# Columns that a node inherits from its schema or dataset unless it overrides them.
INHERITED_COLUMNS = ("license", "license_url", "source_url")

# SQL predicates on the ``resource_type`` and ``is_published`` columns.
IS_MODEL = "resource_type = 'model'"
IS_PUBLISHED_MODEL = "resource_type = 'model' and is_published"


def _is_true(flag: Column) -> Column:
    return coalesce(fold(exact_text(flag)).isin(*TRUE_VALUES), lit(False))


NODE = Record(
    resource_type=Field("resource_type"),
    name=Field("name"),
    schema_name=Field("schema"),
    database=Field("database"),
    alias=Field("alias"),
    description=Field("description"),
    materialized=Field("config.materialized"),
    access=Field("access"),
    file_path=Field("original_file_path"),
    title=Field("meta.title", finish=or_empty),
    is_published=Field("meta.published", "variant", _is_true),
    license=Field("meta.license"),
    license_url=Field("meta.license_url"),
    source_url=Field("meta.source_url"),
    tags=Field("meta.tags", "array<string>", present_elements),
    tags_json=raw_json_field("meta.tags"),
    meta_json=raw_json_field("meta"),
    config_json=raw_json_field("config"),
    depends_on_json=raw_json_field("depends_on"),
    refs_json=raw_json_field("refs"),
    sources_json=raw_json_field("sources"),
    fqn_json=raw_json_field("fqn"),
    compiled_code=Field("compiled_code", finish=trim_spaces),
    column_names=Field("columns", KEYS_ONLY_SCHEMA, keys),
)


def is_model(node: Column) -> Column:
    """Return the ``IS_MODEL`` predicate for a node struct."""
    return node["resource_type"] == "model"


def is_published_model(node: Column) -> Column:
    """Return the ``IS_PUBLISHED_MODEL`` predicate for a node struct."""
    return is_model(node) & node["is_published"]


def extract_nodes(
    manifests: DataFrame, *names: str, **extra_fields: Field
) -> DataFrame:
    """Return one row per node with the requested ``NODE`` fields, as declared in the manifest."""
    return explode_section(manifests, "nodes", NODE.only(*names, **extra_fields))


def extract_published_models(
    manifests: DataFrame, *names: str, **extra_fields: Field
) -> DataFrame:
    """Return the ``extract_nodes`` rows for published models, which are the tables shown in the catalog."""
    all_nodes = extract_nodes(
        manifests, "resource_type", "is_published", *names, **extra_fields
    )
    return all_nodes.filter(IS_PUBLISHED_MODEL).drop("resource_type", "is_published")


def inherit_attributes(nodes: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Resolve the ``INHERITED_COLUMNS`` present in ``nodes``, adding ``<column>_level`` to record each value's origin.

    The node's own value takes precedence unless it is null or ''. Next is the descriptor's entry for the node's schema,
    where '' counts as an explicit override, and last is the dataset's value. Without a descriptor the level is 'none'.
    Descriptor columns beyond the twelve ``RECORD_SCHEMA`` fields are passed through.
    """
    inherited_cols = [name for name in INHERITED_COLUMNS if name in nodes.columns]
    passthrough_cols = [
        name for name in descriptors.columns if name not in RECORD_SCHEMA.names
    ]
    defaults = descriptors.select(
        "datasource",
        *passthrough_cols,
        struct(*inherited_cols).alias("_dataset"),
        parse_schema_entries(*inherited_cols).alias("_schemas"),
    )
    schema_defaults = try_element_at("_schemas", "schema_name")
    resolved_cols = {}
    for name in inherited_cols:
        values_by_level = {
            "node": nullif(name, lit("")),
            "schema": schema_defaults[name],
            "dataset": col(f"_dataset.{name}"),
        }
        non_null_levels = (
            when(value.isNotNull(), level) for level, value in values_by_level.items()
        )
        resolved_cols[name] = coalesce(*values_by_level.values())
        resolved_cols[f"{name}_level"] = coalesce(*non_null_levels, lit("none"))
    return (
        join_documents(nodes, defaults, "left")
        .withColumns(resolved_cols)
        .drop("_dataset", "_schemas")
    )


def add_node_index(nodes: DataFrame) -> DataFrame:
    """Add ``node_index``, the row number within the dataset. Each window partition holds only one manifest's nodes."""
    window = Window.partitionBy("datasource").orderBy(
        asc_nulls_last("schema_name"), asc_nulls_last("name"), "unique_id"
    )
    return nodes.withColumn("node_index", row_number().over(window))


def nodes(
    manifests: DataFrame, descriptors: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per node of any type, with inherited licenses, a stable index and ``passthrough_cols``."""
    mart_cols = MART_SCHEMAS["mart_nodes"].names
    declared_fields = [
        name for name in mart_cols if name not in (*NODE_KEY, "node_index")
    ]
    return inherit_attributes(
        add_node_index(extract_nodes(manifests, *declared_fields)), descriptors
    ).select(*mart_cols, *passthrough_cols)
