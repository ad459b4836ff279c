"""Views for browsing the catalog: table pages, tag facets and a glossary of column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    try_parse_json,
    when,
)

from metamart.functions.collections import (
    unpivot_values,
    array_or_empty,
    present_elements,
)
from metamart.functions.text import fold, non_blank
from metamart.functions.variant import get
from metamart.operators.columns import (
    resolve_data_type,
    build_indexed_columns,
    match_declared_columns,
)
from metamart.operators.flatten import (
    materialize_sections,
    explode_materialized_section,
)
from metamart.operators.lineage import extract_distinct_edges
from metamart.operators.nodes import (
    IS_MODEL,
    IS_PUBLISHED_MODEL,
    NODE,
    NODE_KEY,
    inherit_attributes,
    extract_published_models,
)
from metamart.operators.search import table_href
from metamart.operators.semantics import SEMANTIC_MODEL, explode_members
from metamart.storage.scratch import materialize


def table_pages(
    manifests: DataFrame, catalogs: DataFrame, descriptors: DataFrame
) -> DataFrame:
    """Return one row per published table with its license, columns, parents, children and entities.

    Each collected array covers one table of one manifest, so its size is bounded by that manifest.
    """
    node_record = NODE.only(
        "resource_type", "is_published", "schema_name", "name", "title", "license"
    )
    sections = materialize_sections(
        manifests,
        nodes=node_record,
        semantic_models=SEMANTIC_MODEL.only("alias", "entities"),
    )
    nodes = explode_materialized_section(sections, "nodes")
    edges = extract_distinct_edges(sections)
    columns = (
        build_indexed_columns(manifests, catalogs)
        .groupBy(*NODE_KEY)
        .agg(
            sort_array(
                collect_list(struct("column_index", "column_name", "data_type"))
            ).alias("columns")
        )
    )
    entities = explode_members(
        explode_materialized_section(sections, "semantic_models")
    )
    list_items = (
        edges.select("datasource", "child_id", lit("parent_ids"), "parent_id")
        .union(edges.select("datasource", "parent_id", lit("child_ids"), "child_id"))
        .union(
            entities.select(
                "datasource", "table_unique_id", lit("entity_names"), "name"
            )
        )
        .toDF(*NODE_KEY, "list", "item")
    )
    list_names = ("parent_ids", "child_ids", "entity_names")
    lists_by_node = list_items.groupBy(*NODE_KEY).agg(
        *(
            sort_array(collect_set(when(col("list") == name, col("item")))).alias(name)
            for name in list_names
        )
    )
    return (
        inherit_attributes(nodes.filter(IS_PUBLISHED_MODEL), descriptors)
        .join(columns, NODE_KEY, "left")
        .join(lists_by_node, NODE_KEY, "left")
        .select(
            *NODE_KEY,
            "title",
            "license",
            table_href().alias("href"),
            array_or_empty("columns.column_name").alias("column_names"),
            array_or_empty("columns.data_type").alias("column_types"),
            *(array_or_empty(name).alias(name) for name in list_names),
        )
    )


def tag_facets(manifests: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Count datasets and published tables per tag, and find each tag's most frequently co-occurring tag."""
    dataset_tags = array_distinct(
        present_elements(get(try_parse_json("tags"), as_type="array<string>"))
    )
    datasets_by_tag = descriptors.select(explode(dataset_tags).alias("tag")).groupBy(
        "tag"
    )
    tables = materialize(
        extract_published_models(manifests, "tags").select(
            "datasource", array_sort(array_distinct("tags")).alias("tags")
        )
    )
    tables_by_tag = tables.select("datasource", explode("tags").alias("tag")).groupBy(
        "tag"
    )
    related_tags = (
        tables.groupBy("tags")
        .count()
        .withColumn("tag", explode("tags"))
        .withColumn("value", explode(array_remove("tags", col("tag"))))
        .groupBy("tag", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("tag")
        .agg(
            _mode_where(lit(True)).alias("related_tag"),
            F.max("count").alias("related_count"),
        )
    )
    table_counts = count("*").alias("table_count"), count_distinct("datasource").alias(
        "table_datasource_count"
    )
    return (
        datasets_by_tag.agg(count("*").alias("dataset_count"))
        .join(
            tables_by_tag.agg(*table_counts).join(related_tags, "tag", "left"),
            "tag",
            "full",
        )
        .fillna(0)
    )


def column_glossary(manifests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return usage counts and the most common type and title for each case-folded model column name."""
    attributes = unpivot_values(
        datasource="datasource",
        type=non_blank(fold(resolve_data_type())),
        title=non_blank(col("title")),
    )
    is_datasource, is_type, is_title = (
        col("fact") == name for name in ("datasource", "type", "title")
    )
    return (
        match_declared_columns(
            manifests, catalogs, ["title", "data_type"], of_node=["resource_type"]
        )
        .filter(IS_MODEL)
        .select(
            fold("column_name").alias("column_name"), attributes.alias("fact", "value")
        )
        .filter("value is not null")
        .groupBy("column_name", "fact", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(is_datasource, col("count"))).alias("column_count"),
            count_if(is_datasource).alias("datasource_count"),
            count_if(is_type).alias("type_count"),
            _mode_where(is_type).alias("usual_type"),
            _mode_where(is_title).alias("usual_title"),
        )
    )


def _mode_where(condition: Column) -> Column:
    """Return the ``value`` with the highest ``count`` among a group's matching rows; the smallest value breaks ties."""
    return F.min(when(condition, struct(-col("count"), "value")))["value"]
