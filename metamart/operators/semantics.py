"""Semantic models, their members, and the join graph formed by shared entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    when,
)

from metamart.distributed.joins import tiled_join
from metamart.functions.collections import unpivot_values
from metamart.functions.text import or_empty
from metamart.functions.variant import Field, Record, raw_json_field
from metamart.operators.flatten import explode_section
from metamart.schemas import MART_SCHEMAS
from metamart.storage.scratch import materialize

# Maps each member role to the semantic model field that lists those members.
MEMBER_LISTS_BY_ROLE = {
    "entity": "entities",
    "dimension": "dimensions",
    "measure": "measures",
}
# Matches an expression that is a plain column name: a bare ASCII identifier.
IDENTIFIER_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]*\z"

MEMBER = Record(
    name=Field("name"),
    type=Field("type"),
    agg=Field("agg"),
    expr=Field("expr"),
    description=Field("description", finish=or_empty),
)
SEMANTIC_MODEL = Record(
    name=Field("name"),
    alias=Field("node_relation.alias"),
    schema_name=Field("node_relation.schema_name"),
    database=Field("node_relation.database"),
    description=Field("description"),
    **{
        f"{list_name}_json": raw_json_field(list_name)
        for list_name in MEMBER_LISTS_BY_ROLE.values()
    },
    **{
        list_name: Field(list_name, MEMBER.array_type)
        for list_name in MEMBER_LISTS_BY_ROLE.values()
    },
)


def table_id() -> Column:
    """Return the id of a semantic model's table. It is derived from ``alias``, so it may not match any node."""
    return concat(lit("model."), "datasource", lit("."), "alias")


def semantic_models(manifests: DataFrame) -> DataFrame:
    """Return one row per semantic model, with its member lists as JSON strings."""
    mart_cols = MART_SCHEMAS["mart_semantic_models"].names
    declared_fields = [
        name
        for name in mart_cols
        if name not in ("datasource", "unique_id", "table_unique_id")
    ]
    models = explode_section(
        manifests, "semantic_models", SEMANTIC_MODEL.only(*declared_fields)
    )
    return models.withColumn("table_unique_id", table_id()).select(*mart_cols)


def explode_members(models: DataFrame) -> DataFrame:
    """Explode the member lists present in the ``SEMANTIC_MODEL`` rows into one row per member, keeping duplicates."""
    list_cols_by_role = {
        role: name
        for role, name in MEMBER_LISTS_BY_ROLE.items()
        if name in models.columns
    }
    key_cols = ("datasource", "semantic_model_unique_id", "table_unique_id")
    return (
        models.withColumns(
            {
                "semantic_model_unique_id": col("unique_id"),
                "table_unique_id": table_id(),
            }
        )
        .select(*key_cols, unpivot_values(**list_cols_by_role).alias("role", "members"))
        .select(*key_cols, "role", explode("members").alias("member"))
        .select(*key_cols, "role", *MEMBER.columns(col("member")))
        .withColumn("expr", coalesce("expr", "name"))
    )


def members(manifests: DataFrame, *roles: str) -> DataFrame:
    """Extract the members with the given roles in a single pass over the manifests."""
    record = SEMANTIC_MODEL.only(
        "alias", *(MEMBER_LISTS_BY_ROLE[role] for role in roles)
    )
    return explode_members(explode_section(manifests, "semantic_models", record))


def semantic_entities(manifests: DataFrame) -> DataFrame:
    """Return one row per entity, a join key between tables."""
    renames = {"name": "entity_name", "type": "entity_type"}
    return members(manifests, "entity").drop("role", "agg").withColumnsRenamed(renames)


def semantic_dimensions(manifests: DataFrame) -> DataFrame:
    """Return one row per dimension, an attribute to group by."""
    renames = {"name": "dimension_name", "type": "dimension_type"}
    return (
        members(manifests, "dimension").drop("role", "agg").withColumnsRenamed(renames)
    )


def semantic_measures(manifests: DataFrame) -> DataFrame:
    """Return one row per measure. ``agg`` is only a label; no aggregation is evaluated."""
    return (
        members(manifests, "measure")
        .drop("role", "type")
        .withColumnRenamed("name", "measure_name")
    )


def to_column_roles(member_rows: DataFrame) -> DataFrame:
    """Key members by their table, setting ``column_name`` where the expression is a plain column name."""
    is_measure = col("role") == "measure"
    expr = col("expr")
    return member_rows.select(
        "datasource",
        col("table_unique_id").alias("unique_id"),
        when(expr.rlike(IDENTIFIER_PATTERN), expr).alias("column_name"),
        col("role").alias("semantic_role"),
        col("name").alias("semantic_name"),
        when(~is_measure, col("type")).alias("semantic_type"),
        when(is_measure, col("agg")).alias("agg"),
        "description",
    )


def column_semantics(manifests: DataFrame) -> DataFrame:
    """Return the ``to_column_roles`` rows for all entities, dimensions and measures."""
    return to_column_roles(members(manifests, *MEMBER_LISTS_BY_ROLE))


def aggregate_link_endpoints(entities: DataFrame) -> DataFrame:
    """Deduplicate entities with a non-null name, recording each one's occurrence count in ``copies``."""
    named_entities = entities.filter("entity_name is not null")
    grouped = named_entities.groupBy(
        "datasource", "table_unique_id", "entity_name", "entity_type", "expr"
    )
    return grouped.agg(count("*").alias("copies"))


def join_link_endpoints(origins: DataFrame, destinations: DataFrame) -> DataFrame:
    """Join two ``aggregate_link_endpoints`` outputs on entity name, excluding links from a table to itself.

    Null table ids within a datasource count as one table. Duplicates are joined once and expanded afterwards.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "table_unique_id": "unique_id",
            "entity_type": "type",
            "expr": "column",
        }
        non_key_cols = [name for name in df.columns if name != "entity_name"]
        return df.withColumnsRenamed(
            {name: f"{prefix}_{renames.get(name, name)}" for name in non_key_cols}
        )

    return (
        tiled_join(
            prefix_columns(origins, "from"),
            prefix_columns(destinations, "to"),
            ["entity_name"],
        )
        .filter(
            "not (from_datasource = to_datasource and from_unique_id <=> to_unique_id)"
        )
        .withColumn("from_copy", explode(sequence(lit(1), "from_copies")))
        .withColumn("to_copy", explode(sequence(lit(1), "to_copies")))
        .select(*MART_SCHEMAS["mart_entity_links"].names)
    )


def build_entity_links(entities: DataFrame) -> DataFrame:
    """Build the join graph, with a link in each direction between any two tables that share an entity name.

    A name shared by n tables necessarily produces n(n-1) links, so graph analyses use the entities instead.
    """
    endpoints = materialize(aggregate_link_endpoints(entities))
    return join_link_endpoints(endpoints, endpoints)
