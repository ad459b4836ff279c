"""The declared columns of every mart and serving table, and the check that enforces them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    TimestampType,
    VariantType,
)
from pyspark.sql.types import StructType

_TYPES_BY_NAME = {
    "": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "binary": BinaryType(),
    "variant": VariantType(),
}


def parse_schema(columns: str) -> StructType:
    """A schema from space-separated ``name:type`` pairs, where a bare name is a string. Needs no session."""
    parts = (column.partition(":") for column in columns.split())
    return StructType(
        [StructField(name, _TYPES_BY_NAME[type_name]) for name, _, type_name in parts]
    )


# The columns of each mart, in the order in which they are stored.
MART_SCHEMAS = {
    "mart_datasets": parse_schema(
        "datasource title description cover ducklake_url repository_url schedule tags_json license license_url"
        " source_url schemas_json dbt_version dbt_generated_at dbt_invocation_id readme"
    ),
    "mart_schemas": parse_schema("datasource schema_name title"),
    "mart_nodes": parse_schema(
        "datasource unique_id resource_type name schema_name database alias description materialized access file_path"
        " title is_published:boolean license license_url source_url tags_json meta_json config_json depends_on_json"
        " refs_json sources_json fqn_json compiled_code node_index:int"
    ),
    "mart_columns": parse_schema(
        "datasource unique_id table_name column_name column_index:int title description data_type meta_json"
        " constraints_json nullable:boolean"
    ),
    "mart_sources": parse_schema(
        "datasource unique_id source_name name schema_name database description identifier loader meta_json tags_json"
    ),
    "mart_semantic_models": parse_schema(
        "datasource unique_id name table_unique_id alias schema_name database description entities_json"
        " dimensions_json measures_json"
    ),
    "mart_lineage_edges": parse_schema("datasource child_unique_id parent_unique_id"),
    "mart_column_semantics": parse_schema(
        "datasource unique_id column_name semantic_role semantic_name semantic_type agg description"
    ),
    "mart_entity_links": parse_schema(
        "from_datasource from_unique_id entity_name from_type from_column to_datasource to_unique_id to_type to_column"
    ),
    "mart_search_entries": parse_schema(
        "entry_type datasource schema_name table_name table_title column_name description search_text href"
    ),
}


@dataclass(frozen=True)
class ServingTable:
    """A table of the serving store. Of rows that share its ``key``, the last in ``order`` (nulls last) is served."""

    name: str
    key: str
    order: tuple[str, ...]
    schema: StructType


# The tables that the web site reads, with their columns in stored order.
SERVED_DATASETS = ServingTable(
    "catalog_datasets",
    key="datasource",
    order=("datasource",),
    schema=parse_schema(
        "datasource title description cover ducklake_url repository_url schedule tags dbt_version dbt_generated_at"
    ),
)
SERVED_SCHEMAS = ServingTable(
    "catalog_schemas",
    key="id",
    order=("datasource", "schema_name"),
    schema=parse_schema("id datasource schema_name title"),
)
SERVED_NODES = ServingTable(
    "catalog_nodes",
    key="unique_id",
    order=("datasource", "node_index", "unique_id"),
    schema=parse_schema(
        "unique_id datasource resource_type name schema_name database description materialized title license"
        " license_url source_url is_published:int tags compiled_code file_path node_index:int"
    ),
)
SERVED_COLUMNS = ServingTable(
    "catalog_columns",
    key="id",
    order=("datasource", "column_index", "id", "unique_id"),
    schema=parse_schema(
        "id datasource unique_id table_name column_name title description data_type column_index:int"
    ),
)
SERVED_SEMANTICS = ServingTable(
    "catalog_column_semantics",
    key="id",
    order=(
        "datasource",
        "unique_id",
        "column_name",
        "id",
        "semantic_role",
        "semantic_name",
        "semantic_type",
        "agg",
    ),
    schema=parse_schema(
        "id datasource unique_id column_name semantic_role semantic_name semantic_type agg"
    ),
)
SERVING_TABLES = (
    SERVED_DATASETS,
    SERVED_SCHEMAS,
    SERVED_NODES,
    SERVED_COLUMNS,
    SERVED_SEMANTICS,
)


class SchemaMismatchError(ValueError):
    """Rows differ from their declared schema. ``problem`` is 'missing_column', 'extra_column' or 'wrong_type'."""

    def __init__(self, problem: str, column_name: str):
        super().__init__(f"{problem.replace('_', ' ')}: {column_name}")
        self.problem = problem
        self.column_name = column_name


def enforce_schema(rows: DataFrame, declared: StructType) -> DataFrame:
    """The rows in declared column order. Other names or types are refused, never cast or padded. Runs no job."""
    expected = {field.name: field.dataType for field in declared}
    for field in rows.schema:
        if field.name not in expected:
            raise SchemaMismatchError("extra_column", field.name)
        if field.dataType.simpleString() != expected.pop(field.name).simpleString():
            raise SchemaMismatchError("wrong_type", field.name)
    if expected:
        raise SchemaMismatchError("missing_column", next(iter(expected)))
    return rows if rows.columns == declared.names else rows.select(*declared.names)
