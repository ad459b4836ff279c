"""Convert marts to serving rows.

Most serving keys omit the datasource, so rows from copied projects collide. The ``to_*_rows`` functions return rows
before deduplication, and ``last_write_wins`` resolves the collisions.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    to_json,
    try_parse_json,
    when,
    zeroifnull,
)

from metamart.distributed.ordering import last_per_key, with_global_row_number
from metamart.functions.text import or_empty
from metamart.operators.flatten import (
    materialize_sections,
    explode_materialized_section,
)
from metamart.operators.nodes import IS_MODEL, NODE
from metamart.operators.semantics import (
    MEMBER_LISTS_BY_ROLE,
    SEMANTIC_MODEL,
    to_column_roles,
    explode_members,
)
from metamart.schemas import (
    SERVED_COLUMNS,
    SERVED_DATASETS,
    SERVED_NODES,
    SERVED_SCHEMAS,
    SERVED_SEMANTICS,
    ServingTable,
)

# Placeholders for null components in the id of a semantics row.
_NO_COLUMN, _NO_VALUE = "_", "None"


def to_dataset_rows(datasets: DataFrame) -> DataFrame:
    """Project the datasets mart to its serving schema."""
    return _project_to_serving_schema(datasets, SERVED_DATASETS, tags=_tags())


def to_schema_rows(schemas: DataFrame) -> DataFrame:
    """Project the schemas mart to its serving schema."""
    return _project_to_serving_schema(
        schemas,
        SERVED_SCHEMAS,
        id=concat_ws("/", "datasource", "schema_name"),
        title=or_empty("title"),
    )


def to_node_rows(nodes: DataFrame) -> DataFrame:
    """Project the models in the nodes mart, published or not, to their serving schema."""
    return _project_to_serving_schema(
        nodes.filter(IS_MODEL),
        SERVED_NODES,
        description=or_empty("description"),
        title=or_empty("title"),
        is_published=when(col("is_published"), 1).otherwise(0),
        tags=_tags(),
        node_index=zeroifnull("node_index"),
    )


def to_column_rows(columns: DataFrame) -> DataFrame:
    """Project model columns to their serving schema. Expects the columns mart with each node's ``resource_type``."""
    return _project_to_serving_schema(
        columns.filter(IS_MODEL),
        SERVED_COLUMNS,
        id=_column_id(),
        description=or_empty("description"),
        column_index=zeroifnull("column_index"),
    )


def to_semantic_rows(column_semantics: DataFrame) -> DataFrame:
    """Project the column semantics mart to its serving schema."""
    id_parts = (
        coalesce("unique_id", lit(_NO_VALUE)),
        coalesce("column_name", lit(_NO_COLUMN)),
        "semantic_role",
        coalesce("semantic_name", lit(_NO_VALUE)),
    )
    return _project_to_serving_schema(
        column_semantics, SERVED_SEMANTICS, id=concat_ws("/", *id_parts)
    )


def last_write_wins(rows: DataFrame, table: ServingTable) -> DataFrame:
    """Deduplicate by the table's key, keeping the last row in its insert order, as sequential upserts would."""
    return last_per_key(rows, table.key, table.order)


def extract_serving_keys(manifests: DataFrame) -> dict[ServingTable, DataFrame]:
    """Return the datasource and key of every row in the three serving tables whose keys come from the manifests."""
    manifest_sections = materialize_sections(
        manifests,
        nodes=NODE.only("resource_type", "column_names"),
        semantic_models=SEMANTIC_MODEL.only("alias", *MEMBER_LISTS_BY_ROLE.values()),
    )
    models = explode_materialized_section(manifest_sections, "nodes").filter(IS_MODEL)
    return {
        SERVED_NODES: models,
        SERVED_COLUMNS: models.withColumn(
            "column_name", explode("column_names")
        ).withColumn("id", _column_id()),
        SERVED_SEMANTICS: to_semantic_rows(
            to_column_roles(
                explode_members(
                    explode_materialized_section(manifest_sections, "semantic_models")
                )
            )
        ),
    }


def find_key_collisions(rows_by_table: Mapping[ServingTable, DataFrame]) -> DataFrame:
    """Return one row per duplicate serving key, with the datasource whose row is served."""
    key_dfs = (
        rows.select(
            lit(table.name).alias("serving_table"),
            col(table.key).alias("row_key"),
            "datasource",
        )
        for table, rows in rows_by_table.items()
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("serving_table", "row_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct("datasource").alias("datasource_count"),
            F.max("datasource").alias("winning_datasource"),
        )
        .filter("row_count > 1")
    )


def statements(
    rows_by_table: Mapping[ServingTable, DataFrame], batch_size: int
) -> DataFrame:
    """Build the statements for a full reload: one 'delete' per table, then one 'insert' per row with JSON ``values``.

    Executing them in ``position`` order, with each insert applied as an upsert, produces the same tables as
    ``last_write_wins``.
    """
    spark = next(iter(rows_by_table.values())).sparkSession
    table_names = lit([table.name for table in rows_by_table])
    deletes = spark.range(0, 1, 1, 1).select(
        posexplode(table_names).alias("_step", "serving_table"),
        lit("delete").alias("action"),
    )
    inserts = (
        _to_insert_rows(rows, table, step)
        for step, (table, rows) in enumerate(
            rows_by_table.items(), start=len(rows_by_table)
        )
    )
    unordered = deletes.unionByName(
        reduce(DataFrame.union, inserts), allowMissingColumns=True
    )
    return (
        with_global_row_number(unordered, ["_step", "_order"], "position")
        .withColumn("batch", ceil(col("position") / batch_size))
        .select(
            "position",
            "batch",
            "action",
            "serving_table",
            "datasource",
            "row_key",
            "values",
        )
    )


def diff_rows(current: DataFrame, desired: DataFrame, table: ServingTable) -> DataFrame:
    """Return the changes that turn ``current`` into ``desired``, one row per differing key.

    Each row has the ``action`` ('insert', 'update' or 'delete'), the ``changed_columns`` of an update, and the table's
    columns from the desired row, or from the current row for a delete. Tags are compared as JSON.
    """

    def normalize_value(side: str, name: str) -> Column:
        value = col(f"{side}.{name}")
        return (
            coalesce(to_json(try_parse_json(value)), value) if name == "tags" else value
        )

    changed_cols = (
        when(
            ~normalize_value("old", name).eqNullSafe(normalize_value("new", name)), name
        )
        for name in sorted(table.schema.names)
    )
    action = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    row = struct(*table.schema.names)
    return (
        current.select(table.key, row.alias("old"))
        .join(desired.select(table.key, row.alias("new")), table.key, "full")
        .select(
            action.alias("action"),
            when(action == "update", concat_ws(",", *changed_cols))
            .otherwise("")
            .alias("changed_columns"),
            coalesce("new", "old").alias("row"),
        )
        .filter("action != 'update' or changed_columns != ''")
        .select("action", "changed_columns", "row.*")
    )


def _project_to_serving_schema(
    rows: DataFrame, table: ServingTable, **derived_cols: Column
) -> DataFrame:
    return rows.withColumns(derived_cols).select(*table.schema.names)


def _column_id() -> Column:
    return concat_ws("/", "unique_id", "column_name")


def _tags() -> Column:
    return nullif("tags_json", lit("null"))


def _to_insert_rows(rows: DataFrame, table: ServingTable, step: int) -> DataFrame:
    def sort_key(name: str) -> Column:
        """Wrap string and numeric columns in a common struct type so that all tables can share one sort."""
        is_string = table.schema[name].dataType.typeName() == "string"
        number, text = (lit(0), col(name)) if is_string else (col(name), lit(""))
        return struct(
            isnull(name).alias("missing"), number.alias("number"), text.alias("text")
        )

    return rows.select(
        lit(step).alias("_step"),
        array(*map(sort_key, table.order)).alias("_order"),
        lit("insert").alias("action"),
        lit(table.name).alias("serving_table"),
        "datasource",
        col(table.key).alias("row_key"),
        to_json(struct(*table.schema.names), {"ignoreNullFields": "false"}).alias(
            "values"
        ),
    )
