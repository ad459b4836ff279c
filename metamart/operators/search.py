"""Build the search corpus: one entry per published table and one for each of its columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    replace,
    when,
)

from metamart.functions.text import or_empty
from metamart.operators.columns import DECLARED_COLUMN, column_list_field
from metamart.operators.nodes import extract_published_models

_MODEL_FIELDS = ("schema_name", "name", "title", "description", "tags")


def table_href() -> Column:
    """Return the path of a node's page, not URL-encoded, or null if ``schema_name`` or ``name`` is null."""
    return concat(
        lit("/datasets/"), "datasource", lit("/"), "schema_name", lit("/"), "name"
    )


def build_keyed_search_entries(
    manifests: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the ``search_entries`` rows with their table's ``unique_id`` and the manifests' ``passthrough_cols``.

    A null prepended to each model's column array produces the table entry, so one explode suffices and no join is needed.
    """
    return _build_entries(
        _extract_models_with_columns(manifests),
        explode(concat(array(lit(None)), "columns")),
        *passthrough_cols,
    )


def search_entries(manifests: DataFrame) -> DataFrame:
    """Return one 'table' entry per published model and one 'column' entry per column that it declares."""
    return build_keyed_search_entries(manifests).drop("unique_id")


def table_search_entries(manifests: DataFrame) -> DataFrame:
    """Return table entries, searchable by name, title, description and tags. Column metadata is not read."""
    null_column = lit(None).cast(
        "struct<column_name:string,title:string,description:string>"
    )
    return _build_entries(
        extract_published_models(manifests, *_MODEL_FIELDS), null_column
    ).drop("unique_id")


def column_search_entries(manifests: DataFrame) -> DataFrame:
    """Return column entries, searchable by name, title, description and table name."""
    return _build_entries(
        _extract_models_with_columns(manifests), explode("columns")
    ).drop("unique_id")


def _extract_models_with_columns(manifests: DataFrame) -> DataFrame:
    return extract_published_models(
        manifests,
        *_MODEL_FIELDS,
        columns=column_list_field(DECLARED_COLUMN.only("title", "description")),
    )


def _build_entries(
    models: DataFrame, column_struct: Column, *passthrough_cols: str
) -> DataFrame:
    """Build a column entry for each ``column_struct`` value, or a table entry where it is null."""
    table_text = _concat_text(
        _underscores_to_spaces("name"), "title", "description", array_join("tags", " ")
    )
    column_text = _concat_text(
        _underscores_to_spaces("column.column_name"),
        "column.title",
        "column.description",
        _underscores_to_spaces("name"),
    )
    is_table = isnull("column")
    return models.withColumn("column", column_struct).select(
        when(is_table, "table").otherwise("column").alias("entry_type"),
        "datasource",
        "unique_id",
        "schema_name",
        col("name").alias("table_name"),
        col("title").alias("table_title"),
        "column.column_name",
        when(is_table, col("description"))
        .otherwise(col("column.description"))
        .alias("description"),
        when(is_table, table_text).otherwise(column_text).alias("search_text"),
        table_href().alias("href"),
        *passthrough_cols,
    )


def _underscores_to_spaces(col_name: str) -> Column:
    return replace(col_name, lit("_"), lit(" "))


def _concat_text(*cols: Column | str) -> Column:
    """Concatenate with spaces, treating nulls as empty strings so that their separators are preserved."""
    return concat_ws(" ", *map(or_empty, cols))
